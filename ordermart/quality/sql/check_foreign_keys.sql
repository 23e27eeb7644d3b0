SELECT link, missing_value, count(*) AS child_rows
FROM (
    SELECT 'order_customer' AS link, customer_id AS missing_value
    FROM stage_orders ANTI JOIN customer_rows USING (customer_id)
    UNION ALL SELECT 'item_order', order_id FROM stage_order_items ANTI JOIN order_rows USING (order_id)
    UNION ALL SELECT 'item_product', product_id FROM stage_order_items ANTI JOIN product_rows USING (product_id)
    UNION ALL SELECT 'item_seller', seller_id FROM stage_order_items ANTI JOIN seller_rows USING (seller_id)
    UNION ALL SELECT 'payment_order', order_id FROM stage_order_payments ANTI JOIN order_rows USING (order_id)
    UNION ALL
    SELECT link, full_date::VARCHAR
    FROM (
        SELECT unnest(['purchase_date', 'approved_date', 'delivered_date', 'estimated_date']) AS link,
               unnest([order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
                       order_estimated_delivery_date])::DATE AS full_date
        FROM stage_orders
    )
    ANTI JOIN dim_date USING (full_date)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
