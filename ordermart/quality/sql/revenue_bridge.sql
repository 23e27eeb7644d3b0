SELECT report,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN s.seller_id IS NULL THEN 'no_seller'
            WHEN report = 'top_categories' AND category_name_en IS NULL THEN 'no_translation'
            ELSE 'reported' END AS fate,
       count(*) AS row_count,
       sum(if(report = 'top_categories', try_cast(price + freight_value AS DECIMAL(10, 2)), price))::DECIMAL(20, 2) AS amount
FROM (SELECT *, unnest(['top_categories', 'seller_performance']) AS report FROM stage_order_items) i
LEFT JOIN order_rows o ON o.order_id = i.order_id
LEFT JOIN product_rows p ON p.product_id = i.product_id
LEFT JOIN seller_rows s ON s.seller_id = i.seller_id
GROUP BY ALL
UNION ALL
SELECT 'revenue_by_state',
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN purchase_date_key IS NULL THEN 'no_purchase_date'
            ELSE 'reported' END,
       count(*), sum(payment_value)::DECIMAL(20, 2)
FROM stage_order_payments p
LEFT JOIN order_rows o ON o.order_id = p.order_id
GROUP BY ALL
