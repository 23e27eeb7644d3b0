SELECT seller_id, count(*) AS shipments, count(*) FILTER (missed) AS missed_shipments,
       avg(missed::INTEGER) AS missed_share, count(*) FILTER (missed AND delivery_delay_days > 0) AS missed_and_late
FROM (
    SELECT i.seller_id, delivery_delay_days, order_delivered_carrier_date > min(shipping_limit_date) AS missed
    FROM item_rows i
    JOIN stage_order_items USING (order_id, order_item_id)
    JOIN stage_orders USING (order_id)
    JOIN order_rows USING (order_id)
    GROUP BY order_id, i.seller_id, delivery_delay_days, order_delivered_carrier_date
)
WHERE missed IS NOT NULL
GROUP BY ALL
