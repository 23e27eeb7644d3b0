WITH arrivals AS (
    SELECT feed, record_id, record_number, min(loaded_at)::DATE AS load_day FROM typed_versions GROUP BY ALL
), links(link, feed, record_id, record_number, parent_feed, parent_id) AS (
    SELECT 'order_customer', 'orders', order_id, 0, 'customers', customer_id FROM stage_orders
    UNION ALL SELECT 'item_order', 'order_items', order_id, order_item_id, 'orders', order_id FROM stage_order_items
    UNION ALL SELECT 'item_product', 'order_items', order_id, order_item_id, 'products', product_id
    FROM stage_order_items
    UNION ALL SELECT 'item_seller', 'order_items', order_id, order_item_id, 'sellers', seller_id FROM stage_order_items
    UNION ALL SELECT 'payment_order', 'order_payments', order_id, payment_sequential, 'orders', order_id
    FROM stage_order_payments
), waits AS (
    SELECT link, date_trunc('month', child.load_day)::DATE AS load_month, parent.load_day - child.load_day AS wait
    FROM links
    JOIN arrivals child USING (feed, record_id, record_number)
    LEFT JOIN arrivals parent ON parent.feed = parent_feed AND parent.record_id = parent_id
)
SELECT link, load_month, count(*) AS child_rows, count(*) - count(wait) AS orphan_rows,
       count(*) FILTER (wait > 0) AS waiting_rows,
       ifnull(sum(wait) FILTER (wait > 0), 0)::BIGINT AS total_wait_days,
       ifnull(max(wait) FILTER (wait > 0), 0)::INTEGER AS max_wait_days
FROM waits
GROUP BY ALL
