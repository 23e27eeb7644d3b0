SELECT order_id, s.order_status AS stored_status, l.order_status AS latest_status,
       s.order_delivered_customer_date AS stored_delivered_at,
       l.order_delivered_customer_date AS latest_delivered_at, l.loaded_at AS latest_loaded_at
FROM stage_orders s
JOIN (SELECT * FROM order_versions QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)) l
    USING (order_id)
WHERE order_id IN (SELECT order_id FROM order_rows)
  AND (stored_status IS DISTINCT FROM latest_status OR stored_delivered_at IS DISTINCT FROM latest_delivered_at)
