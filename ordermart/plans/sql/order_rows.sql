-- The order fact with ids in place of surrogate keys.
SELECT order_id, customer_id,
       (SELECT date_id FROM dim_date WHERE full_date = order_purchase_timestamp::DATE) AS purchase_date_key,
       (SELECT date_id FROM dim_date WHERE full_date = order_approved_at::DATE) AS approved_date_key,
       (SELECT date_id FROM dim_date WHERE full_date = order_delivered_customer_date::DATE) AS delivered_date_key,
       (SELECT date_id FROM dim_date WHERE full_date = order_estimated_delivery_date::DATE)
           AS estimated_delivery_date_key,
       order_status,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS delivery_delay_days,
       try_cast(sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01 AS DECIMAL(8, 2)) AS approval_time_hours
FROM (SELECT *, epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS micros FROM stage_orders)
WHERE customer_id IN (SELECT customer_id FROM stage_customers)
