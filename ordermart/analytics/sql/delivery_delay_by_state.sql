SELECT state, year, month, region, count(*) AS delivered_orders,
       count(*) FILTER (delivery_delay_days > 0) AS late_orders,
       avg((delivery_delay_days > 0)::INTEGER) AS late_share,
       avg(delivery_delay_days) AS avg_delay_days, max(delivery_delay_days) AS max_delay_days
FROM order_details
WHERE purchase_date IS NOT NULL AND delivery_delay_days IS NOT NULL
GROUP BY ALL
