WITH spans AS (
    SELECT region, purchase_date, order_delivered_customer_date::DATE AS delivered,
           order_estimated_delivery_date::DATE AS estimated
    FROM order_details o
    JOIN stage_orders USING (order_id)
    WHERE purchase_date IS NOT NULL AND o.order_status IS DISTINCT FROM 'canceled'
), grid AS (
    SELECT full_date, unnest((SELECT list(DISTINCT region) FROM spans)) AS region FROM dim_date
)
SELECT full_date, region, count(*) FILTER (purchase_date = full_date) AS new_orders,
       count(*) FILTER (is_open) AS open_orders, count(*) FILTER (is_open AND estimated < full_date) AS overdue_orders
FROM (
    SELECT *, purchase_date <= full_date AND ifnull(delivered > full_date, true) AS is_open
    FROM grid JOIN spans USING (region)
)
GROUP BY ALL
