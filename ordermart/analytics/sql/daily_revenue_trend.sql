WITH paid AS (
    SELECT purchase_date AS full_date, region, order_id, total_payment
    FROM order_details
    WHERE purchase_date IS NOT NULL AND payment_count > 0
), days AS (
    SELECT full_date, region, count(order_id) AS total_orders, ifnull(sum(total_payment), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT full_date, unnest((SELECT list(DISTINCT region) FROM paid)) AS region FROM dim_date)
    LEFT JOIN paid USING (full_date, region)
    GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY region ORDER BY full_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY region, year(full_date) ORDER BY full_date))::DECIMAL(20, 2) AS revenue_ytd
FROM days
