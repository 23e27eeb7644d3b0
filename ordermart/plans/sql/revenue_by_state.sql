-- Means are rounded in whole millionths, because dividing decimals would give doubles.
SELECT * EXCLUDE (n),
       (sign(total_revenue) * (((abs(total_revenue) * 2000000)::HUGEINT + n) // nullif(2 * n, 0)) * 0.000001)
           ::DECIMAL(14, 6) AS avg_order_value
FROM (
    SELECT state, year, month, month_name, count(DISTINCT order_id) AS total_orders,
           sum(payment_value)::DECIMAL(20, 2) AS total_revenue, count(payment_value) AS n
    FROM payment_rows
    JOIN order_details USING (order_id)
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
