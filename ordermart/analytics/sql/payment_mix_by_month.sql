SELECT *,
       total_revenue::DOUBLE / (
           SELECT nullif(sum(r.total_revenue), 0)::DOUBLE FROM revenue_by_state r
           WHERE r.year = mix.year AND r.month = mix.month
       ) AS revenue_share
FROM (
    SELECT year, month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS total_orders,
           sum(payment_value)::DECIMAL(20, 2) AS total_revenue, avg(installments) AS avg_installments
    FROM payment_rows
    JOIN order_details USING (order_id)
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
) mix
