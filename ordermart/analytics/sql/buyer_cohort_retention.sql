WITH cohorts AS (
    SELECT customer_unique_id, date_trunc('month', min(purchase_date))::DATE AS cohort_month
    FROM buyer_orders
    GROUP BY ALL
)
SELECT *, active_buyers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_later,
           count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS order_count
    FROM buyer_orders
    JOIN cohorts USING (customer_unique_id)
    GROUP BY ALL
)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)
