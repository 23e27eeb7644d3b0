SELECT *, (1 + 10 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER ())::INTEGER AS spend_decile
FROM (
    SELECT customer_unique_id, count(*) AS order_count,
           min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
           ((SELECT max(purchase_date) FROM buyer_orders) - max(purchase_date))::INTEGER AS recency_days,
           ifnull(sum(total_payment), 0)::DECIMAL(20, 2) AS total_paid
    FROM buyer_orders
    GROUP BY customer_unique_id
)
