-- Each order of the fact with its customer, its purchase day and the totals of its children.
SELECT o.*, c.* EXCLUDE (customer_id), d.full_date AS purchase_date, d.year, d.month, d.month_name, d.is_weekend,
       ifnull(payment_count, 0) AS payment_count, ifnull(item_count, 0) AS item_count,
       total_payment, total_item_value, total_price
FROM order_rows o
JOIN customer_rows c USING (customer_id)
LEFT JOIN dim_date d ON date_id = purchase_date_key
LEFT JOIN (
    SELECT order_id, count(*) AS payment_count, sum(payment_value)::DECIMAL(20, 2) AS total_payment
    FROM payment_rows GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS item_count, sum(total_value)::DECIMAL(20, 2) AS total_item_value,
           sum(price)::DECIMAL(20, 2) AS total_price
    FROM item_rows GROUP BY ALL
) USING (order_id)
