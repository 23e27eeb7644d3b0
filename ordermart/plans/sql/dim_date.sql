SELECT strftime(d, '%Y%m%d')::INTEGER AS date_id, d::DATE AS full_date,
       year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       rpad(monthname(d), 9, ' ') AS month_name, weekofyear(d)::INTEGER AS week,
       day(d)::INTEGER AS day_of_month, dayofweek(d)::INTEGER AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(bought), max(ended), INTERVAL 1 DAY)) AS d
    FROM (
        SELECT order_purchase_timestamp::DATE AS bought,
               ifnull(order_delivered_customer_date, order_estimated_delivery_date)::DATE AS ended
        FROM stage_orders
    )
    WHERE bought IS NOT NULL
)
