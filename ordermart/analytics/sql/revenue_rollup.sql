SELECT ['total', 'region', 'state', 'city'][depth + 1] AS group_level,
       if(depth >= 1, o.region, NULL) AS region, if(depth >= 2, o.state, NULL) AS state,
       if(depth >= 3, o.city, NULL) AS city,
       count(*) AS total_orders, count(DISTINCT customer_unique_id) FILTER (customer_unique_id <> '') AS buyers,
       sum(total_payment)::DECIMAL(20, 2) AS payment_revenue, sum(total_item_value)::DECIMAL(20, 2) AS line_revenue,
       sum(total_price)::DECIMAL(20, 2) AS price_revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM order_details) o
GROUP BY ALL
