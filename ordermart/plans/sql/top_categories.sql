SELECT category, total_orders, total_revenue,
       (sign(prices) * (((abs(prices) * 2000000)::HUGEINT + n) // nullif(2 * n, 0)) * 0.000001)
           ::DECIMAL(14, 6) AS avg_price,
       total_freight
FROM (
    SELECT category_name_en AS category, count(DISTINCT order_id) AS total_orders,
           sum(total_value)::DECIMAL(20, 2) AS total_revenue, sum(price) AS prices, count(price) AS n,
           sum(freight_value)::DECIMAL(20, 2) AS total_freight
    FROM item_rows
    JOIN product_rows USING (product_id)
    GROUP BY ALL
)
WHERE category IS NOT NULL
