SELECT category_name_pt, count(DISTINCT product_id) AS product_count, count(order_id) AS item_count,
       count(DISTINCT order_id) AS total_orders, sum(total_value)::DECIMAL(20, 2) AS total_revenue
FROM product_rows
LEFT JOIN item_rows USING (product_id)
WHERE category_name_en IS NULL
GROUP BY ALL
