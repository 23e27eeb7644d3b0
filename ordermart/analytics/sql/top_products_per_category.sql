SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS row_no,
       * EXCLUDE (category)
FROM (
    SELECT category_name_en AS category, product_id, ifnull(sum(total_value), 0)::DECIMAL(20, 2) AS revenue,
           count(*) AS items_sold, count(DISTINCT seller_id) AS seller_count
    FROM item_rows
    JOIN product_rows USING (product_id)
    GROUP BY ALL
)
WHERE category IS NOT NULL
QUALIFY row_no <= 5
