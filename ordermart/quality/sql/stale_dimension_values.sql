WITH versions AS (
    SELECT 'customers' AS feed, customer_id AS record_id, loaded_at, to_json(min(v)) AS whole
    FROM valid_customers v GROUP BY ALL
    UNION ALL SELECT 'sellers', seller_id, loaded_at, to_json(min(v)) FROM valid_sellers v GROUP BY ALL
    UNION ALL SELECT 'products', product_id, loaded_at, to_json(min(v)) FROM valid_products v GROUP BY ALL
    UNION ALL SELECT 'category_translation', product_category_name, loaded_at, to_json(min(v))
    FROM valid_category_translation v GROUP BY ALL
), cells AS (
    SELECT *, if(kind = 'dec', try_cast(whole ->> column_name AS DECIMAL(10, 2))::VARCHAR, whole ->> column_name) AS value
    FROM versions
    JOIN feed_columns USING (feed)
)
SELECT feed, record_id, column_name, first(value ORDER BY loaded_at) AS stored_value,
       last(value ORDER BY loaded_at) AS latest_value, max(loaded_at) AS latest_loaded_at
FROM cells
GROUP BY feed, record_id, column_name
HAVING stored_value IS DISTINCT FROM latest_value
