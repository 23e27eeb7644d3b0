WITH numbered AS (
    SELECT read_name,
           row_number() OVER (PARTITION BY read_name
                              ORDER BY year, month, total_revenue DESC NULLS FIRST, group_name NULLS LAST) AS row_no,
           * EXCLUDE (read_name)
    FROM (
        SELECT 'revenue_by_state' AS read_name, state AS group_name, year, month, total_orders, total_revenue
        FROM revenue_by_state
        UNION ALL
        SELECT 'top_categories', category, NULL, NULL, total_orders, total_revenue FROM top_categories
        UNION ALL
        SELECT 'seller_performance', seller_id, NULL, NULL, total_orders, total_revenue FROM seller_performance
    )
)
SELECT * FROM numbered
UNION ALL
SELECT * REPLACE ('first_ten' AS read_name) FROM numbered WHERE read_name = 'top_categories' AND row_no <= 10
