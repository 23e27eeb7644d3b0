SELECT slice_name,
       row_number() OVER (
           PARTITION BY slice_name ORDER BY year, month, total_revenue DESC NULLS FIRST, state NULLS LAST
       ) AS row_no,
       * EXCLUDE (slice_name)
FROM (
    SELECT 'all' AS slice_name, * FROM revenue_by_state
    UNION ALL
    SELECT 'state', * FROM revenue_by_state WHERE state = 'SP'
    UNION ALL
    SELECT 'month', * FROM revenue_by_state WHERE year = 2023 AND month = 11
)
