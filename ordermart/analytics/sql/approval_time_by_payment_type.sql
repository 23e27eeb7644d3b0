SELECT payment_type, is_weekend, len(hours) AS order_count, negative_count,
       hours[(order_count + 1) // 2] AS median_hours, hours[(95 * order_count + 99) // 100] AS p95_hours,
       hours[-1] AS max_hours
FROM (
    SELECT payment_type, is_weekend, list_sort(list(approval_time_hours)) AS hours,
           count(*) FILTER (approval_time_hours < 0) AS negative_count
    FROM order_details
    JOIN (SELECT DISTINCT ON (order_id) * FROM payment_rows ORDER BY payment_sequential) USING (order_id)
    WHERE purchase_date IS NOT NULL AND approval_time_hours IS NOT NULL
    GROUP BY ALL
)
