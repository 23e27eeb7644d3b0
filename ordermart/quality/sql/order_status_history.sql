-- Within a run of one status, the load's number and its number among that status grow alike.
SELECT order_id, (row_number() OVER timeline)::INTEGER AS version_no, order_status, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM (
    SELECT order_id, order_status, island, min(loaded_at) AS valid_from
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at)
                  - row_number() OVER (PARTITION BY order_id, order_status ORDER BY loaded_at) AS island
        FROM order_versions
    )
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY order_id ORDER BY valid_from)
