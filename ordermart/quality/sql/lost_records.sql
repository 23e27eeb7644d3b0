SELECT feed, cells[1] AS record_id,
       CASE WHEN feed NOT IN ('order_items', 'order_payments') THEN 0
            WHEN regexp_full_match(cells[2], '[\s\v]*[+-]?\d+[\s\v]*') THEN try_cast(cells[2] AS INTEGER)
       END AS record_number,
       count(*) AS invalid_rows, max(loaded_at) AS last_loaded_at
FROM judged_rows
WHERE verdict <> 'keyless'
GROUP BY ALL
HAVING bool_and(verdict = 'invalid')
