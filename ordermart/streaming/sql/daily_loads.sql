SELECT feed, loaded_at::DATE AS load_date, count(*) AS raw_rows,
       count(*) FILTER (verdict = 'keyless') AS keyless_rows, count(*) FILTER (verdict = 'invalid') AS invalid_rows,
       max(loaded_at) AS last_loaded_at
FROM judged_rows
GROUP BY ALL
