SELECT feed, cells[1] AS record_id, column_name, bad_value, reason, count(*) AS occurrences
FROM invalid_values
GROUP BY ALL
