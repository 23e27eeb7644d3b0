SELECT feed, record_id, record_number, count(*) AS row_count, count(DISTINCT version) AS version_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM typed_versions
GROUP BY feed, record_id, record_number
HAVING count(*) > 1
