SELECT feed, count(verdict) AS raw_rows, count(*) FILTER (verdict = 'keyless') AS keyless_rows,
       count(*) FILTER (verdict = 'invalid') AS invalid_rows,
       (SELECT ifnull(sum(row_count - 1), 0)::BIGINT FROM check_unique_keys k WHERE k.feed = f.feed) AS repeat_rows,
       (SELECT count(DISTINCT (record_id, record_number)) FROM typed_versions v WHERE v.feed = f.feed) AS staged_rows
FROM (SELECT DISTINCT feed FROM feed_columns) f
LEFT JOIN judged_rows USING (feed)
GROUP BY f.feed
