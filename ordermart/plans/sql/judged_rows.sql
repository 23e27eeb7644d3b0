-- Every raw row with its verdict: keyless, invalid or valid.
SELECT r.feed, r.cells, r.loaded_at,
       CASE WHEN NOT keyed THEN 'keyless' WHEN bad.feed IS NOT NULL THEN 'invalid' ELSE 'valid' END AS verdict
FROM all_raw_rows r
LEFT JOIN (SELECT DISTINCT feed, cells FROM invalid_values) bad
    ON bad.feed = r.feed AND bad.cells IS NOT DISTINCT FROM r.cells
