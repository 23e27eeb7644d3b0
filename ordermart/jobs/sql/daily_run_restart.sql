SELECT 'finished' AS moment, * FROM daily_run
UNION ALL
SELECT 'stopped', output_name, if(is_staging, row_count, 0), if(is_staging, amount, NULL)
FROM (SELECT *, starts_with(output_name, 'stage_') AS is_staging FROM daily_run)
