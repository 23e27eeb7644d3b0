SELECT t.output_name AS table_name, t.row_count, ifnull(s.row_count - t.row_count, 0) AS dropped_rows,
       t.amount, 0::BIGINT AS bad_keys
FROM daily_run t
LEFT JOIN daily_run s
    ON s.output_name = CASE t.output_name WHEN 'fact_orders' THEN 'stage_orders'
                                          WHEN 'fact_order_items' THEN 'stage_order_items'
                                          WHEN 'fact_payments' THEN 'stage_order_payments' END
WHERE regexp_matches(t.output_name, '^(dim|fact)_')
