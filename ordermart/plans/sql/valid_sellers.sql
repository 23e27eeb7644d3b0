SELECT cells[1] AS seller_id,
       cells[2] AS seller_zip_code_prefix,
       cells[3] AS seller_city,
       cells[4] AS seller_state,
       loaded_at
FROM judged_rows
WHERE feed = 'sellers' AND verdict = 'valid'
