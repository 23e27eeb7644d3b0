SELECT cells[1] AS order_id,
       try_cast(cells[2] AS INTEGER) AS order_item_id,
       cells[3] AS product_id,
       cells[4] AS seller_id,
       try_cast(regexp_extract(cells[5], '\d.*\d') AS TIMESTAMP) AS shipping_limit_date,
       try_cast(cells[6] AS DECIMAL(10, 2)) AS price,
       try_cast(cells[7] AS DECIMAL(10, 2)) AS freight_value,
       loaded_at
FROM judged_rows
WHERE feed = 'order_items' AND verdict = 'valid'
