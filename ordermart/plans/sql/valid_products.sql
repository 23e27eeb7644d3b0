SELECT cells[1] AS product_id,
       cells[2] AS product_category_name,
       try_cast(cells[3] AS INTEGER) AS product_name_lenght,
       try_cast(cells[4] AS INTEGER) AS product_description_lenght,
       try_cast(cells[5] AS INTEGER) AS product_photos_qty,
       try_cast(cells[6] AS DECIMAL(10, 2)) AS product_weight_g,
       try_cast(cells[7] AS DECIMAL(10, 2)) AS product_length_cm,
       try_cast(cells[8] AS DECIMAL(10, 2)) AS product_height_cm,
       try_cast(cells[9] AS DECIMAL(10, 2)) AS product_width_cm,
       loaded_at
FROM judged_rows
WHERE feed = 'products' AND verdict = 'valid'
