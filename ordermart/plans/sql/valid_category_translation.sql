SELECT cells[1] AS product_category_name,
       cells[2] AS product_category_name_english,
       loaded_at
FROM judged_rows
WHERE feed = 'category_translation' AND verdict = 'valid'
