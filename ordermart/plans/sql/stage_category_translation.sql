SELECT * EXCLUDE (loaded_at)
FROM valid_category_translation
QUALIFY row_number() OVER (
    PARTITION BY product_category_name
    ORDER BY loaded_at, product_category_name_english
) = 1
