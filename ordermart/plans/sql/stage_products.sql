SELECT * EXCLUDE (loaded_at)
FROM valid_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY loaded_at, product_category_name, product_name_lenght, product_description_lenght,
             product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
             product_width_cm
) = 1
