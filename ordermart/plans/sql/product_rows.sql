-- The product dimension without its surrogate key.
SELECT product_id, product_category_name AS category_name_pt,
       product_category_name_english AS category_name_en, product_name_lenght AS name_length,
       product_description_lenght AS description_length, product_photos_qty AS photos_qty,
       product_weight_g AS weight_g,
       try_cast(round(product_length_cm::DECIMAL(38, 2) * product_height_cm * product_width_cm, 2)
                AS DECIMAL(12, 2)) AS volume_cm3
FROM stage_products
LEFT JOIN stage_category_translation USING (product_category_name)
