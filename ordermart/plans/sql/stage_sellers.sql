SELECT * EXCLUDE (loaded_at)
FROM valid_sellers
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY loaded_at, seller_zip_code_prefix, seller_city, seller_state
) = 1
