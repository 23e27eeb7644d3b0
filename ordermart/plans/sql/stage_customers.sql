SELECT * EXCLUDE (loaded_at)
FROM valid_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY loaded_at, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
) = 1
