-- The customer dimension without its surrogate key.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city AS city, customer_state AS state, ifnull(region, 'Other') AS region
FROM stage_customers
LEFT JOIN state_regions r ON r.state = customer_state
