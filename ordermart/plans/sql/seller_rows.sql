-- The seller dimension without its surrogate key.
SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix, seller_city AS city,
       seller_state AS state, ifnull(region, 'Other') AS region
FROM stage_sellers
LEFT JOIN state_regions r ON r.state = seller_state AND for_sellers
