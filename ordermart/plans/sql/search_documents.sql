SELECT *
FROM order_documents
WHERE list_has_any(regexp_extract_all(lower(customer_city), '[\p{L}\p{M}\p{Nd}]+'), ['porto', 'ribeirão'])
