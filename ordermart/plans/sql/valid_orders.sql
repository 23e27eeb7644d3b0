SELECT cells[1] AS order_id,
       cells[2] AS customer_id,
       cells[3] AS order_status,
       try_cast(regexp_extract(cells[4], '\d.*\d') AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(regexp_extract(cells[5], '\d.*\d') AS TIMESTAMP) AS order_approved_at,
       try_cast(regexp_extract(cells[6], '\d.*\d') AS TIMESTAMP) AS order_delivered_carrier_date,
       try_cast(regexp_extract(cells[7], '\d.*\d') AS TIMESTAMP) AS order_delivered_customer_date,
       try_cast(regexp_extract(cells[8], '\d.*\d') AS TIMESTAMP) AS order_estimated_delivery_date,
       loaded_at
FROM judged_rows
WHERE feed = 'orders' AND verdict = 'valid'
