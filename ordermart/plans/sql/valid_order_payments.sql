SELECT cells[1] AS order_id,
       try_cast(cells[2] AS INTEGER) AS payment_sequential,
       cells[3] AS payment_type,
       try_cast(cells[4] AS INTEGER) AS payment_installments,
       try_cast(cells[5] AS DECIMAL(10, 2)) AS payment_value,
       loaded_at
FROM judged_rows
WHERE feed = 'order_payments' AND verdict = 'valid'
