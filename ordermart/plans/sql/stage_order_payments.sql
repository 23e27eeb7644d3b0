SELECT * EXCLUDE (loaded_at)
FROM valid_order_payments
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY loaded_at, payment_type, payment_installments, payment_value
) = 1
