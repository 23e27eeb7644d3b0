-- The payment fact without its surrogate keys.
SELECT order_id, payment_sequential, payment_type, payment_installments AS installments, payment_value
FROM stage_order_payments
WHERE order_id IN (SELECT order_id FROM order_rows)
