SELECT order_id, payment_count, item_count, total_payment, total_item_value,
       sum(payment_value)::DECIMAL(20, 2) AS legacy_total_payment,
       sum(total_value)::DECIMAL(20, 2) AS legacy_total_item_value
FROM order_details
LEFT JOIN payment_rows USING (order_id)
LEFT JOIN item_rows USING (order_id)
GROUP BY ALL
