SELECT order_id, order_status, total_payment, total_item_value,
       (ifnull(total_payment, 0) - ifnull(total_item_value, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN ifnull(total_payment, total_item_value) IS NULL THEN 'no_amounts'
            WHEN total_payment IS NULL THEN 'no_payment'
            WHEN total_item_value IS NULL THEN 'no_items'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM order_documents
WHERE (total_payment = total_item_value) IS NOT TRUE
