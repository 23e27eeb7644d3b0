SELECT order_id AS doc_id, 'orders' AS index_name, order_id, order_status, customer_state, customer_city,
       purchase_date::VARCHAR AS purchase_date, total_payment::VARCHAR AS total_payment,
       total_item_value::VARCHAR AS total_item_value
FROM order_documents
