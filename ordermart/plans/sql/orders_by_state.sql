SELECT row_number() OVER (ORDER BY order_id) AS row_no, *
FROM order_documents
WHERE customer_state = 'SP'
QUALIFY row_no <= 20
