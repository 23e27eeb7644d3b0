SELECT row_number() OVER (ORDER BY order_id) AS row_no, *
FROM order_documents
QUALIFY row_no <= 50000
