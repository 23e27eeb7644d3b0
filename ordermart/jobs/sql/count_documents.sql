SELECT count(d.order_id) AS document_count, count(o.order_id) AS warehouse_orders,
       count(*) - count(d.order_id) AS missing_documents, count(*) - count(o.order_id) AS stray_documents
FROM order_documents d
FULL JOIN order_rows o ON d.order_id = o.order_id
