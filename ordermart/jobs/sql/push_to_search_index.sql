SELECT unnest([1, 2]) AS run_no, *
FROM (
    SELECT count(*) AS items_sent, count(*) - count(purchase_date) AS items_failed,
           items_failed > 0 AS errors, count(purchase_date) AS index_size
    FROM order_documents
)
