WITH cities AS (SELECT order_id, city AS customer_city FROM order_rows JOIN customer_rows USING (customer_id))
SELECT 'dim_customers' AS table_name, customer_id AS record_id, 0 AS record_number, city AS customer_city,
       NULL::VARCHAR AS seller_city, NULL::VARCHAR AS category_name_en, NULL::DECIMAL(10, 2) AS amount
FROM customer_rows
UNION ALL
SELECT 'dim_sellers', seller_id, 0, NULL, city, NULL, NULL FROM seller_rows
UNION ALL
SELECT 'dim_products', product_id, 0, NULL, NULL, category_name_en, NULL FROM product_rows
UNION ALL
SELECT 'fact_orders', order_id, 0, customer_city, NULL, NULL, NULL FROM cities
UNION ALL
SELECT 'fact_order_items', order_id, order_item_id, customer_city, city, category_name_en, total_value
FROM item_rows JOIN cities USING (order_id) JOIN seller_rows USING (seller_id) JOIN product_rows USING (product_id)
UNION ALL
SELECT 'fact_payments', order_id, payment_sequential, customer_city, NULL, NULL, payment_value
FROM payment_rows JOIN cities USING (order_id)
