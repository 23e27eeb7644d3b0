SELECT output_name, row_count, amount::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'stage_orders' AS output_name, count(*) AS row_count, NULL AS amount FROM stage_orders
    UNION ALL SELECT 'stage_order_items', count(*), sum(price) FROM stage_order_items
    UNION ALL SELECT 'stage_order_payments', count(*), sum(payment_value) FROM stage_order_payments
    UNION ALL SELECT 'stage_customers', count(*), NULL FROM stage_customers
    UNION ALL SELECT 'stage_sellers', count(*), NULL FROM stage_sellers
    UNION ALL SELECT 'stage_products', count(*), NULL FROM stage_products
    UNION ALL SELECT 'stage_category_translation', count(*), NULL FROM stage_category_translation
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM customer_rows
    UNION ALL SELECT 'dim_sellers', count(*), NULL FROM seller_rows
    UNION ALL SELECT 'dim_products', count(*), NULL FROM product_rows
    UNION ALL SELECT 'fact_orders', count(*), NULL FROM order_rows
    UNION ALL SELECT 'fact_order_items', count(*), sum(total_value) FROM item_rows
    UNION ALL SELECT 'fact_payments', count(*), sum(payment_value) FROM payment_rows
    UNION ALL SELECT 'revenue_by_state', count(*), sum(total_revenue) FROM revenue_by_state
    UNION ALL SELECT 'top_categories', count(*), sum(total_revenue) FROM top_categories
    UNION ALL SELECT 'seller_performance', count(*), sum(total_revenue) FROM seller_performance
    UNION ALL SELECT 'order_documents', count(*), sum(total_payment) FROM order_documents
)
