-- Every valid row of every feed by its key, with its typed values as one comparable text.
SELECT feed, record_id, record_number, loaded_at, json_merge_patch(whole, '{"loaded_at": null}') AS version
FROM (
    SELECT 'orders' AS feed, order_id AS record_id, 0 AS record_number, loaded_at, to_json(v) AS whole
    FROM valid_orders v
    UNION ALL SELECT 'order_items', order_id, order_item_id, loaded_at, to_json(v) FROM valid_order_items v
    UNION ALL SELECT 'order_payments', order_id, payment_sequential, loaded_at, to_json(v) FROM valid_order_payments v
    UNION ALL SELECT 'customers', customer_id, 0, loaded_at, to_json(v) FROM valid_customers v
    UNION ALL SELECT 'sellers', seller_id, 0, loaded_at, to_json(v) FROM valid_sellers v
    UNION ALL SELECT 'products', product_id, 0, loaded_at, to_json(v) FROM valid_products v
    UNION ALL SELECT 'category_translation', product_category_name, 0, loaded_at, to_json(v)
    FROM valid_category_translation v
)
