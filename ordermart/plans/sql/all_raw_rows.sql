-- The rows of all feeds, each with its values as a list and whether it has its key.
SELECT *,
       CASE WHEN feed IN ('order_items', 'order_payments')
            THEN cells[1] IS NOT NULL AND cells[2] IS NOT NULL
            ELSE coalesce(cells[1], '') <> '' END AS keyed
FROM (
    SELECT 'orders' AS feed, list_value(*COLUMNS(* EXCLUDE (loaded_at))) AS cells, loaded_at FROM raw_orders
    UNION ALL
    SELECT 'order_items', list_value(*COLUMNS(* EXCLUDE (loaded_at))), loaded_at FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', list_value(*COLUMNS(* EXCLUDE (loaded_at))), loaded_at FROM raw_order_payments
    UNION ALL
    SELECT 'customers', list_value(*COLUMNS(* EXCLUDE (loaded_at))), loaded_at FROM raw_customers
    UNION ALL
    SELECT 'sellers', list_value(*COLUMNS(* EXCLUDE (loaded_at))), loaded_at FROM raw_sellers
    UNION ALL
    SELECT 'products', list_value(*COLUMNS(* EXCLUDE (loaded_at))), loaded_at FROM raw_products
    UNION ALL
    SELECT 'category_translation', list_value(*COLUMNS(* EXCLUDE (loaded_at))), loaded_at
    FROM raw_category_translation
)
