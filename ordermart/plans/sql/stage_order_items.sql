SELECT * EXCLUDE (loaded_at)
FROM valid_order_items
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY loaded_at, product_id, seller_id, shipping_limit_date, price, freight_value
) = 1
