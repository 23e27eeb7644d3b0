-- The item fact with ids in place of surrogate keys.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       try_cast(price + freight_value AS DECIMAL(10, 2)) AS total_value
FROM stage_order_items
WHERE order_id IN (SELECT order_id FROM order_rows)
  AND product_id IN (SELECT product_id FROM stage_products)
  AND seller_id IN (SELECT seller_id FROM stage_sellers)
