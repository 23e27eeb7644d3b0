-- One valid version per order and load.
SELECT DISTINCT ON (order_id, loaded_at) *
FROM valid_orders
ORDER BY ALL
