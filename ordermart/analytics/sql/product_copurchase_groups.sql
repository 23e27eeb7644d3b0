WITH RECURSIVE links(source, target) AS (
    SELECT product_a, product_b FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a FROM products_bought_together
), reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM item_rows
    WHERE product_id NOT IN (SELECT product_b FROM products_bought_together)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = product_id WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
