SELECT s.region AS seller_region, o.region AS customer_region, count(*) AS item_count,
       count(DISTINCT order_id) AS total_orders, sum(price)::DECIMAL(20, 2) AS total_price,
       sum(freight_value)::DECIMAL(20, 2) AS total_freight, sum(volume_cm3)::DECIMAL(22, 2) AS total_volume_cm3,
       (sum(freight_value) FILTER (weight_g > 0))::DOUBLE
           / (sum(weight_g::DOUBLE / 1000) FILTER (weight_g > 0 AND freight_value IS NOT NULL)) AS freight_per_kg
FROM item_rows
JOIN order_details o USING (order_id)
JOIN seller_rows s USING (seller_id)
JOIN product_rows USING (product_id)
GROUP BY ALL
