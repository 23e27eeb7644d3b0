WITH sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
           sum(price)::DECIMAL(20, 2) AS total_revenue, sum(freight_value)::DECIMAL(20, 2) AS total_freight_charged,
           (sum(price) * 100)::HUGEINT AS cents, count(price) AS n,
           (SELECT (sum(price) * 100)::HUGEINT FROM item_rows) AS all_cents
    FROM item_rows
    GROUP BY seller_id
)
SELECT seller_id, city AS seller_city, state AS seller_state,
       total_orders, total_items_sold, total_revenue, total_freight_charged,
       (sign(cents) * ((abs(cents) * 20000 + n) // nullif(2 * n, 0)) * 0.000001)::DECIMAL(14, 6) AS avg_item_price,
       try_cast(sign(cents * all_cents)
                * ((abs(cents) * 2000000 + abs(all_cents)) // nullif(2 * abs(all_cents), 0)) * 0.0001
                AS DECIMAL(9, 4)) AS revenue_share_pct
FROM sales
JOIN seller_rows USING (seller_id)
