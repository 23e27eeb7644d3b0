WITH months AS (
    SELECT category_name_en AS category, year, month, make_date(year, month, 1) AS first_day,
           ifnull(sum(total_value), 0)::DECIMAL(20, 2) AS revenue
    FROM item_rows
    JOIN order_details USING (order_id)
    JOIN product_rows USING (product_id)
    WHERE purchase_date IS NOT NULL AND category_name_en IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, m.year, m.month, m.revenue,
       ifnull(a.revenue, 0) AS prior_month_revenue, ifnull(b.revenue, 0) AS prior_year_revenue,
       (m.revenue - a.revenue)::DOUBLE / nullif(a.revenue, 0)::DOUBLE AS month_growth,
       (m.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0)::DOUBLE AS year_growth
FROM months m
LEFT JOIN months a ON a.category = m.category AND a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category = m.category AND b.first_day = m.first_day - INTERVAL 1 YEAR
