SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, category) AS row_no, *
FROM top_categories
QUALIFY row_no <= 10
