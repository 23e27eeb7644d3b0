SELECT seller_id, row_number() OVER ranking AS row_no, total_revenue,
       (sum(total_revenue) OVER ranking)::DECIMAL(20, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM seller_performance
WHERE total_revenue IS NOT NULL
WINDOW ranking AS (ORDER BY total_revenue DESC, seller_id)
