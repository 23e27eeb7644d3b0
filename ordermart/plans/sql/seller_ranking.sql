SELECT rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank, *
FROM seller_performance
ORDER BY revenue_rank, seller_id
LIMIT 100
