SELECT year(p)::INTEGER AS year, month(p)::INTEGER AS month, count(*) AS purchased, count(a) AS approved,
       count(c) FILTER (a IS NOT NULL) AS shipped,
       count(d) FILTER (a IS NOT NULL AND c IS NOT NULL) AS delivered,
       count(*) FILTER (status = 'canceled') AS canceled,
       count(*) FILTER (a < p OR c < p OR d < p OR c < a OR d < a OR d < c) AS out_of_sequence
FROM stage_orders AS o(id, customer, status, p, a, c, d)
WHERE p IS NOT NULL
GROUP BY ALL
