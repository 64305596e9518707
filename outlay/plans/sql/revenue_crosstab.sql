WITH s AS (
  SELECT product_group, company, coalesce(sum(list_price * units), 0) AS revenue FROM proposals GROUP BY ALL)
SELECT g.product_group, false AS is_total, c.company, s.revenue
FROM (SELECT DISTINCT product_group FROM s) AS g CROSS JOIN (SELECT DISTINCT company FROM s) AS c
LEFT JOIN s ON s.product_group IS NOT DISTINCT FROM g.product_group AND s.company IS NOT DISTINCT FROM c.company
UNION ALL
SELECT NULL, true, company, sum(revenue) FROM s GROUP BY company
