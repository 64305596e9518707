WITH g AS (
  SELECT product_group, company, false AS is_total, coalesce(sum(list_price * units), 0) AS total_revenue
  FROM proposals GROUP BY product_group, company)
SELECT * FROM g
UNION ALL
SELECT NULL, company, true, sum(total_revenue) FROM g GROUP BY company
