WITH g AS (
  SELECT product_group, false AS is_total,
    CASE WHEN count(*) FILTER (WHERE company = 'Halvorsen Cardio') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Halvorsen Cardio'), 0) END AS revenue_a,
    CASE WHEN count(*) FILTER (WHERE company = 'Brightwater Medical') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Brightwater Medical'), 0) END AS revenue_b
  FROM proposals GROUP BY product_group),
m AS (
  SELECT * FROM g
  UNION ALL
  SELECT NULL, true, coalesce(sum(revenue_a), 0), coalesce(sum(revenue_b), 0) FROM g)
SELECT product_group, is_total, revenue_a, revenue_b FROM m
