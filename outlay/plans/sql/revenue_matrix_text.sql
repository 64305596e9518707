WITH g AS (
  SELECT product_group, false AS is_total,
    CASE WHEN count(*) FILTER (WHERE company = 'Halvorsen Cardio') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Halvorsen Cardio'), 0) END AS revenue_a,
    CASE WHEN count(*) FILTER (WHERE company = 'Brightwater Medical') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Brightwater Medical'), 0) END AS revenue_b
  FROM proposals GROUP BY product_group),
m AS (
  SELECT * FROM g
  UNION ALL
  SELECT NULL, true, coalesce(sum(revenue_a), 0), coalesce(sum(revenue_b), 0) FROM g)
SELECT product_group, is_total, CASE WHEN revenue_a IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(revenue_a::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(revenue_a::DECIMAL(28,8) * 100) / 100 ELSE round(revenue_a::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(revenue_a::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(revenue_a::DECIMAL(28,8) * 100) / 100 ELSE round(revenue_a::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS revenue_a_text, CASE WHEN revenue_b IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(revenue_b::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(revenue_b::DECIMAL(28,8) * 100) / 100 ELSE round(revenue_b::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(revenue_b::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(revenue_b::DECIMAL(28,8) * 100) / 100 ELSE round(revenue_b::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS revenue_b_text FROM m
