WITH two AS (
  SELECT product_group, avg(CAST(list_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Halvorsen Cardio')::DOUBLE AS avg_list_a,
    avg(CAST(offer_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Halvorsen Cardio')::DOUBLE AS avg_offer_a,
    CASE WHEN count(*) FILTER (WHERE company = 'Halvorsen Cardio') > 0 THEN coalesce(sum(units) FILTER (WHERE company = 'Halvorsen Cardio'), 0) END AS total_units_a,
    CASE WHEN count(*) FILTER (WHERE company = 'Halvorsen Cardio') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Halvorsen Cardio'), 0) END AS total_cost_a, avg(CAST(list_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Brightwater Medical')::DOUBLE AS avg_list_b,
    avg(CAST(offer_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Brightwater Medical')::DOUBLE AS avg_offer_b,
    CASE WHEN count(*) FILTER (WHERE company = 'Brightwater Medical') > 0 THEN coalesce(sum(units) FILTER (WHERE company = 'Brightwater Medical'), 0) END AS total_units_b,
    CASE WHEN count(*) FILTER (WHERE company = 'Brightwater Medical') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Brightwater Medical'), 0) END AS total_cost_b
  FROM proposals GROUP BY product_group), gp AS (SELECT product_group, avg_list_a, avg_list_b, avg_offer_a, avg_offer_b, avg_list_a - avg_list_b AS diff_list, avg_offer_a - avg_offer_b AS diff_offer FROM two)
SELECT product_group, CASE WHEN avg_list_a IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(avg_list_a::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_list_a::DECIMAL(28,8) * 100) / 100 ELSE round(avg_list_a::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(avg_list_a::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_list_a::DECIMAL(28,8) * 100) / 100 ELSE round(avg_list_a::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS avg_list_a, CASE WHEN avg_list_b IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(avg_list_b::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_list_b::DECIMAL(28,8) * 100) / 100 ELSE round(avg_list_b::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(avg_list_b::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_list_b::DECIMAL(28,8) * 100) / 100 ELSE round(avg_list_b::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS avg_list_b, CASE WHEN avg_offer_a IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(avg_offer_a::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_offer_a::DECIMAL(28,8) * 100) / 100 ELSE round(avg_offer_a::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(avg_offer_a::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_offer_a::DECIMAL(28,8) * 100) / 100 ELSE round(avg_offer_a::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS avg_offer_a, CASE WHEN avg_offer_b IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(avg_offer_b::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_offer_b::DECIMAL(28,8) * 100) / 100 ELSE round(avg_offer_b::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(avg_offer_b::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_offer_b::DECIMAL(28,8) * 100) / 100 ELSE round(avg_offer_b::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS avg_offer_b, CASE WHEN diff_list IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(diff_list::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(diff_list::DECIMAL(28,8) * 100) / 100 ELSE round(diff_list::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(diff_list::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(diff_list::DECIMAL(28,8) * 100) / 100 ELSE round(diff_list::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS diff_list, CASE WHEN diff_offer IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(diff_offer::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(diff_offer::DECIMAL(28,8) * 100) / 100 ELSE round(diff_offer::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(diff_offer::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(diff_offer::DECIMAL(28,8) * 100) / 100 ELSE round(diff_offer::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS diff_offer FROM gp
