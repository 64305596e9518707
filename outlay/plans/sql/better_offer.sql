WITH two AS (
  SELECT product_group, avg(CAST(list_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Halvorsen Cardio')::DOUBLE AS avg_list_a,
    avg(CAST(offer_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Halvorsen Cardio')::DOUBLE AS avg_offer_a,
    CASE WHEN count(*) FILTER (WHERE company = 'Halvorsen Cardio') > 0 THEN coalesce(sum(units) FILTER (WHERE company = 'Halvorsen Cardio'), 0) END AS total_units_a,
    CASE WHEN count(*) FILTER (WHERE company = 'Halvorsen Cardio') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Halvorsen Cardio'), 0) END AS total_cost_a, avg(CAST(list_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Brightwater Medical')::DOUBLE AS avg_list_b,
    avg(CAST(offer_price AS DECIMAL(38,6))) FILTER (WHERE company = 'Brightwater Medical')::DOUBLE AS avg_offer_b,
    CASE WHEN count(*) FILTER (WHERE company = 'Brightwater Medical') > 0 THEN coalesce(sum(units) FILTER (WHERE company = 'Brightwater Medical'), 0) END AS total_units_b,
    CASE WHEN count(*) FILTER (WHERE company = 'Brightwater Medical') > 0 THEN coalesce(sum(list_price * units) FILTER (WHERE company = 'Brightwater Medical'), 0) END AS total_cost_b
  FROM proposals GROUP BY product_group)
SELECT product_group, avg_offer_a, avg_offer_b, CASE WHEN avg_offer_a < avg_offer_b THEN 'Halvorsen Cardio' WHEN avg_offer_a >= avg_offer_b THEN 'Brightwater Medical' END AS better_price FROM two
