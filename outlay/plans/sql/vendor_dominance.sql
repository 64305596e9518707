WITH card AS (
WITH sc AS (
  SELECT product_group, company,
    avg(CAST(list_price AS DECIMAL(38,6)))::DOUBLE AS avg_list_price,
    avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS avg_offer_price,
    coalesce(sum(units), 0)::DOUBLE AS total_units,
    avg(CAST(longevity_years AS DECIMAL(38,6)))::DOUBLE AS avg_longevity,
    avg(CAST(warranty_years AS DECIMAL(38,6)))::DOUBLE AS avg_warranty,
    avg(CASE WHEN mri IS NOT NULL THEN (mri = 'Y')::INT END)::DOUBLE AS mri_share,
    avg(CASE WHEN remote_monitoring IS NOT NULL THEN (remote_monitoring = 'Y')::INT END)::DOUBLE AS remote_share,
    avg(CASE WHEN registration_status IS NOT NULL THEN (registration_status = 'Registered')::INT END)::DOUBLE AS registered_share
  FROM proposals GROUP BY product_group, company)
SELECT * FROM sc),
good AS (SELECT product_group, company, coalesce(-avg_list_price, '-infinity'::DOUBLE) AS m0, coalesce(-avg_offer_price, '-infinity'::DOUBLE) AS m1, coalesce(total_units, '-infinity'::DOUBLE) AS m2, coalesce(avg_longevity, '-infinity'::DOUBLE) AS m3, coalesce(avg_warranty, '-infinity'::DOUBLE) AS m4, coalesce(mri_share, '-infinity'::DOUBLE) AS m5, coalesce(remote_share, '-infinity'::DOUBLE) AS m6, coalesce(registered_share, '-infinity'::DOUBLE) AS m7 FROM card),
beaten AS (
  SELECT a.product_group, a.company AS winner, b.company AS loser FROM good a JOIN good b ON a.product_group IS NOT DISTINCT FROM b.product_group
  WHERE a.m0 >= b.m0 AND a.m1 >= b.m1 AND a.m2 >= b.m2 AND a.m3 >= b.m3 AND a.m4 >= b.m4 AND a.m5 >= b.m5 AND a.m6 >= b.m6 AND a.m7 >= b.m7 AND (a.m0 > b.m0 OR a.m1 > b.m1 OR a.m2 > b.m2 OR a.m3 > b.m3 OR a.m4 > b.m4 OR a.m5 > b.m5 OR a.m6 > b.m6 OR a.m7 > b.m7))
SELECT product_group, company,
  (SELECT count(*) FROM beaten x WHERE x.product_group IS NOT DISTINCT FROM g.product_group AND x.winner IS NOT DISTINCT FROM g.company) AS beats,
  (SELECT count(*) FROM beaten x WHERE x.product_group IS NOT DISTINCT FROM g.product_group AND x.loser IS NOT DISTINCT FROM g.company) AS beaten_by
FROM good g
