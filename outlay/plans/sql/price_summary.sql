WITH tiers AS (
  SELECT proposal_id, product_group, company, offer_price, units, longevity_years,
    CASE WHEN coalesce(mri = 'Y', false) AND coalesce(remote_monitoring = 'Y', false) THEN 'Premium'
         WHEN coalesce(mri = 'Y', false) OR coalesce(remote_monitoring = 'Y', false) THEN 'Mid-Tier'
         ELSE 'Basic' END AS tier
  FROM proposals WHERE offer_price IS NOT NULL), s AS (
  SELECT product_group, min(offer_price) AS mn, quantile_cont(offer_price, 0.25) AS q1, quantile_cont(offer_price, 0.5) AS md,
    avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS mean, quantile_cont(offer_price, 0.75) AS q3, max(offer_price) AS mx,
    CASE WHEN count(units) = count(*) AND sum(units) <> 0 THEN sum(offer_price * units) / sum(units) END AS wm
  FROM tiers GROUP BY product_group),
u AS (
  SELECT t.product_group, CASE WHEN count(*) = count(t.units) THEN coalesce(sum(t.units), 0) END AS utm
  FROM tiers t JOIN s ON t.product_group IS NOT DISTINCT FROM s.product_group AND t.offer_price <= s.md GROUP BY t.product_group)
SELECT s.product_group, (CASE WHEN abs(mn::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(mn::DECIMAL(28,8) * 100) / 100 ELSE round(mn::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS min_price, (CASE WHEN abs(q1::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(q1::DECIMAL(28,8) * 100) / 100 ELSE round(q1::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS q1_price, (CASE WHEN abs(md::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(md::DECIMAL(28,8) * 100) / 100 ELSE round(md::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS median_price, (CASE WHEN abs(mean::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(mean::DECIMAL(28,8) * 100) / 100 ELSE round(mean::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS mean_price,
  (CASE WHEN abs(q3::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(q3::DECIMAL(28,8) * 100) / 100 ELSE round(q3::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS q3_price, (CASE WHEN abs(mx::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(mx::DECIMAL(28,8) * 100) / 100 ELSE round(mx::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS max_price, (CASE WHEN abs(wm::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(wm::DECIMAL(28,8) * 100) / 100 ELSE round(wm::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS weighted_mean, (CASE WHEN abs(utm::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(utm::DECIMAL(28,8) * 100) / 100 ELSE round(utm::DECIMAL(28,8), 2)::DOUBLE END + 0.0) AS units_to_median
FROM s LEFT JOIN u ON s.product_group IS NOT DISTINCT FROM u.product_group
