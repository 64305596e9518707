WITH tiers AS (
  SELECT proposal_id, product_group, company, offer_price, units, longevity_years,
    CASE WHEN coalesce(mri = 'Y', false) AND coalesce(remote_monitoring = 'Y', false) THEN 'Premium'
         WHEN coalesce(mri = 'Y', false) OR coalesce(remote_monitoring = 'Y', false) THEN 'Mid-Tier'
         ELSE 'Basic' END AS tier
  FROM proposals WHERE offer_price IS NOT NULL), th AS (
  SELECT product_group, tier, count(*)::BIGINT AS devices, coalesce(sum(units), 0)::DOUBLE AS units,
    quantile_cont(offer_price, 0.5) AS threshold
  FROM tiers GROUP BY product_group, tier),
thc AS (
  SELECT *, units / nullif(sum(units) OVER (PARTITION BY product_group), 0) AS coverage FROM th), byt AS (SELECT product_group, max(threshold) FILTER (WHERE tier = 'Basic') AS threshold_basic, max(threshold) FILTER (WHERE tier = 'Mid-Tier') AS threshold_mid_tier, max(threshold) FILTER (WHERE tier = 'Premium') AS threshold_premium FROM thc GROUP BY product_group),
p AS (SELECT product_group, company, count(*)::BIGINT AS devices, avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS avg_price,
  max(offer_price) AS max_price, min(offer_price) AS min_price, CASE WHEN count(units) = count(*) THEN sum(units) END AS units
  FROM tiers GROUP BY product_group, company)
SELECT p.product_group, company, devices, avg_price, max_price, min_price, units,
  CASE WHEN threshold_premium IS NOT NULL AND max_price > threshold_premium THEN 'Above Premium Threshold'
       WHEN threshold_mid_tier IS NOT NULL AND max_price > threshold_mid_tier THEN 'Above Mid-Tier Threshold'
       ELSE 'Within All Thresholds' END AS price_status,
  CASE WHEN avg_price IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(avg_price::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_price::DECIMAL(28,8) * 100) / 100 ELSE round(avg_price::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(avg_price::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(avg_price::DECIMAL(28,8) * 100) / 100 ELSE round(avg_price::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS avg_price_text, CASE WHEN max_price IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(max_price::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(max_price::DECIMAL(28,8) * 100) / 100 ELSE round(max_price::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(max_price::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(max_price::DECIMAL(28,8) * 100) / 100 ELSE round(max_price::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS max_price_text, CASE WHEN min_price IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(min_price::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(min_price::DECIMAL(28,8) * 100) / 100 ELSE round(min_price::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(min_price::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(min_price::DECIMAL(28,8) * 100) / 100 ELSE round(min_price::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS min_price_text
FROM p LEFT JOIN byt ON p.product_group IS NOT DISTINCT FROM byt.product_group
