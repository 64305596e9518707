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
  SELECT *, units / nullif(sum(units) OVER (PARTITION BY product_group), 0) AS coverage FROM th)
SELECT product_group, tier, devices, units, threshold, coverage, CASE WHEN threshold IS NOT NULL THEN (CASE WHEN (CASE WHEN abs(threshold::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(threshold::DECIMAL(28,8) * 100) / 100 ELSE round(threshold::DECIMAL(28,8), 2)::DOUBLE END + 0.0) < 0 THEN '-' ELSE '' END) || 'S$ ' || format('{:,.2f}', abs((CASE WHEN abs(threshold::DECIMAL(28,8) * 1000 % 20) = 5 THEN trunc(threshold::DECIMAL(28,8) * 100) / 100 ELSE round(threshold::DECIMAL(28,8), 2)::DOUBLE END + 0.0))) END AS threshold_text, CASE WHEN coverage IS NOT NULL THEN format('{:,.1f}', round_even(coverage * 1000, 0) / 10 + 0.0) || '%' END AS coverage_text FROM thc
