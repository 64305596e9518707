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
  SELECT *, units / nullif(sum(units) OVER (PARTITION BY product_group), 0) AS coverage FROM th), st AS (
  SELECT t.proposal_id, t.product_group, t.tier, t.offer_price, t.units, h.threshold, t.offer_price > h.threshold AS above,
    CASE WHEN t.offer_price > h.threshold THEN (t.offer_price - h.threshold) * t.units ELSE 0 END AS savings, t.company
  FROM tiers t LEFT JOIN thc h ON t.product_group IS NOT DISTINCT FROM h.product_group AND t.tier = h.tier)
SELECT proposal_id, product_group, tier, offer_price, units, threshold, above, savings FROM st
