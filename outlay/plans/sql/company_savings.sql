WITH tiers AS (
  SELECT proposal_id, product_group, company, offer_price, units,
    CASE WHEN coalesce(mri = 'Y', false) AND coalesce(remote_monitoring = 'Y', false) THEN 'Premium'
         WHEN coalesce(mri = 'Y', false) OR coalesce(remote_monitoring = 'Y', false) THEN 'Mid-Tier'
         ELSE 'Basic' END AS tier
  FROM proposals WHERE offer_price IS NOT NULL),
th AS (
  SELECT product_group, tier, quantile_cont(offer_price, 0.5) AS threshold FROM tiers GROUP BY product_group, tier),
st AS (
  SELECT t.product_group, t.company, t.offer_price > h.threshold AS above,
    CASE WHEN t.offer_price > h.threshold THEN (t.offer_price - h.threshold) * t.units ELSE 0 END AS savings
  FROM tiers t LEFT JOIN th h ON t.product_group IS NOT DISTINCT FROM h.product_group AND t.tier = h.tier),
per AS (
  SELECT product_group, company, count(*)::BIGINT AS devices, count(*) FILTER (WHERE above)::BIGINT AS affected,
    coalesce(sum(savings), 0)::DOUBLE AS savings
  FROM st GROUP BY product_group, company)
SELECT *, savings / nullif(sum(savings) OVER (PARTITION BY product_group), 0) AS savings_share FROM per
