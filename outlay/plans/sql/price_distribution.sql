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
r AS (SELECT product_group, min(offer_price) AS lo, (max(offer_price) - min(offer_price)) / 14.0 AS w FROM tiers GROUP BY product_group),
b AS (SELECT t.product_group, CASE WHEN r.w > 0 THEN least(greatest(ceil((t.offer_price - r.lo) / r.w - 0.5), 0), 14) ELSE 0 END::BIGINT AS bin
      FROM tiers t JOIN r ON t.product_group IS NOT DISTINCT FROM r.product_group),
c AS (SELECT product_group, bin, count(*)::BIGINT AS rows FROM b GROUP BY ALL),
grid AS (SELECT r.product_group, r.lo, r.w, k.bin FROM r, (SELECT range::BIGINT AS bin FROM range(15)) k WHERE r.w > 0 OR k.bin = 0)
SELECT grid.product_group, grid.bin, grid.lo + (grid.bin - 0.5) * grid.w AS bin_lo, grid.lo + (grid.bin + 0.5) * grid.w AS bin_hi,
  coalesce(c.rows, 0)::BIGINT AS rows, byt.threshold_basic, byt.threshold_mid_tier, byt.threshold_premium
FROM grid LEFT JOIN c ON grid.product_group IS NOT DISTINCT FROM c.product_group AND grid.bin = c.bin
LEFT JOIN byt ON grid.product_group IS NOT DISTINCT FROM byt.product_group
