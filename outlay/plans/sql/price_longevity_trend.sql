WITH tiers AS (
  SELECT proposal_id, product_group, company, offer_price, units, longevity_years,
    CASE WHEN coalesce(mri = 'Y', false) AND coalesce(remote_monitoring = 'Y', false) THEN 'Premium'
         WHEN coalesce(mri = 'Y', false) OR coalesce(remote_monitoring = 'Y', false) THEN 'Mid-Tier'
         ELSE 'Basic' END AS tier
  FROM proposals WHERE offer_price IS NOT NULL)
SELECT product_group, tier, count(longevity_years)::BIGINT AS points,
  CASE WHEN count(longevity_years) >= 2 AND min(longevity_years) < max(longevity_years) THEN regr_slope(offer_price, longevity_years) END AS slope,
  CASE WHEN count(longevity_years) >= 2 AND min(longevity_years) < max(longevity_years) THEN regr_intercept(offer_price, longevity_years) END AS intercept,
  min(longevity_years) AS min_longevity, max(longevity_years) AS max_longevity
FROM tiers GROUP BY product_group, tier
