WITH o AS (
  SELECT *, coalesce(longevity_years, '-infinity'::DOUBLE) AS l, coalesce(warranty_years, '-infinity'::DOUBLE) AS w,
    coalesce(mri = 'Y', false) AS m, coalesce(remote_monitoring = 'Y', false) AS r
  FROM proposals WHERE registration_status IN ('Registered', 'Pending Approval', 'In the Pipeline')
    AND list_price IS NOT NULL AND offer_price IS NOT NULL AND offer_price <= list_price),
best AS (
  SELECT o.proposal_id, min((a.offer_price, a.proposal_id, coalesce('=' || a.company, ''))) AS a
  FROM o JOIN o AS a ON a.product_group IS NOT DISTINCT FROM o.product_group AND a.company IS DISTINCT FROM o.company
    AND a.offer_price < o.offer_price AND a.l >= o.l AND a.w >= o.w AND a.m >= o.m AND a.r >= o.r
  GROUP BY o.proposal_id)
SELECT o.proposal_id, product_group, company, offer_price, a[2], CASE WHEN a[3] <> '' THEN a[3][2:] END, a[1],
  coalesce((offer_price - a[1]) * coalesce(units, 0), 0)
FROM o LEFT JOIN best USING (proposal_id)
