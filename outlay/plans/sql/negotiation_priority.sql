WITH prio AS (
  SELECT proposal_id, product_group, company, device_name, product_code, coalesce(units, 0) AS units, offer_price, list_price,
    mri, remote_monitoring, ((mri = 'Y')::BIGINT + (remote_monitoring = 'Y')::BIGINT) AS features
  FROM proposals
  WHERE registration_status IN ('Registered', 'Pending Approval', 'In the Pipeline')
    AND list_price IS NOT NULL AND offer_price IS NOT NULL AND offer_price <= list_price),
pr AS (SELECT *, units * offer_price * (1 + 0.1 * features) AS score FROM prio)
SELECT * FROM pr
