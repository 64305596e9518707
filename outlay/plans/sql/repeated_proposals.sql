WITH g AS (
  SELECT *, min(proposal_id) OVER w AS first_proposal_id, count(*) OVER w AS copies
  FROM proposals
  WINDOW w AS (PARTITION BY submitted_at, source_file, product_group, company, device_name, product_code,
    list_price, offer_price, units, longevity_years, warranty_years, mri, remote_monitoring, registration_status))
SELECT proposal_id, first_proposal_id, copies::BIGINT AS copies, source_file, sheet_row, product_group, company, device_name
FROM g WHERE proposal_id <> first_proposal_id
