WITH sc AS (
  SELECT product_group, company,
    avg(CAST(list_price AS DECIMAL(38,6)))::DOUBLE AS avg_list_price,
    avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS avg_offer_price,
    coalesce(sum(units), 0)::DOUBLE AS total_units,
    avg(CAST(longevity_years AS DECIMAL(38,6)))::DOUBLE AS avg_longevity,
    avg(CAST(warranty_years AS DECIMAL(38,6)))::DOUBLE AS avg_warranty,
    avg(CASE WHEN mri IS NOT NULL THEN (mri = 'Y')::INT END)::DOUBLE AS mri_share,
    avg(CASE WHEN remote_monitoring IS NOT NULL THEN (remote_monitoring = 'Y')::INT END)::DOUBLE AS remote_share,
    avg(CASE WHEN registration_status IS NOT NULL THEN (registration_status = 'Registered')::INT END)::DOUBLE AS registered_share
  FROM proposals GROUP BY product_group, company)
SELECT * FROM sc
