WITH t AS (
  SELECT * REPLACE (
    regexp_replace(product_group, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product_group,
    regexp_replace(company, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company,
    regexp_replace(device_name, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS device_name,
    regexp_replace(product_code, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product_code,
    regexp_replace(mri, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS mri,
    regexp_replace(remote_monitoring, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS remote_monitoring,
    regexp_replace(registration_status, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS registration_status)
  FROM proposals),
v AS (
  SELECT * REPLACE (
    CASE WHEN product_group NOT IN ('', '-', 'N/A') THEN product_group END AS product_group,
    CASE WHEN company NOT IN ('', '-', 'N/A') THEN company END AS company,
    CASE WHEN device_name NOT IN ('', '-', 'N/A') THEN device_name END AS device_name,
    CASE WHEN product_code NOT IN ('', '-', 'N/A') THEN product_code END AS product_code,
    CASE lower(mri) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' ELSE CASE WHEN mri NOT IN ('', '-', 'N/A') THEN mri END END AS mri,
    CASE lower(remote_monitoring) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' ELSE CASE WHEN remote_monitoring NOT IN ('', '-', 'N/A') THEN remote_monitoring END END AS remote_monitoring,
    CASE WHEN registration_status NOT IN ('', '-', 'N/A') THEN registration_status END AS registration_status)
  FROM t),
product_group_usual AS (
  SELECT lower(product_group) AS folded, arg_min(product_group, (-n, product_group)) AS usual FROM (SELECT product_group, count(*) AS n FROM v WHERE product_group IS NOT NULL GROUP BY ALL) GROUP BY ALL),
company_usual AS (
  SELECT lower(company) AS folded, arg_min(company, (-n, company)) AS usual FROM (SELECT company, count(*) AS n FROM v WHERE company IS NOT NULL GROUP BY ALL) GROUP BY ALL),
device_name_usual AS (
  SELECT lower(device_name) AS folded, arg_min(device_name, (-n, device_name)) AS usual FROM (SELECT device_name, count(*) AS n FROM v WHERE device_name IS NOT NULL GROUP BY ALL) GROUP BY ALL),
product_code_usual AS (
  SELECT lower(product_code) AS folded, arg_min(product_code, (-n, product_code)) AS usual FROM (SELECT product_code, count(*) AS n FROM v WHERE product_code IS NOT NULL GROUP BY ALL) GROUP BY ALL),
mri_usual AS (
  SELECT lower(mri) AS folded, arg_min(mri, (-n, mri)) AS usual FROM (SELECT mri, count(*) AS n FROM v WHERE mri IS NOT NULL GROUP BY ALL) GROUP BY ALL),
remote_monitoring_usual AS (
  SELECT lower(remote_monitoring) AS folded, arg_min(remote_monitoring, (-n, remote_monitoring)) AS usual FROM (SELECT remote_monitoring, count(*) AS n FROM v WHERE remote_monitoring IS NOT NULL GROUP BY ALL) GROUP BY ALL),
registration_status_usual AS (
  SELECT lower(registration_status) AS folded, arg_min(registration_status, (-n, registration_status)) AS usual FROM (SELECT registration_status, count(*) AS n FROM v WHERE registration_status IS NOT NULL GROUP BY ALL) GROUP BY ALL),
u AS (
  SELECT v.* REPLACE (product_group_usual.usual AS product_group, company_usual.usual AS company, device_name_usual.usual AS device_name, product_code_usual.usual AS product_code, mri_usual.usual AS mri, remote_monitoring_usual.usual AS remote_monitoring, registration_status_usual.usual AS registration_status)
  FROM v
  LEFT JOIN product_group_usual ON product_group_usual.folded = lower(v.product_group)
  LEFT JOIN company_usual ON company_usual.folded = lower(v.company)
  LEFT JOIN device_name_usual ON device_name_usual.folded = lower(v.device_name)
  LEFT JOIN product_code_usual ON product_code_usual.folded = lower(v.product_code)
  LEFT JOIN mri_usual ON mri_usual.folded = lower(v.mri)
  LEFT JOIN remote_monitoring_usual ON remote_monitoring_usual.folded = lower(v.remote_monitoring)
  LEFT JOIN registration_status_usual ON registration_status_usual.folded = lower(v.registration_status))
SELECT min(proposal_id) AS proposal_id, submitted_at, source_file, arg_min(sheet_row, proposal_id) AS sheet_row, product_group, company,
  device_name, product_code, list_price, offer_price, units, longevity_years, warranty_years, mri, remote_monitoring, registration_status,
  count(*) AS copies
FROM u GROUP BY ALL
