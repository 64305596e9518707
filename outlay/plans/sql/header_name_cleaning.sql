-- Each pass numbers the repeated names of a file; ten passes are more than its headers need.
WITH RECURSIVE h AS (
  SELECT file_path, unnest(string_split(regexp_replace(line, '\r$', ''), ',')) AS raw_name,
    generate_subscripts(string_split(regexp_replace(line, '\r$', ''), ','), 1)::BIGINT AS position
  FROM (SELECT DISTINCT file_path, line_number, line FROM ledger_exports) WHERE line_number = 1),
b AS (
  SELECT *, trim(regexp_replace(lower(strip_accents(raw_name)), '[^a-z0-9]+', '_', 'g'), '_') AS base FROM h),
named AS (
  SELECT file_path, position, raw_name, 0 AS pass,
    CASE WHEN base = '' OR regexp_matches(base, '^[0-9]') THEN 'x' || base ELSE base END AS name FROM b
  UNION ALL
  SELECT file_path, position, raw_name, pass + 1,
    name || CASE WHEN row_number() OVER same = 1 THEN '' ELSE '_' || row_number() OVER same END
  FROM named WHERE pass < 10 WINDOW same AS (PARTITION BY file_path, name ORDER BY position))
SELECT file_path, position, raw_name, name AS clean_name FROM named WHERE pass = 10
