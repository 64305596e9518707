WITH p AS (
  SELECT *, regexp_extract(date_text, '^([0-9]{4})([-/])([0-9]{1,2})([-/])([0-9]{1,2})', ['y', 's1', 'm', 's2', 'd']) AS x FROM entry_forms),
v AS (
  SELECT *, CASE WHEN x.y <> '' AND x.s1 = x.s2 THEN try_cast(x.y || '-' || lpad(x.m, 2, '0') || '-' || lpad(x.d, 2, '0') AS DATE) END AS date FROM p)
SELECT form_id, date_text, date, date IS NOT NULL AS accepted FROM v
