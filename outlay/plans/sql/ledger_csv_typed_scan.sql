WITH l AS (
  SELECT file_path, line_number, regexp_replace(line, '\r$', '') AS line FROM (SELECT DISTINCT file_path, line_number, line FROM ledger_exports)),
f AS (
  SELECT file_path, line_number, list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN trim(x) LIKE '"%"' AND length(trim(x)) >= 2 THEN trim(replace(trim(x)[2:-2], '""', '"')) ELSE trim(x) END) AS fields
  FROM l WHERE line_number > 1 AND trim(line) <> ''),
h AS (
  SELECT file_path, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN trim(x) LIKE '"%"' AND length(trim(x)) >= 2 THEN trim(replace(trim(x)[2:-2], '""', '"')) ELSE trim(x) END) AS header
  FROM l WHERE line_number = 1),
c AS (
  SELECT f.file_path, f.line_number, CASE WHEN list_position(header, 'date') > 0 THEN nullif(nullif(fields[list_position(header, 'date')], ''), 'NA') END AS date, CASE WHEN list_position(header, 'Income') > 0 THEN nullif(nullif(fields[list_position(header, 'Income')], ''), 'NA') END AS income, CASE WHEN list_position(header, 'Food & Drink') > 0 THEN nullif(nullif(fields[list_position(header, 'Food & Drink')], ''), 'NA') END AS food_drink, CASE WHEN list_position(header, 'Rent') > 0 THEN nullif(nullif(fields[list_position(header, 'Rent')], ''), 'NA') END AS rent, CASE WHEN list_position(header, 'Recreation') > 0 THEN nullif(nullif(fields[list_position(header, 'Recreation')], ''), 'NA') END AS recreation, CASE WHEN list_position(header, 'Fashion') > 0 THEN nullif(nullif(fields[list_position(header, 'Fashion')], ''), 'NA') END AS fashion FROM f JOIN h USING (file_path))
SELECT file_path, line_number, CASE WHEN regexp_full_match(date, '([0-9]{4})([-/])([0-9]{1,2})([-/])([0-9]{1,2})') AND regexp_extract(date, '^[0-9]{4}([-/])', 1) = regexp_extract(date, '^[0-9]{4}[-/][0-9]{1,2}([-/])', 1) THEN try_cast(regexp_extract(date, '^([0-9]{4})', 1) || '-' || lpad(regexp_extract(date, '^[0-9]{4}[-/]([0-9]{1,2})', 1), 2, '0') || '-' || lpad(regexp_extract(date, '([0-9]{1,2})$', 1), 2, '0') AS DATE) END AS date, CASE WHEN regexp_full_match(income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(income AS DOUBLE) END AS income, CASE WHEN regexp_full_match(food_drink, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(food_drink AS DOUBLE) END AS food_drink, CASE WHEN regexp_full_match(rent, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(rent AS DOUBLE) END AS rent, CASE WHEN regexp_full_match(recreation, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(recreation AS DOUBLE) END AS recreation, CASE WHEN regexp_full_match(fashion, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(fashion AS DOUBLE) END AS fashion FROM c
