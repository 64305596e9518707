WITH r AS (
  SELECT product_group, company, CAST(nullif(regexp_extract(source_file, 'round_([0-9]+)', 1), '') AS BIGINT) AS round,
    count(*)::BIGINT AS rows, count(offer_price)::BIGINT AS offers,
    avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS avg_offer_price,
    min(offer_price) AS min_offer_price, max(offer_price) AS max_offer_price
  FROM proposals GROUP BY ALL),
h AS (
  SELECT *,
    CASE WHEN round IS NOT NULL THEN lag(round) OVER w END AS previous_round,
    CASE WHEN round IS NOT NULL THEN lag(avg_offer_price) OVER w END AS previous_avg_offer_price
  FROM r WINDOW w AS (PARTITION BY product_group, company ORDER BY round NULLS LAST))
SELECT product_group, company, round, rows, offers, avg_offer_price, min_offer_price, max_offer_price,
  previous_round, previous_avg_offer_price, avg_offer_price - previous_avg_offer_price AS change,
  (avg_offer_price - previous_avg_offer_price) / nullif(previous_avg_offer_price, 0) AS change_share
FROM h
