WITH m AS (
  SELECT product_group, company, avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS avg_offer_price, count(*)::BIGINT AS offers
  FROM proposals WHERE offer_price IS NOT NULL GROUP BY product_group, company),
b AS (SELECT *, min(avg_offer_price) OVER (PARTITION BY product_group) AS best_avg_offer_price FROM m)
SELECT product_group, company, offers, avg_offer_price, best_avg_offer_price, avg_offer_price - best_avg_offer_price AS spread,
  (avg_offer_price - best_avg_offer_price) / nullif(best_avg_offer_price, 0) AS spread_share
FROM b
