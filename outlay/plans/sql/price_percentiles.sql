WITH p AS (SELECT unnest([5, 25, 50, 75, 95])::INTEGER AS percentile),
o AS (SELECT product_group, company, list(offer_price ORDER BY offer_price) AS prices FROM proposals WHERE offer_price IS NOT NULL GROUP BY ALL),
m AS (SELECT product_group, list(offer_price ORDER BY offer_price) AS prices FROM proposals WHERE offer_price IS NOT NULL GROUP BY ALL),
own AS (
  SELECT product_group, company, percentile, len(prices)::BIGINT AS offers, prices, (len(prices) - 1) * percentile AS at FROM o, p),
market AS (
  SELECT product_group, percentile, prices, (len(prices) - 1) * percentile AS at FROM m, p)
SELECT own.product_group, own.company, own.percentile, offers,
  own.prices[own.at // 100 + 1] + (own.at % 100) / 100.0 * (own.prices[(own.at + 99) // 100 + 1] - own.prices[own.at // 100 + 1]) AS price,
  market.prices[market.at // 100 + 1]
    + (market.at % 100) / 100.0 * (market.prices[(market.at + 99) // 100 + 1] - market.prices[market.at // 100 + 1]) AS market_price
FROM own JOIN market ON own.product_group IS NOT DISTINCT FROM market.product_group AND own.percentile = market.percentile
