WITH days AS (
  SELECT date_trunc('month', date)::DATE AS month, category, recorded_at::DATE AS recorded_on, sum(amount::DECIMAL(28, 6)) AS amount FROM (
    SELECT date, recorded_at, 'Food & Drink' AS category, food_drink AS amount FROM ledger
    UNION ALL SELECT date, recorded_at, 'Rent', rent FROM ledger
    UNION ALL SELECT date, recorded_at, 'Recreation', recreation FROM ledger
    UNION ALL SELECT date, recorded_at, 'Fashion', fashion FROM ledger)
  WHERE amount IS NOT NULL GROUP BY ALL),
totals AS (SELECT *, round(sum(amount) OVER (PARTITION BY month, category ORDER BY recorded_on), 2) AS total FROM days)
SELECT month, category, min(recorded_on) AS alerted_on, min_by(total, recorded_on)::DOUBLE AS amount
FROM totals WHERE total > 2000 GROUP BY ALL
