SELECT date, category, sum(amount) AS amount, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS positive,
  coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS negative, count(*)::BIGINT AS entries
FROM (SELECT date, 'Food & Drink' AS category, food_drink AS amount FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
  UNION ALL SELECT date, 'Rent', rent FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
  UNION ALL SELECT date, 'Recreation', recreation FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
  UNION ALL SELECT date, 'Fashion', fashion FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01') l WHERE amount IS NOT NULL GROUP BY date, category
