WITH paid AS (
  SELECT DISTINCT category, amount, date_trunc('month', date)::DATE AS month FROM (
    SELECT date, 'Food & Drink' AS category, food_drink AS amount FROM ledger
    UNION ALL SELECT date, 'Rent', rent FROM ledger
    UNION ALL SELECT date, 'Recreation', recreation FROM ledger
    UNION ALL SELECT date, 'Fashion', fashion FROM ledger) WHERE amount > 0),
steps AS (
  SELECT *, CASE WHEN date_diff('month', lag(month) OVER same, month) > 2 THEN 1 ELSE 0 END AS starts
  FROM paid WINDOW same AS (PARTITION BY category, amount ORDER BY month)),
series AS (SELECT *, sum(starts) OVER (PARTITION BY category, amount ORDER BY month) AS series FROM steps),
found AS (
  SELECT category, amount, min(month) AS first_month, max(month) AS last_month, count(*) AS paid, list(month) AS months
  FROM series GROUP BY category, amount, series HAVING count(*) >= 3)
SELECT category, amount, first_month, last_month, paid,
  list_filter(range(first_month, last_month + INTERVAL 1 DAY, INTERVAL 1 MONTH)::DATE[], lambda m: NOT list_contains(months, m)) AS missed
FROM found
