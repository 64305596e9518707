WITH a AS (
  SELECT date_trunc('month', date)::DATE AS month, coalesce(sum(income), 0) AS income, coalesce(sum(food_drink), 0) AS food_drink,
    coalesce(sum(rent), 0) AS rent, coalesce(sum(recreation), 0) AS recreation, coalesce(sum(fashion), 0) AS fashion,
    count(*)::BIGINT AS entries
  FROM ledger GROUP BY 1)
SELECT *, food_drink + rent + recreation + fashion AS spending, income - (food_drink + rent + recreation + fashion) AS net FROM a
