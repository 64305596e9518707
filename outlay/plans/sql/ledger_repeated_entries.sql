WITH g AS (
  SELECT *, min(entry_id) OVER w AS first_entry_id, count(*) OVER w AS copies
  FROM ledger
  WINDOW w AS (PARTITION BY date, income, food_drink, rent, recreation, fashion, recorded_at))
SELECT entry_id, first_entry_id, copies::BIGINT AS copies, date, income, food_drink, rent, recreation, fashion, recorded_at
FROM g WHERE entry_id <> first_entry_id
