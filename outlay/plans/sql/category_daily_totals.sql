SELECT date, sum(income) AS amount, count(*)::BIGINT AS entries FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01' AND income <> 0 GROUP BY date
