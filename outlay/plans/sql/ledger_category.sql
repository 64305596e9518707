SELECT entry_id, date, food_drink AS amount FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01' AND food_drink <> 0
