SELECT entry_id, date, income, food_drink, rent, recreation, fashion FROM ledger WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
