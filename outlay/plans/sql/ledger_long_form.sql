SELECT entry_id, date, 'Income' AS category, income AS amount FROM ledger
UNION ALL SELECT entry_id, date, 'Food & Drink', food_drink FROM ledger
UNION ALL SELECT entry_id, date, 'Rent', rent FROM ledger
UNION ALL SELECT entry_id, date, 'Recreation', recreation FROM ledger
UNION ALL SELECT entry_id, date, 'Fashion', fashion FROM ledger
