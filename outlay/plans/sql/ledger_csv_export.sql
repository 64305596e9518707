SELECT date, income, food_drink, rent, recreation, fashion FROM ledger
