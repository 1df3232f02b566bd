"""Customer balances, payments and loyalty rewards."""
