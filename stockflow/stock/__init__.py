"""Event-time analyses of stock movements: balances, returns and lead times."""
