"""List prices, price agreements, base prices and promotions."""
