"""Stock positions from the stock feeds and the inventory ledger."""
