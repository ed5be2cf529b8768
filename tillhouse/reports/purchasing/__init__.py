"""Reports on goods receipts, open purchase orders and vendor returns."""
