"""Column expressions for the fiscal calendar, exact monetary arithmetic and business classifications."""
