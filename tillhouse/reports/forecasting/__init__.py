"""Planning tables, forecasts and forecast accuracy."""
