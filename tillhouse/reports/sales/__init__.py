"""Sales, margin and footfall reports."""
