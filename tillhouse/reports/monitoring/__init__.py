"""Freshness, completeness and consistency checks for data loads."""
