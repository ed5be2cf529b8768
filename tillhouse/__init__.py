"""Retail sales, stock and purchasing analytics on Apache Spark."""

__version__ = "0.2.0"
