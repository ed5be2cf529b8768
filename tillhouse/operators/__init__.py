"""Reusable DataFrame transformations that handle data skew, so that no single key can overload a task."""
