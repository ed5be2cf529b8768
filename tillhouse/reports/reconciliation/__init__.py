"""Reconciliation of the fact tables with the independent monthly statement."""
