"""Readers for raw tables and files, and writers for the tables that jobs maintain."""
