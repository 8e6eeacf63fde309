"""Warehouse operations: routine loads, retention, the SQL catalog and shared lookups."""
