"""Audits of key integrity, fact table grain and raw data quality."""
