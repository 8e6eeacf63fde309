"""Build, refresh, merge and verify materialized aggregates."""
