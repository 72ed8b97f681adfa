"""Data tests, freshness, schema contracts and audits."""
