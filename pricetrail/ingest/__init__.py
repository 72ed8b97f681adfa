"""Ingestion of fetched pages into Bronze and Silver, and maintenance of both layers."""
