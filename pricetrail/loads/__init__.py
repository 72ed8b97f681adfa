"""Incremental loads of the price feed into the stored price table."""
