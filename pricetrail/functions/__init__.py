"""Column expressions: dates, text, keys, arrays, casts and SQL functions."""
