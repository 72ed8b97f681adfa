"""The raw table, the staging views and the star schema."""
