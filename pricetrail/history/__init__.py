"""SCD Type 2 histories of products, rankings, prices and ratings."""
