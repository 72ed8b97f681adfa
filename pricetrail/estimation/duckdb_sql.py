"""DuckDB reference query over the exported tables, for the only estimate with an exact SQL form."""

from pricetrail.warehouse.duckdb_sql import DAY_PRICES

DISCOUNT_SALES_RESPONSE = f"""
WITH steps AS (
    SELECT category, discount_rate / 100 AS x, dt - lag(dt) OVER days AS apart,
           quantity_sold - lag(quantity_sold) OVER days AS rise
    FROM ({DAY_PRICES})
    WINDOW days AS (PARTITION BY product_id ORDER BY dt))
SELECT category, count(*) AS examples,
       IF(min(x) < max(x), regr_slope(ln(1 + rise / apart), x), NULL) AS slope,
       IF(min(x) < max(x), regr_intercept(ln(1 + rise / apart), x), NULL) AS intercept
FROM steps WHERE rise >= 0 AND x IS NOT NULL
GROUP BY category
"""
