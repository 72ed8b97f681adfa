"""DuckDB reference queries for the pipeline outputs, run against the exported tables."""

from pricetrail.history.duckdb_sql import PRODUCT_SNAPSHOT, SNAPSHOT_BACKFILL
from pricetrail.ingest.duckdb_sql import (
    BRONZE_GATE,
    BRONZE_TO_SILVER,
    silver_after_overwrite_sql,
)
from pricetrail.warehouse import duckdb_sql as warehouse


def _substitute_tables(sql: str, listings_table: str, history_table: str) -> str:
    return sql.replace("silver_listings", listings_table).replace(
        "product_history", history_table
    )


_PRICE_REPORT = f"""
SELECT date_key, hour, product_key, price, list_price, p.product_id, seller_key, category_key,
       is_current, IF(price <> old_price, old_price, NULL) AS price_cu
FROM ({warehouse.FACT_ROWS})
JOIN ({warehouse.DIM_PRODUCT}) AS p USING (product_key)
"""

DAILY_RUN = f"""
WITH new_silver AS ({silver_after_overwrite_sql(f"FROM ({BRONZE_TO_SILVER}) WHERE dt = '2026-01-12'")}),
new_history AS ({_substitute_tables(PRODUCT_SNAPSHOT, "new_silver", "product_history")})
{_substitute_tables(_PRICE_REPORT, "new_silver", "new_history")}
WHERE EXISTS (
    FROM ({BRONZE_GATE}) AS g
    WHERE g.dt = '2026-01-12' AND g.hour = '12' AND total_rows >= 20 AND few_empty)
"""

_EARLIER_SNAPSHOT = PRODUCT_SNAPSHOT.replace(
    "2026-01-12 05:07:00", "2026-01-11 00:00:00"
)

WAREHOUSE_EXTENSION = f"""
WITH old_silver AS (FROM silver_listings WHERE dt < '2026-01-11'),
old_history AS ({_substitute_tables(_EARLIER_SNAPSHOT, "old_silver", "product_history")}),
new_history AS ({_substitute_tables(PRODUCT_SNAPSHOT, "silver_listings", "old_history")})
{_substitute_tables(_PRICE_REPORT, "silver_listings", "new_history")}
"""

WAREHOUSE_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS relation_name, count(*) AS row_count FROM ({sql})"
    for name, sql in {
        "raw_listings": "FROM silver_listings",
        "stg_listings": warehouse.STG_LISTINGS,
        "stg_price_readings": warehouse.STG_PRICE_READINGS,
        "dim_date": warehouse.DIM_DATE,
        "dim_brand": warehouse.DIM_BRAND,
        "dim_seller": warehouse.DIM_SELLER,
        "dim_category": warehouse.DIM_CATEGORY,
        "dim_product": warehouse.DIM_PRODUCT,
        "fact_price_daily": warehouse.FACT_PRICE_DAILY,
        "fact_price_change": warehouse.FACT_PRICE_CHANGE,
        "product_snapshot": PRODUCT_SNAPSHOT,
    }.items()
)

_VERSION_REPORT = f"""
SELECT scd_id, h.product_id, h.name, h.url, h.valid_from, h.valid_to, p.product_key, seller_key,
       category_key, count(date_key) AS readings, sum(price)::BIGINT AS price_sum,
       count(*) FILTER (price <> old_price) AS price_changes
FROM product_history AS h
JOIN ({warehouse.DIM_PRODUCT}) AS p ON p.product_key = {warehouse.surrogate_key_sql("scd_id")}
LEFT JOIN ({warehouse.FACT_ROWS}) AS f ON f.product_key = p.product_key
GROUP BY ALL
"""

LAKE_REBUILD = f"""
WITH new_silver AS MATERIALIZED ({BRONZE_TO_SILVER.replace("shop.example", "store.example")}),
new_history AS MATERIALIZED ({_substitute_tables(SNAPSHOT_BACKFILL, "new_silver", "new_history")})
{_substitute_tables(_VERSION_REPORT, "new_silver", "new_history")}
"""
