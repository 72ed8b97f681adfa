"""DuckDB SQL equivalents of the data quality queries, run against the exported tables."""

from pricetrail.ingest.duckdb_sql import utc_time_sql
from pricetrail.loads.duckdb_sql import column_types
from pricetrail.warehouse import duckdb_sql as warehouse

CHECK_NOT_NULL = """
SELECT product_id, dt, hour, category, name, seller_id, list_price, crawled_at
FROM silver_listings
WHERE inventory_status = 'available' AND price IS NULL
"""

CHECK_UNIQUE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, product_id, dt::DATE AS dt, hour::INT AS hour, count(*) AS n_records
FROM {table} WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
""" for table in ("silver_listings", "stored_prices"))

CHECK_ACCEPTED_VALUES = """
SELECT inventory_status AS value_field, count(*) AS n_records
FROM silver_listings
WHERE inventory_status NOT IN ('available', 'out_of_stock', 'discontinued')
GROUP BY ALL
"""

CHECK_RELATIONSHIPS = """
SELECT product_id, dt, hour, category
FROM silver_listings ANTI JOIN product_history USING (product_id)
WHERE product_id IS NOT NULL
"""

CHECK_SEVERITY = """
WITH measured(check_name, failures, warn_above, error_above) AS (
    SELECT 'price_present', count(*), 0, 1000 FROM silver_listings WHERE price IS NULL
    UNION ALL
    SELECT 'seller_present', least(count(*), 100), 10, 99
    FROM silver_listings WHERE price > 0 AND seller_id IS NULL
    UNION ALL
    SELECT 'status_known', count(*), 100, 10000 FROM silver_listings
    WHERE inventory_status NOT IN ('available', 'out_of_stock', 'discontinued')
    UNION ALL
    SELECT 'sku_one_product', count(sku), 50, 5000
    FROM (SELECT sku FROM silver_listings GROUP BY sku HAVING count(DISTINCT product_id) > 1)
    UNION ALL
    SELECT 'list_price_present', count(*), 0, 0 FROM silver_listings WHERE list_price IS NULL)
SELECT check_name, failures, failures > warn_above AS should_warn,
       failures > error_above AS should_error,
       CASE WHEN should_error THEN 'error' WHEN should_warn THEN 'warn' ELSE 'pass' END AS status
FROM measured
"""


def _model_tests_sql(
    model_name: str, model_sql: str, not_null: str, unique: str = ""
) -> str:
    not_null_queries = [
        f"SELECT '{column}', 'not_null', count(*) FROM model WHERE {column} IS NULL"
        for column in not_null.split()
    ]
    uniqueness_queries = [
        f"SELECT '{column}', 'unique', count({column}) "
        f"FROM (SELECT {column} FROM model GROUP BY ALL HAVING count(*) > 1)"
        for column in unique.split()
    ]
    return f"""(
WITH model AS ({model_sql})
SELECT '{model_name}' AS model_name, *, failures = 0 AS passed
FROM ({" UNION ALL ".join(not_null_queries + uniqueness_queries)}) AS tests(column_name, test_name, failures))
"""


WAREHOUSE_TEST_SUITE = " UNION ALL ".join(
    [
        _model_tests_sql(
            "dim_date", warehouse.DIM_DATE, "date_key ngay", "date_key ngay"
        ),
        _model_tests_sql(
            "dim_brand", warehouse.DIM_BRAND, "brand_key brand_id", "brand_key brand_id"
        ),
        _model_tests_sql(
            "dim_seller",
            warehouse.DIM_SELLER,
            "seller_key seller_id",
            "seller_key seller_id",
        ),
        _model_tests_sql(
            "dim_category",
            warehouse.DIM_CATEGORY,
            "category_key category_id",
            "category_key category_id",
        ),
        _model_tests_sql(
            "dim_product",
            warehouse.DIM_PRODUCT,
            "product_key product_id",
            "product_key",
        ),
        _model_tests_sql(
            "fact_price_daily",
            warehouse.FACT_PRICE_DAILY,
            "date_key hour product_key price",
        ),
        _model_tests_sql(
            "fact_price_change",
            warehouse.FACT_PRICE_CHANGE,
            "date_key product_key changed_at price_moi",
        ),
        _model_tests_sql(
            "stg_price_readings", warehouse.STG_PRICE_READINGS, "product_id dt hour"
        ),
        _model_tests_sql(
            "product_history", "FROM product_history", "product_id valid_from"
        ),
    ]
)

SOURCE_FRESHNESS = f"""
WITH latest(source_name, max_loaded_at) AS (
    SELECT 'silver_listings', max({utc_time_sql("crawled_at")}) FROM silver_listings
    UNION ALL SELECT 'product_history', max(updated_at) FROM product_history
    UNION ALL SELECT 'stored_prices', max(crawled_at) FROM stored_prices
    UNION ALL SELECT 'price_feed', max(received_at) FROM price_feed WHERE price IS NOT NULL
    UNION ALL SELECT 'product_details', max(fetched_at) FROM product_details)
SELECT *, date_diff('second', max_loaded_at, TIMESTAMP '2026-01-23 12:00:00') AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 14 * 86400 THEN 'error'
            WHEN age_seconds > 7 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM latest
"""

TABLE_DIFF = """
WITH actual AS (
    SELECT product_id, dt, hour, price, inventory_status
    FROM price_feed WHERE dt IN (SELECT dt FROM stored_prices)),
expected AS (
    SELECT product_id, dt, hour, price, inventory_status
    FROM stored_prices WHERE dt IN (SELECT dt FROM price_feed))
SELECT *, count(*) AS surplus
FROM (SELECT *, 'actual' AS actual_or_expected FROM (FROM actual EXCEPT ALL FROM expected)
      UNION ALL SELECT *, 'expected' FROM (FROM expected EXCEPT ALL FROM actual))
GROUP BY ALL
"""

SCHEMA_CONTRACT_CHECK = f"""
WITH declared(column_name, declared_type) AS (VALUES
    ('dt', 'date'), ('hour', 'int'), ('product_id', 'bigint'), ('price', 'bigint'),
    ('list_price', 'bigint'), ('discount_rate', 'int'), ('quantity_sold', 'bigint'),
    ('inventory_status', 'string'), ('crawled_at', 'timestamp'))
SELECT column_name, declared_type, type AS actual_type,
       CASE WHEN type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'undeclared'
            WHEN type <> declared_type THEN 'wrong_type' ELSE 'ok' END AS verdict,
       bool_and(type IS NOT DISTINCT FROM declared_type) OVER () AS contract_holds
FROM declared FULL JOIN ({column_types("stored_prices")}) USING (column_name)
"""

HISTORY_INTEGRITY_AUDIT = """
SELECT product_id, count(*) AS versions, count(*) FILTER (valid_to IS NULL) AS open_versions,
       count(*) FILTER (valid_from::DATE = valid_to::DATE) AS same_day_versions,
       count(*) FILTER (valid_to < successor) AS gap_count,
       count(successor) FILTER (valid_to IS NULL OR valid_to > successor) AS overlap_count,
       product_id IS NOT NULL AND open_versions = 1 AND gap_count + overlap_count = 0 AS sound
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id)
                    AS successor
      FROM product_history)
GROUP BY product_id
"""

FACT_COVERAGE_AUDIT = f"""
WITH readings AS (
    SELECT dt, count(*) AS listings,
           CASE WHEN product_id IS NULL THEN 'no_product_id'
                WHEN dt NOT BETWEEN '2020-01-01' AND '2035-12-31' THEN 'outside_calendar'
                WHEN EXISTS (FROM ({warehouse.VERSION_SPANS}) AS v
                             WHERE v.product_id = l.product_id
                               AND dt::DATE BETWEEN first_day AND last_day) THEN 'in_fact'
                ELSE 'no_version' END AS fate
    FROM silver_listings AS l GROUP BY product_id, dt, hour)
SELECT dt::DATE AS dt, sum(listings)::BIGINT AS listings, count(*) AS readings,
       count(*) FILTER (fate = 'no_product_id') AS no_product_id,
       count(*) FILTER (fate = 'outside_calendar') AS outside_calendar,
       count(*) FILTER (fate = 'no_version') AS no_version,
       count(*) FILTER (fate = 'in_fact') AS in_fact
FROM readings GROUP BY dt
"""

ZERO_PRICE_AUDIT = """
SELECT dt::DATE AS dt, category, count(*) FILTER (price > 0) AS priced,
       count(*) FILTER (price = 0 AND inventory_status <> 'available') AS out_of_stock,
       count(*) FILTER (price = 0 AND inventory_status = 'available') AS suspect,
       count(*) - priced - out_of_stock - suspect AS unclear,
       avg(price) FILTER (price > 0) AS avg_price
FROM silver_listings GROUP BY dt, category
"""

MISSED_CRAWL_DAYS = """
WITH listed AS (SELECT dt::DATE AS dt, hour, category FROM silver_listings),
spine AS (
    SELECT category,
           unnest(generate_series((SELECT min(dt) FROM listed WHERE dt >= '2020-01-01'),
                                  (SELECT max(dt) FROM listed), INTERVAL 1 DAY))::DATE AS dt
    FROM (SELECT DISTINCT category FROM crawl_categories))
SELECT dt, category, row_number() OVER so_far::INT AS day_number, count(DISTINCT hour) AS runs,
       count(hour) AS listings, count(hour) = 0 AS missed,
       max(IF(count(hour) > 0, dt, NULL)) OVER so_far AS last_crawled
FROM spine LEFT JOIN listed USING (dt, category)
GROUP BY dt, category
WINDOW so_far AS (PARTITION BY category ORDER BY dt)
"""

DISCOUNT_RATE_FUNCTION = """
SELECT product_id, dt, hour, category, price, list_price, discount_rate,
       CASE WHEN price > 0 AND price <= list_price
            THEN ((200 * (list_price::HUGEINT - price) // list_price + 1) // 2)::INT END
           AS computed_rate
FROM silver_listings
WHERE computed_rate IS NOT NULL AND computed_rate IS DISTINCT FROM discount_rate
"""

FACT_GRAIN_CHECK = " UNION ALL ".join(
    f"""
SELECT '{name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS fact_rows,
       coalesce(sum(n) FILTER (gappy), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (n > 1 AND NOT gappy) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (NOT gappy), 0)::BIGINT AS surplus_rows,
       repeated_keys = 0 AS passed
FROM (SELECT count(*) AS n, {" OR ".join(f"{column} IS NULL" for column in key)} AS gappy
      FROM ({warehouse.FACT_ROWS}) WHERE {predicate} GROUP BY {", ".join(key)})
"""
    for name, predicate, key in [
        ("daily_version", "true", ("date_key", "hour", "product_key")),
        ("daily_product", "true", ("date_key", "hour", "product_id")),
        ("change_version", "price <> old_price", ("product_key", "crawled_at")),
        ("change_product", "price <> old_price", ("product_id", "crawled_at")),
    ]
)
