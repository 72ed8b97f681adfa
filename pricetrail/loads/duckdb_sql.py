"""DuckDB reference SQL for the load queries, run against the exported tables."""

_COLUMNS = "product_id, dt, hour, price, list_price, inventory_status, crawled_at"

_SAME_KEY = "t.product_id = b.product_id AND t.dt = b.dt AND t.hour = b.hour"

_BATCH = """
SELECT * EXCLUDE (update_id, received_at) FROM price_feed
QUALIFY row_number() OVER (
    PARTITION BY product_id, dt, hour ORDER BY crawled_at DESC NULLS LAST, update_id DESC) = 1
"""


def _merge_sql(
    columns: str, when_matched: str, condition: str = _SAME_KEY, batch: str = _BATCH
) -> str:
    return f"""
WITH b AS ({batch}), t AS (FROM stored_prices)
SELECT {columns} FROM (
    SELECT {when_matched} FROM t JOIN b ON {condition}
    UNION ALL BY NAME SELECT * FROM t WHERE NOT EXISTS (FROM b WHERE {condition})
    UNION ALL BY NAME SELECT * FROM b WHERE NOT EXISTS (FROM t WHERE {condition}))
"""


INCREMENTAL_APPEND = f"""
SELECT {_COLUMNS} FROM stored_prices UNION ALL SELECT {_COLUMNS} FROM price_feed
"""

INCREMENTAL_DELETE_INSERT = f"""
SELECT {_COLUMNS} FROM stored_prices AS t
WHERE dt < DATE '2026-01-16' OR NOT EXISTS (FROM price_feed AS b WHERE {_SAME_KEY})
UNION ALL SELECT {_COLUMNS} FROM price_feed
"""

INCREMENTAL_MERGE = _merge_sql(_COLUMNS, "b.*")

INCREMENTAL_MERGE_COLUMNS = _merge_sql(
    _COLUMNS,
    "t.* REPLACE (b.price AS price, b.crawled_at AS crawled_at)",
    f"{_SAME_KEY} AND t.dt >= DATE '2026-01-16'",
)

INCREMENTAL_INSERT_OVERWRITE = f"""
SELECT {_COLUMNS} FROM stored_prices WHERE dt < DATE '2026-01-17'
UNION ALL SELECT {_COLUMNS} FROM ({_BATCH}) WHERE dt >= DATE '2026-01-17'
"""

INCREMENTAL_MICROBATCH = _merge_sql(
    _COLUMNS,
    "b.*",
    batch=f"FROM ({_BATCH}) WHERE dt BETWEEN '2026-01-15' AND '2026-01-19'",
)

INCREMENTAL_FULL_REFRESH = """
WITH updates AS (SELECT DISTINCT *, received_at::DATE AS run FROM price_feed)
SELECT 'full_refresh' AS phase, update_id, product_id, price, crawled_at FROM updates
UNION ALL
SELECT 'incremental', update_id, product_id, price, crawled_at
FROM (SELECT *, (SELECT max(crawled_at) FROM updates AS e WHERE e.run < u.run) AS mark
      FROM updates AS u)
WHERE mark IS NULL OR crawled_at > mark
"""

SCHEMA_CHANGE_APPEND_COLUMNS = _merge_sql(
    "product_id, dt, hour, price, list_price, quantity_sold::INT AS quantity_sold, "
    "inventory_status, crawled_at, page, is_flash_deal",
    "b.*, t.page",
)

SCHEMA_CHANGE_SYNC_COLUMNS = _merge_sql(
    "product_id, dt, hour, price, list_price, quantity_sold, inventory_status, crawled_at, "
    "is_flash_deal",
    "b.*",
)


def column_types(table: str) -> str:
    """Return SQL that lists each `column_name` and `type` of a table, using Spark type names."""
    return f"""
SELECT column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE split_part(lower(column_type), ' ', 1) END AS type
FROM (DESCRIBE {table})
"""


SCHEMA_CHANGE_REPORT = f"""
SELECT column_name, s.type AS source_type, t.type AS target_type,
       CASE WHEN t.type IS NULL THEN 'added' WHEN s.type IS NULL THEN 'removed'
            WHEN s.type <> t.type THEN 'retyped' ELSE 'same' END AS status,
       bool_or(s.type IS DISTINCT FROM t.type) OVER () AS schema_changed
FROM ({column_types("price_feed")}) AS s
FULL JOIN ({column_types("stored_prices")}) AS t USING (column_name)
"""
