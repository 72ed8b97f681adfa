"""DuckDB SQL equivalents of the history queries over the exported tables."""

from pricetrail.warehouse.duckdb_sql import PRODUCT_READINGS, STG_LISTINGS

_SNAPSHOT_TIME = "TIMESTAMP '2026-01-12 05:07:00'"

_ATTRIBUTES = (
    "sku, name, url_key, url, brand_id, brand_name, seller_id, seller_name, category_id, "
    "category_name, is_authentic, thumbnail_url"
)
_CHECK_COLUMNS = (
    "name, url_key, url, brand_id, brand_name, seller_id, seller_name, category_id, is_authentic, "
    "thumbnail_url"
)

_KNOWN_PRODUCTS = f"""
SELECT * FROM ({STG_LISTINGS})
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY category_slug, crawled_at DESC NULLS FIRST, dt DESC, hour DESC) = 1
"""

_DAILY_PRODUCTS = f"""
SELECT *, dt + INTERVAL 6 HOUR AS run_at
FROM ({STG_LISTINGS})
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY hour DESC, category_slug) = 1
"""


def _columns_differ_sql(columns: str) -> str:
    """Build a predicate that is true if version `h` and source row `s` differ in any column."""
    return (
        "("
        + " OR ".join(f"h.{c} IS DISTINCT FROM s.{c}" for c in columns.split(", "))
        + ")"
    )


def _new_version_sql(time: str, open_end: str = "NULL") -> str:
    return f"""
       md5(coalesce(product_id::VARCHAR, '') || '|' || {time}) AS scd_id, product_id, {_ATTRIBUTES},
       {time} AS updated_at, {time} AS valid_from, {open_end}::TIMESTAMP AS valid_to"""


def _single_snapshot_sql(change_predicate: str, extra_columns: str = "") -> str:
    return f"""
WITH source AS ({_KNOWN_PRODUCTS}),
open_versions AS (SELECT * FROM product_history WHERE valid_to IS NULL),
closing AS (
    SELECT h.* FROM open_versions AS h JOIN source AS s USING (product_id) WHERE {change_predicate})
SELECT * REPLACE (IF(scd_id IN (SELECT scd_id FROM closing), {_SNAPSHOT_TIME}, valid_to) AS valid_to)
FROM product_history
UNION ALL BY NAME
SELECT {_new_version_sql(_SNAPSHOT_TIME)}{extra_columns}
FROM source AS s
WHERE EXISTS (FROM closing AS h WHERE h.product_id = s.product_id)
   OR NOT EXISTS (FROM open_versions AS h WHERE h.product_id = s.product_id)
"""


def _daily_replay_sql(
    closes_absent: bool, tombstones: bool, open_end: str = "NULL"
) -> str:
    """Build a recursive CTE that replays one daily run per step, each emitting the full history."""
    is_open = (
        f"(h.valid_to IS NULL OR h.valid_to IS NOT DISTINCT FROM {open_end}::TIMESTAMP)"
    )
    return f"""
WITH RECURSIVE runs AS (
    SELECT row_number() OVER (ORDER BY dt) AS n, dt::DATE + INTERVAL 6 HOUR AS run_at
    FROM silver_listings WHERE dt > '2026-01-02' GROUP BY dt),
source AS (SELECT * FROM ({_DAILY_PRODUCTS}) JOIN runs USING (run_at)),
states AS (
    (SELECT 0::BIGINT AS n, *, 'False' AS is_deleted FROM product_history
     UNION ALL BY NAME SELECT 0::BIGINT AS n)
    UNION ALL (
        WITH reviewed AS (
            SELECT runs.n, h.* EXCLUDE (n), runs.run_at, {is_open} AS was_open,
                   was_open AND s.n IS NOT NULL
                       AND (is_deleted = 'True' OR {_columns_differ_sql(_CHECK_COLUMNS)}) AS changed,
                   was_open AND s.n IS NULL AND is_deleted = 'False' AND {closes_absent} AS gone
            FROM states AS h
            JOIN runs ON runs.n = h.n + 1
            LEFT JOIN source AS s ON s.n = runs.n AND s.product_id = h.product_id)
        SELECT * EXCLUDE (run_at, was_open, changed, gone)
                 REPLACE (IF(changed OR gone, run_at, valid_to) AS valid_to)
        FROM reviewed
        UNION ALL
        SELECT n, md5(scd_id || '|' || run_at), product_id, {_ATTRIBUTES}, run_at, run_at,
               {open_end}::TIMESTAMP, 'True'
        FROM reviewed WHERE gone AND {tombstones}
        UNION ALL
        SELECT n, {_new_version_sql("run_at", open_end)}, 'False'
        FROM source AS s
        WHERE n IN (SELECT n FROM reviewed)
          AND (EXISTS (FROM reviewed AS h WHERE h.product_id = s.product_id AND changed)
               OR NOT EXISTS (FROM reviewed AS h WHERE h.product_id = s.product_id AND was_open))))
SELECT * EXCLUDE (n{"" if tombstones else ", is_deleted"})
FROM states
WHERE n = (SELECT count(*) FROM runs) AND scd_id IS NOT NULL
"""


PRODUCT_SNAPSHOT = _single_snapshot_sql(_columns_differ_sql(_CHECK_COLUMNS))

SNAPSHOT_CHECK_ALL = _single_snapshot_sql(_columns_differ_sql(_ATTRIBUTES))

SNAPSHOT_FIRST_BUILD = (
    f"SELECT {_new_version_sql(_SNAPSHOT_TIME)} FROM ({_KNOWN_PRODUCTS})"
)

SNAPSHOT_ADDED_COLUMN = f"""
SELECT 'carried' AS variant, * FROM ({_single_snapshot_sql(_columns_differ_sql(_CHECK_COLUMNS), ", badge_count")})
UNION ALL
SELECT 'checked', * FROM ({_single_snapshot_sql("true", ", badge_count")})
"""

SNAPSHOT_CHANGE_SET = f"""
WITH source AS (
    SELECT * FROM ({_DAILY_PRODUCTS}) WHERE dt = (SELECT max(dt)::DATE FROM silver_listings)),
open_versions AS (SELECT * FROM product_history WHERE valid_to IS NULL)
SELECT IF(s.product_id IS NULL, 'delete', 'update') AS change_type, scd_id, h.product_id, h.name,
       {_SNAPSHOT_TIME} AS valid_to
FROM open_versions AS h LEFT JOIN source AS s ON h.product_id = s.product_id
WHERE s.product_id IS NULL OR {_columns_differ_sql(_CHECK_COLUMNS)}
UNION
SELECT 'insert', md5(s.product_id || '|' || {_SNAPSHOT_TIME}), s.product_id, s.name, NULL
FROM source AS s LEFT JOIN open_versions AS h ON h.product_id = s.product_id
WHERE h.product_id IS NULL OR {_columns_differ_sql(_CHECK_COLUMNS)}
"""

SNAPSHOT_INVALIDATE_DELETES = _daily_replay_sql(closes_absent=True, tombstones=False)

SNAPSHOT_TOMBSTONES = _daily_replay_sql(closes_absent=True, tombstones=True)

SNAPSHOT_OPEN_SENTINEL = _daily_replay_sql(False, False, open_end="'9999-12-31'")

SNAPSHOT_BACKFILL = f"""
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to)
FROM (
    SELECT {_new_version_sql("run_at")}
    FROM ({_DAILY_PRODUCTS})
    QUALIFY row({_CHECK_COLUMNS}) IS DISTINCT FROM
            lag(row({_CHECK_COLUMNS})) OVER (PARTITION BY product_id ORDER BY dt))
"""

SNAPSHOT_COMPOSITE_KEY = """
SELECT md5(concat_ws('|', product_id, category, valid_from)) AS scd_id, *,
       lead(valid_from) OVER (PARTITION BY product_id, category ORDER BY valid_from) AS valid_to
FROM (
    SELECT product_id, category, seller_id, page, dt::DATE + to_hours(hour::INT) AS valid_from
    FROM silver_listings
    WHERE product_id IS NOT NULL
    QUALIFY row(seller_id, page) IS DISTINCT FROM
            lag(row(seller_id, page)) OVER (PARTITION BY product_id, category ORDER BY dt, hour))
"""

SNAPSHOT_TIMESTAMP = """
WITH source AS (
    SELECT *, received_at::DATE AS run FROM price_feed
    WHERE product_id IS NOT NULL AND crawled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, run ORDER BY crawled_at DESC, update_id DESC) = 1)
SELECT md5(product_id || '|' || crawled_at) AS scd_id, product_id, price, list_price,
       inventory_status, crawled_at AS valid_from,
       lead(crawled_at) OVER (PARTITION BY product_id ORDER BY run) AS valid_to
FROM source AS s
WHERE NOT EXISTS (
    FROM source AS e
    WHERE e.product_id = s.product_id AND e.run < s.run AND e.crawled_at >= s.crawled_at)
"""

RATING_HISTORY = f"""
WITH numbered AS (
    SELECT *, dt + to_hours(hour) AS time,
           row_number() OVER (PARTITION BY product_id ORDER BY dt, hour)
           - row_number() OVER (
               PARTITION BY product_id, rating_average, review_count ORDER BY dt, hour) AS island
    FROM ({PRODUCT_READINGS}))
SELECT product_id, min(time) AS valid_from,
       lead(min(time)) OVER (PARTITION BY product_id ORDER BY min(time)) AS valid_to,
       rating_average, review_count, count(*) AS readings
FROM numbered
GROUP BY product_id, rating_average, review_count, island
"""

ATTRIBUTE_CHANGE_LOG = " UNION ALL ".join(f"""
SELECT product_id, valid_from AS changed_at, '{column}' AS attribute,
       lag({column}::VARCHAR) OVER versions AS old_value, {column}::VARCHAR AS new_value
FROM product_history
WHERE product_id IS NOT NULL
WINDOW versions AS (PARTITION BY product_id ORDER BY valid_from, scd_id)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
""" for column in _ATTRIBUTES.split(", "))
