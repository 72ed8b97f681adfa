"""DuckDB reference SQL for the catalog queries, run against the exported tables."""

from pricetrail.ingest.duckdb_sql import utc_time_sql
from pricetrail.warehouse.duckdb_sql import PRODUCT_READINGS

_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "BOOLEAN": "(?i)true|false",
}


def _safe_cast_sql(expr: str, dtype: str) -> str:
    value = f"try_cast({expr} AS {dtype})"
    is_valid = {"DOUBLE": f"isfinite({value})", "DATE": f"year({value}) > 0"}.get(
        dtype, "true"
    )
    return f"IF(regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}') AND {is_valid}, {value}, NULL)"


LISTING_DETAIL_ENRICHMENT = f"""
SELECT r.product_id, dt, hour, fetch_id, d.brand.id AS brand_id, d.brand.name AS brand_name,
       d.current_seller.name AS seller_name, d.list_price AS detail_list_price
FROM ({PRODUCT_READINGS}) AS r
LEFT JOIN product_details AS d
       ON d.product_id = r.product_id AND fetched_at <= {utc_time_sql("crawled_at")}
QUALIFY row_number() OVER (
    PARTITION BY r.product_id, dt, hour ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

SPECIFICATION_SAFE_CAST = f"""
WITH groups AS (
    SELECT fetch_id, generate_subscripts(specifications, 1)::INT AS group_no,
           unnest(specifications).attributes AS attributes
    FROM product_details),
pairs AS (
    SELECT fetch_id, group_no, generate_subscripts(attributes, 1)::INT AS attribute_no,
           unnest(attributes).code AS code, unnest(attributes).value AS raw_value
    FROM groups)
SELECT * EXCLUDE (text), {_safe_cast_sql("text", "BIGINT")} AS as_integer,
       {_safe_cast_sql("text", "DOUBLE")} AS as_number, {_safe_cast_sql("text", "DATE")} AS as_date,
       {_safe_cast_sql("text", "BOOLEAN")} AS as_boolean
FROM (SELECT *, trim(raw_value, ' ') AS text FROM pairs)
"""

DETAIL_ARRAY_FIELDS = """
SELECT fetch_id, coalesce([b.name FOR b IN breadcrumbs], []) || [categories.name] AS category_path,
       len(category_path)::INT AS depth,
       CASE WHEN benefits IS NOT NULL OR warranty_info IS NOT NULL
            THEN coalesce([b.text FOR b IN benefits], [])
                 || coalesce([w.value FOR w IN warranty_info], []) END AS perks,
       [price, list_price] AS price_pair
FROM product_details
"""

FETCH_CALENDAR_PERIODS = """
SELECT fetch_id, fetched_at + INTERVAL 7 HOUR AS local_time,
       date_trunc('hour', local_time) AS hour_start,
       date_trunc('week', local_time)::DATE AS week_start, week_start + 6 AS week_end,
       date_trunc('month', local_time)::DATE AS month_start, last_day(local_time) AS month_end,
       date_trunc('quarter', local_time)::DATE AS quarter_start,
       last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_end,
       make_date(year(local_time), 12, 31) AS year_end,
       local_time + INTERVAL 2 MONTH AS plus_two_months,
       local_time - INTERVAL 36 HOUR AS minus_36_hours
FROM product_details
"""

VERSION_AGE_BOUNDARIES = """
SELECT scd_id, fetch_id, date_diff('year', a, b) AS years, date_diff('quarter', a, b) AS quarters,
       date_diff('month', a, b) AS months,
       trunc(date_diff('day', a, b) / 7)::BIGINT + (a <= b AND dayofweek(a) > dayofweek(b))::INT
           - (a > b AND dayofweek(a) <= dayofweek(b))::INT AS weeks,
       date_diff('day', a, b) AS days, date_diff('hour', a, b) AS hours,
       date_diff('minute', a, b) AS minutes, date_diff('second', a, b) AS seconds,
       date_diff('millisecond', a, b) AS milliseconds,
       date_diff('microsecond', a, b) AS microseconds
FROM (SELECT scd_id, fetch_id, valid_from AS a, fetched_at AS b
      FROM product_history JOIN product_details USING (product_id))
"""

PRODUCT_TEXT_FIELDS = """
SELECT scd_id, brand_name || ' / ' || name AS label, length(name)::INT AS name_length,
       md5(name) AS name_hash, replace(url_key, '-', ' ') AS slug_words,
       instr(url_key, '-')::INT AS dash_position,
       string_split(url_key || '-', '-')[2] AS second_token,
       string_split(url_key, '-')[-1] AS last_token, right(sku, 4) AS sku_tail,
       substr(sku, 5) AS sku_rest, is_authentic::VARCHAR AS authentic_text
FROM product_history
"""

SELLER_PRODUCT_LISTS = """
WITH offers AS (FROM silver_listings WHERE seller_id IS NOT NULL AND product_id IS NOT NULL),
best AS (
    SELECT seller_id, list(product_id ORDER BY sold DESC NULLS LAST, product_id)[:5] AS ids
    FROM (SELECT seller_id, product_id, max(quantity_sold) AS sold FROM offers GROUP BY ALL)
    GROUP BY seller_id)
SELECT seller_id, count(DISTINCT product_id) AS products,
       string_agg(DISTINCT category, ', ' ORDER BY category) AS category_list,
       array_to_string(ids, '|') AS top_products, min(brand_name) AS any_brand,
       bool_or(is_authentic) AS any_authentic
FROM offers JOIN best USING (seller_id)
GROUP BY seller_id, ids
"""

CATALOG_TURNOVER = """
WITH sets AS (
    SELECT category, dt::DATE AS dt, list(DISTINCT product_id) AS ids
    FROM silver_listings WHERE product_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, lag(dt) OVER days AS previous_dt, coalesce(lag(ids) OVER days, []) AS previous,
           coalesce(flatten(list(ids) OVER (
               days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM sets WINDOW days AS (PARTITION BY category ORDER BY dt))
SELECT category, dt, previous_dt, len(ids) - len(list_intersect(ids, previous)) AS entered,
       len(list_intersect(ids, previous)) AS retained, len(previous) - retained AS departed,
       len(list_intersect(ids, earlier)) - retained AS came_back
FROM compared
"""

RELISTED_PRODUCT_GROUPS = """
WITH RECURSIVE marks AS (
    SELECT DISTINCT product_id,
           unnest(['sku ' || nullif(sku, ''), 'picture ' || nullif(thumbnail_url, '')]) AS mark
    FROM silver_listings WHERE product_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.product_id AS one, b.product_id AS other
    FROM marks AS a JOIN marks AS b USING (mark)),
reached AS (
    SELECT product_id, product_id AS origin FROM marks
    UNION SELECT other, origin FROM reached JOIN links ON one = product_id WHERE origin < other)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
"""

SELLER_CSV_LOAD = f"""
WITH split AS (
    SELECT [nullif(IF(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM seller_csv_lines
    WHERE line <> 'seller_id,seller_name,postal_code,joined_on,commission_rate,is_official')
SELECT {_safe_cast_sql("f[1]", "BIGINT")} AS seller_id, f[2] AS seller_name, f[3] AS postal_code,
       {_safe_cast_sql("f[4]", "DATE")} AS joined_on, {_safe_cast_sql("f[5]", "DOUBLE")} AS commission_rate,
       {_safe_cast_sql("f[6]", "BOOLEAN")} AS is_official
FROM split
WHERE len(f) = 6 AND (seller_id IS NULL) = (f[1] IS NULL) AND (joined_on IS NULL) = (f[4] IS NULL)
  AND (commission_rate IS NULL) = (f[5] IS NULL) AND (is_official IS NULL) = (f[6] IS NULL)
"""

DETAIL_FETCH_BACKLOG = """
SELECT DISTINCT product_id, IF(last_fetch IS NULL, 'never_fetched', 'outdated') AS reason
FROM (SELECT DISTINCT product_id FROM silver_listings WHERE product_id IS NOT NULL)
LEFT JOIN (SELECT product_id, max(fetched_at) AS last_fetch FROM product_details GROUP BY ALL)
    USING (product_id)
LEFT JOIN (FROM product_history
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from) > 1)
    USING (product_id)
WHERE last_fetch IS NULL OR valid_from > last_fetch
"""
