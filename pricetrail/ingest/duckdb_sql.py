"""DuckDB SQL equivalents of the ingestion queries, run against the exported tables."""

from pyspark.sql.types import ArrayType, DataType, StructType

from pricetrail.sources.schemas import LISTING


def _matches_type_sql(value: str, data_type: DataType) -> str:
    """Return a SQL predicate checking that a JSON value is absent, null or of type `data_type`."""
    json_type = f"json_type({value})"
    if isinstance(data_type, StructType):
        field_checks = (
            _matches_type_sql(f"({value} -> '{field.name}')", field.dataType)
            for field in data_type
        )
        type_check = f"{json_type} = 'OBJECT' AND " + " AND ".join(field_checks)
    elif isinstance(data_type, ArrayType):
        elements = f"json_extract({value}, '$[*]')"
        mismatches = f"[e FOR e IN {elements} IF NOT {_matches_type_sql('e', data_type.elementType)}]"
        type_check = f"{json_type} = 'ARRAY' AND len({mismatches}) = 0"
    else:
        is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT')"
        type_check = {
            "string": f"{json_type} = 'VARCHAR'",
            "double": f"({is_integer} OR {json_type} = 'DOUBLE')",
            "bigint": f"{is_integer} AND try_cast({value} AS BIGINT) IS NOT NULL",
            "int": f"{is_integer} AND try_cast({value} AS INT) IS NOT NULL",
        }[data_type.simpleString()]
    return f"(coalesce({json_type}, 'NULL') = 'NULL' OR {type_check})"


def _json_object_sql(expr: str) -> str:
    return f"IF(json_type(try_cast({expr} AS JSON)) = 'OBJECT', try_cast({expr} AS JSON), NULL)"


def utc_time_sql(expr: str) -> str:
    """Return SQL that converts an ISO 8601 string with an offset to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}::TIMESTAMPTZ))"


_LINES = f"""
SELECT *, regexp_extract(file_path, 'dt=([^/]*)', 1) AS dt,
       regexp_extract(file_path, 'hour=([^/]*)', 1) AS hour,
       regexp_extract(file_path, 'category=([^/]*)', 1) AS category,
       {_json_object_sql("line")} AS j
FROM bronze_lines
"""

_VALIDATED_LINES = f"SELECT *, j IS NOT NULL AND {_matches_type_sql('j', LISTING)} AS sound FROM ({_LINES})"

_CRAWL_CTES = f"""
responses AS (
    SELECT * EXCLUDE (category_token), trim(category_token, ' ') AS category,
           {_json_object_sql("payload")} AS body,
           IF(http_status = 200, coalesce(json_array_length(body -> 'data'), 0), 0) AS size
    FROM listing_pages),
good AS (
    SELECT * FROM responses WHERE size > 0 AND page >= 1
    QUALIFY row_number() OVER (PARTITION BY crawled_at, category, page ORDER BY response_id) = 1),
counted AS (
    SELECT * FROM good
    QUALIFY page = row_number() OVER (PARTITION BY crawled_at, category ORDER BY page)),
crawls AS (
    SELECT crawled_at, category, count(*) AS responses,
           IF(regexp_full_match(category, '[0-9]{{1,18}}'), try_cast(category AS BIGINT),
              (SELECT min(category_id) FROM crawl_categories AS c WHERE c.category = r.category))
               AS category_id
    FROM responses AS r GROUP BY crawled_at, category)
"""

BRONZE_LANDING = f"""
WITH {_CRAWL_CTES},
landed AS (
    SELECT *, {utc_time_sql("crawled_at")} + INTERVAL 7 HOUR AS local_time,
           strftime(local_time, '%Y-%m-%d') AS dt, strftime(local_time, '%H') AS hour
    FROM counted JOIN crawls USING (crawled_at, category)
    WHERE category_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY dt, hour, category ORDER BY local_time DESC, crawled_at DESC) = 1)
SELECT dt, hour, category, category_id, page, crawled_at,
       IF(json_type(e, 'id') LIKE '%BIGINT', try_cast(e ->> 'id' AS BIGINT), NULL) AS product_id,
       IF(json_type(e, 'name') = 'VARCHAR', e ->> 'name', NULL) AS name,
       IF(json_type(e, 'price') LIKE '%BIGINT', try_cast(e ->> 'price' AS BIGINT), NULL) AS price
FROM (SELECT *, unnest(body -> '$.data[*]') AS e FROM landed)
"""

CRAWL_PAGE_AUDIT = f"""
WITH {_CRAWL_CTES},
stops AS (
    SELECT crawled_at, category, category_id, responses, coalesce(sum(size), 0)::BIGINT AS listings,
           count(page)::INT + 1 AS stop_page
    FROM crawls LEFT JOIN counted USING (crawled_at, category) GROUP BY ALL)
SELECT s.*, CASE WHEN response_id IS NULL THEN 'not_requested'
                 WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                 WHEN body IS NULL THEN 'not_json' ELSE 'empty' END AS stop_reason
FROM stops AS s
LEFT JOIN responses AS r
       ON r.crawled_at = s.crawled_at AND r.category = s.category AND page = stop_page
QUALIFY row_number() OVER (PARTITION BY s.crawled_at, s.category ORDER BY response_id DESC) = 1
"""

BRONZE_GATE = f"""
SELECT dt, hour, total_rows, len(names) AS empty_categories,
       coalesce(array_to_string(names, ','), '') AS empty_names, total_rows >= 5000 AS enough_rows,
       len(names) <= 3 AS few_empty, enough_rows AND few_empty AS passed
FROM (
    SELECT *, list_sort(ARRAY(SELECT DISTINCT category FROM crawl_categories
                              WHERE NOT list_contains(filled, category))) AS names
    FROM (SELECT dt, hour, count(*) AS total_rows, list(DISTINCT category) AS filled
          FROM ({_LINES}) GROUP BY dt, hour))
"""

BRONZE_TO_SILVER = f"""
WITH typed AS MATERIALIZED (
    SELECT (j ->> 'id')::BIGINT AS product_id, j ->> 'sku' AS sku, j ->> 'name' AS name,
           j ->> 'url_key' AS url_key,
           'https://shop.example/' || url_key || '-p' || product_id || '.html' AS url,
           (j ->> 'price')::BIGINT AS price,
           coalesce(nullif((j ->> 'list_price')::BIGINT, 0), (j ->> 'original_price')::BIGINT, 0)
               AS list_price,
           (j ->> 'discount')::BIGINT AS discount, (j ->> 'discount_rate')::INT AS discount_rate,
           (j ->> 'rating_average')::DOUBLE AS rating_average,
           (j ->> 'review_count')::INT AS review_count,
           (j ->> '$.quantity_sold.value')::BIGINT AS quantity_sold, NULL::BIGINT AS brand_id,
           j ->> 'brand_name' AS brand_name, (j ->> 'seller_id')::BIGINT AS seller_id,
           NULL::VARCHAR AS seller_name, (j ->> '_category_id')::BIGINT AS category_id,
           j ->> '$.visible_impression_info.amplitude.primary_category_name'
               AS primary_category_name,
           j ->> 'inventory_status' AS inventory_status,
           coalesce(list_contains(j ->> '$.badges_new[*].code', 'authentic_brand'), false)
               AS is_authentic,
           j ->> 'thumbnail_url' AS thumbnail_url,
           coalesce(json_array_length(j -> 'badges_new'), 0)::INT AS badge_count,
           (j ->> '_page')::INT AS page, j ->> '_crawled_at' AS crawled_at, dt, hour, category
    FROM ({_VALIDATED_LINES}) WHERE sound)
SELECT * FROM typed
QUALIFY row_number() OVER (
    PARTITION BY product_id, dt, hour, category
    ORDER BY page, sku, name, url_key, url, price, list_price, discount, discount_rate,
             rating_average, review_count, quantity_sold, brand_name, seller_id, category_id,
             primary_category_name, inventory_status, is_authentic, thumbnail_url, badge_count,
             crawled_at) = 1
"""


def silver_after_overwrite_sql(batch_sql: str) -> str:
    """Return SQL for the Silver layer after a dynamic partition overwrite with the given batch."""
    return f"""
WITH batch AS ({batch_sql})
SELECT * FROM silver_listings ANTI JOIN batch USING (dt, hour, category)
UNION ALL BY NAME SELECT * FROM batch
"""


SILVER_FOLDER_OVERWRITE = f"""
SELECT product_id, dt, hour, category, name, price, list_price, page, crawled_at
FROM ({silver_after_overwrite_sql(BRONZE_TO_SILVER)})
"""

SILVER_COMPACTION = "SELECT *, dt[:7] AS month FROM silver_listings"

SILVER_COMPACTION_DRY_RUN = """
SELECT *, sum(row_count) OVER (PARTITION BY month)::BIGINT AS month_rows
FROM (SELECT dt[:7] AS month, category, count(DISTINCT (dt, hour)) AS source_files,
             count(*) AS row_count
      FROM silver_listings GROUP BY ALL)
"""

SILVER_DATE_RELABEL = f"""
WITH moved AS (
    SELECT *, {utc_time_sql("crawled_at")} AS instant,
           coalesce(strftime(instant + INTERVAL 7 HOUR, '%Y-%m-%d'), dt) AS true_dt
    FROM silver_listings),
dated AS (
    SELECT *, max(instant) OVER (PARTITION BY true_dt, hour, category, dt) AS latest FROM moved),
kept AS (
    SELECT * FROM dated
    QUALIFY rank() OVER (
        PARTITION BY true_dt, hour, category ORDER BY latest DESC NULLS LAST, dt DESC) = 1)
SELECT product_id, true_dt AS dt, hour, category, kept.dt AS old_dt, crawled_at, price FROM kept
"""

BRONZE_PARSE_AUDIT = f"""
SELECT dt, hour, category, bronze_rows, corrupt_rows, null_id_rows,
       bronze_rows - corrupt_rows - silver_rows AS duplicates_removed, silver_rows
FROM (
    SELECT dt, hour, category, count(*) AS bronze_rows, count(*) FILTER (NOT sound) AS corrupt_rows,
           count(*) FILTER (sound AND (j ->> 'id') IS NULL) AS null_id_rows,
           count(DISTINCT coalesce(j ->> 'id', 'null')) FILTER (sound) AS silver_rows
    FROM ({_VALIDATED_LINES}) GROUP BY ALL)
"""

BRONZE_FIELD_CENSUS = f"""
SELECT dt, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
           AS json_type,
       count(DISTINCT line_id) AS line_count, field_name IN {tuple(LISTING.names)} AS declared
FROM (SELECT dt, line_id, unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS kind
      FROM ({_LINES}))
GROUP BY ALL
"""

BRONZE_REPARSE = f"""
SELECT line_id, (j ->> 'id')::BIGINT AS product_id, a ->> 'seller_type' AS seller_type,
       IF(json_type(a, 'is_flash_deal') = 'BOOLEAN', (a ->> 'is_flash_deal') = 'true', NULL)
           AS is_flash_deal,
       CASE a ->> 'is_authentic' WHEN '1' THEN true WHEN '0' THEN false END AS flagged_authentic,
       [c FOR c IN (j ->> '$.badges_new[*].code') IF c IS NOT NULL] AS badge_codes,
       flagged_authentic <> list_contains(badge_codes, 'authentic_brand') AS authenticity_conflict,
       IF(json_type(j, 'primary_category_path') = 'VARCHAR',
          try_cast(regexp_extract(j ->> 'primary_category_path', '(^|/)([0-9]{{1,18}})$', 2)
                   AS BIGINT), NULL) AS leaf_category_id
FROM (SELECT *, j -> '$.visible_impression_info.amplitude' AS a FROM ({_VALIDATED_LINES}) WHERE sound)
"""
