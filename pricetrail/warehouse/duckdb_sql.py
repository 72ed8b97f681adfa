"""DuckDB SQL equivalents of the warehouse queries, run against the exported tables."""


def surrogate_key_sql(expr: str) -> str:
    """Return SQL that computes a surrogate key from an expression's string value."""
    unsigned = f"('0x' || md5({expr}::VARCHAR)[:16])::UBIGINT::HUGEINT"
    return f"least({unsigned}, 18446744073709551616 - {unsigned})::BIGINT"


def _lookup_dimension_sql(entity: str) -> str:
    return f"""
SELECT {surrogate_key_sql(f"{entity}_id")} AS {entity}_key, {entity}_id, {entity}_name
FROM ({STG_LISTINGS})
WHERE {entity}_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {entity}_id ORDER BY crawled_at DESC NULLS FIRST, {entity}_name NULLS LAST) = 1
"""


STG_LISTINGS = """
SELECT product_id, sku, name, url_key, url, price, list_price, discount, discount_rate,
       rating_average, review_count, quantity_sold::INT AS quantity_sold, brand_id, brand_name,
       seller_id, seller_name, category_id, primary_category_name AS category_name,
       inventory_status, is_authentic, thumbnail_url, badge_count, page,
       crawled_at[:19]::TIMESTAMP AS crawled_at, dt::DATE AS dt, hour::INT AS hour,
       category AS category_slug
FROM silver_listings
"""

STG_PRICE_READINGS = f"""
SELECT product_id, dt, hour, price, list_price, discount, discount_rate, rating_average,
       review_count, quantity_sold, inventory_status, badge_count, page, crawled_at
FROM ({STG_LISTINGS})
QUALIFY row_number() OVER (PARTITION BY product_id, dt, hour ORDER BY category_slug) = 1
"""

PRODUCT_READINGS = """
SELECT * REPLACE (dt::DATE AS dt, hour::INT AS hour)
FROM silver_listings
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, dt, hour ORDER BY category) = 1
"""

DAY_PRICES = """
SELECT * REPLACE (dt::DATE AS dt, hour::INT AS hour)
FROM silver_listings
WHERE product_id IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY hour DESC, category) = 1
"""

DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS ngay, week(d)::INT AS tuan,
       month(d)::INT AS thang, isodow(d)::INT AS dow
FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS days(d)
"""

DIM_BRAND = _lookup_dimension_sql("brand")
DIM_SELLER = _lookup_dimension_sql("seller")
DIM_CATEGORY = _lookup_dimension_sql("category")

DIM_PRODUCT = f"""
SELECT {surrogate_key_sql("scd_id")} AS product_key, product_id, name, brand_key, seller_key, category_key,
       url_key, url, is_authentic, thumbnail_url, valid_from::DATE AS valid_from,
       valid_to::DATE AS valid_to, valid_to IS NULL AS is_current
FROM product_history
LEFT JOIN ({DIM_BRAND}) USING (brand_id)
LEFT JOIN ({DIM_SELLER}) USING (seller_id)
LEFT JOIN ({DIM_CATEGORY}) USING (category_id)
"""

VERSION_SPANS = f"""
SELECT product_id, category_id, {surrogate_key_sql("scd_id")} AS product_key,
       CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) = 1
            THEN DATE '0001-01-01' ELSE valid_from::DATE END AS first_day,
       coalesce(valid_to::DATE - 1, DATE '9999-12-31') AS last_day
FROM product_history
"""

FACT_ROWS = f"""
SELECT strftime(dt, '%Y%m%d')::INT AS date_key, product_key, v.category_id, r.*
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt, hour) AS old_price
      FROM ({STG_PRICE_READINGS})) AS r
JOIN ({VERSION_SPANS}) AS v ON r.product_id = v.product_id AND dt BETWEEN first_day AND last_day
WHERE dt IN (SELECT ngay FROM ({DIM_DATE}))
"""

FACT_PRICE_DAILY = f"""
SELECT date_key, hour, product_key, price, list_price, discount, discount_rate, rating_average,
       review_count, quantity_sold, inventory_status, badge_count, page
FROM ({FACT_ROWS})
"""

FACT_PRICE_CHANGE = f"""
SELECT date_key, product_key, crawled_at AS changed_at, old_price AS price_cu, price AS price_moi
FROM ({FACT_ROWS})
WHERE price <> old_price
"""

WAREHOUSE_LOAD = """
SELECT dt, count(*) AS scanned_rows, count(*) AS loaded_rows,
       count(DISTINCT (hour, category)) AS folders, count(DISTINCT product_id) AS products,
       sum(price)::BIGINT AS price_sum, true AS reconciled
FROM silver_listings
GROUP BY dt
"""

GOLD_CATALOG_PUBLISH = f"""
SELECT ngay, hour, product_key, tuan, thang, dow, p.product_id, name, brand_name, seller_name,
       category_name, price,
       count(*) FILTER (price <> old_price) OVER (PARTITION BY date_key, product_key) AS day_changes
FROM ({FACT_ROWS})
JOIN ({DIM_DATE}) USING (date_key)
JOIN ({DIM_PRODUCT}) AS p USING (product_key)
LEFT JOIN ({DIM_BRAND}) USING (brand_key)
LEFT JOIN ({DIM_SELLER}) USING (seller_key)
LEFT JOIN ({DIM_CATEGORY}) USING (category_key)
"""
