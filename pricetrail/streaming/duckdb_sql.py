"""DuckDB reference queries over the exported tables for each streaming job's final output."""

from pricetrail.ingest.duckdb_sql import BRONZE_TO_SILVER

STREAM_BRONZE_TO_SILVER = BRONZE_TO_SILVER

STREAM_PRICE_UPSERT = """
SELECT product_id, update_id, price, list_price, inventory_status, crawled_at
FROM price_feed
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY crawled_at DESC NULLS LAST, update_id DESC) = 1
"""

STREAM_PRICE_CHANGE = """
SELECT update_id, product_id, crawled_at AS changed_at,
       lag(price) OVER (PARTITION BY product_id ORDER BY crawled_at, update_id) AS price_cu,
       price AS price_moi
FROM (SELECT DISTINCT * FROM price_feed WHERE product_id IS NOT NULL AND crawled_at IS NOT NULL)
QUALIFY price_cu <> price_moi
"""

STREAM_FEED_MONITOR = """
SELECT time_bucket(INTERVAL 6 HOUR, crawled_at) AS window_start,
       count(*) FILTER (NOT late) AS updates, count(*) FILTER (late) AS late_updates,
       count(*) FILTER (NOT late AND coalesce(price, 0) <= 0) AS unpriced,
       count(*) FILTER (NOT late AND is_flash_deal) AS flash_deals,
       max(price) FILTER (NOT late) AS max_price
FROM (SELECT DISTINCT *, received_at > crawled_at + INTERVAL 24 HOUR AS late
      FROM price_feed WHERE crawled_at IS NOT NULL)
GROUP BY window_start
"""

STREAM_DELIVERY_LAG = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS updates,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT DISTINCT update_id, received_at, date_diff('second', crawled_at, received_at) AS lag
      FROM price_feed)
GROUP BY hour_start
"""
