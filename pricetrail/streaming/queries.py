"""Streaming queries that process exported tables to completion and write to a scratch lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources import files, layers
from pricetrail.sources.exports import restore_bronze
from pricetrail.sources.lake import Lake
from pricetrail.streaming import arrivals, batches, feed, price_changes
from pricetrail.streaming.silver import start_silver_stream


def stream_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the Bronze files incrementally and return the resulting Silver layer."""
    lake = Lake.scratch(spark)
    restore_bronze(lake, tables_dir)
    start_silver_stream(lake).awaitTermination()
    return layers.read_silver(spark, lake.silver)


def stream_price_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's current price after processing the entire feed."""
    return feed.read_current_prices(
        _run_stream_to_completion(spark, tables_dir, feed.upsert_current_prices)
    )


def stream_reading_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the feed to one reading per product and crawl run."""
    return feed.read_first_readings(
        _run_stream_to_completion(spark, tables_dir, feed.append_first_readings)
    )


def stream_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect price changes in a feed that may contain late or duplicate updates."""
    lake = _run_stream_to_completion(
        spark, tables_dir, price_changes.maintain_price_changes
    )
    return price_changes.read_price_changes(lake)


def stream_feed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feed's volume, lateness and quality metrics in six-hour windows."""
    return feed.read_windows(
        _run_stream_to_completion(spark, tables_dir, feed.monitor_feed)
    )


def stream_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lag between crawl time and arrival time, aggregated by arrival hour."""
    return arrivals.read_hourly_lag(
        _run_stream_to_completion(spark, tables_dir, arrivals.track_lag)
    )


def _exported_feed_glob(tables_dir: str) -> str:
    # The file stream source needs a glob to read a single file. This one also matches a directory.
    return files.escape_glob(tables_dir) + "/{price_feed.parquet}"


def _run_stream_to_completion(
    spark: SparkSession,
    tables_dir: str,
    batch_handler: Callable[[Lake, DataFrame], None],
) -> Lake:
    lake = Lake.scratch(spark)
    stream = batches.read_feed(spark, _exported_feed_glob(tables_dir))
    feed.start_feed_stream(lake, "feed", stream, batch_handler).awaitTermination()
    return lake
