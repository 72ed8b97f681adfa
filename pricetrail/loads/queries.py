"""Queries that run each load strategy on a copy of the exported price table and return its rows."""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.loads.prices import PRICE_COLUMNS, get_latest_updates, refresh_updates
from pricetrail.operators.incremental import LoadSpec, backfill_days, load
from pricetrail.operators.schema_drift import SchemaDrift
from pricetrail.sources.exports import read_table
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.table import Table
from pricetrail.warehouse.staging import READING_KEY


def incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every feed row to the stored prices."""
    return _load_and_read(spark, tables_dir, _read_feed(spark, tables_dir), LoadSpec())


def incremental_delete_insert(
    spark: SparkSession, tables_dir: str, since: date = date(2026, 1, 16)
) -> DataFrame:
    """Delete stored rows on or after `since` that match a feed key, then insert all feed rows."""
    spec = LoadSpec(key=READING_KEY, condition=f"dt >= DATE '{since}'")
    return _load_and_read(spark, tables_dir, _read_feed(spark, tables_dir), spec)


def incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest update for each reading into the stored prices."""
    return _load_and_read(
        spark,
        tables_dir,
        _read_latest_updates(spark, tables_dir),
        LoadSpec("merge", READING_KEY),
    )


def incremental_merge_columns(
    spark: SparkSession, tables_dir: str, since: date = date(2026, 1, 16)
) -> DataFrame:
    """Upsert the feed, updating only `price` and `crawled_at` in rows on or after `since`."""
    spec = LoadSpec(
        "merge",
        READING_KEY,
        f"dt >= DATE '{since}'",
        update_columns=("price", "crawled_at"),
    )
    return _load_and_read(
        spark, tables_dir, _read_latest_updates(spark, tables_dir), spec
    )


def incremental_insert_overwrite(
    spark: SparkSession, tables_dir: str, since: date = date(2026, 1, 17)
) -> DataFrame:
    """Overwrite all date partitions on or after `since` with the latest feed updates."""
    spec = LoadSpec("insert_overwrite", condition=f"dt >= DATE '{since}'")
    return _load_and_read(
        spark, tables_dir, _read_latest_updates(spark, tables_dir), spec
    )


def incremental_microbatch(
    spark: SparkSession, tables_dir: str, days: str = "2026-01-15,2026-01-19"
) -> DataFrame:
    """Backfill a date range into the stored prices in restartable daily batches."""
    table = _copy_prices_to_scratch(spark, tables_dir, PRICE_COLUMNS)
    batch = _read_latest_updates(spark, tables_dir).select(*PRICE_COLUMNS)
    backfill_days(table, batch, LoadSpec(key=READING_KEY), days)
    return table.read()


def incremental_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the updates table after daily incremental runs and again after a full refresh."""
    feed = _read_feed(spark, tables_dir)
    table = Lake.scratch(spark).table("price_updates")
    days = sorted(
        day for (day,) in feed.selectExpr("date(received_at)").distinct().collect()
    )
    for day in days:
        day_end = timestamp_ntz_literal(datetime.combine(day, time.max))
        refresh_updates(table, feed.filter(col("received_at") <= day_end))
    phases = [table.read().selectExpr("'incremental' AS phase", "*")] if days else []
    refresh_updates(table, feed, full_refresh=True)
    phases.append(table.read().selectExpr("'full_refresh' AS phase", "*"))
    return reduce(DataFrame.unionByName, phases)


def schema_change_append_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a batch with schema drift, adding its new columns and keeping all existing ones."""
    spec = LoadSpec("merge", READING_KEY, on_schema_change="append_new_columns")
    return _load_and_read(
        spark, tables_dir, _read_latest_updates(spark, tables_dir), spec, ["*"]
    )


def schema_change_sync_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a batch with schema drift, adding, dropping and casting target columns to match."""
    spec = LoadSpec("merge", READING_KEY, on_schema_change="sync_all_columns")
    return _load_and_read(
        spark, tables_dir, _read_latest_updates(spark, tables_dir), spec, ["*"]
    )


def schema_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report schema drift between the feed and the stored table, for review before a load."""
    stored_prices = read_table(spark, tables_dir, "stored_prices")
    drift = SchemaDrift.between(
        _read_feed(spark, tables_dir).schema, stored_prices.schema
    )
    return create_literal_df(
        spark,
        [
            (c.name, c.source_type, c.target_type, c.status, drift.changed)
            for c in drift.columns
        ],
        "column_name string, source_type string, target_type string, status string, "
        "schema_changed boolean",
    )


def _read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_feed")


def _read_latest_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return get_latest_updates(_read_feed(spark, tables_dir))


def _copy_prices_to_scratch(
    spark: SparkSession, tables_dir: str, columns: Sequence[str]
) -> Table:
    stored_prices = read_table(spark, tables_dir, "stored_prices").select(*columns)
    return (
        Lake.scratch(spark)
        .table("stored_prices", partition_by="dt")
        .overwrite(stored_prices)
    )


def _load_and_read(
    spark: SparkSession,
    tables_dir: str,
    batch: DataFrame,
    spec: LoadSpec,
    columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    table = _copy_prices_to_scratch(spark, tables_dir, columns)
    load(table, batch.select(*columns), spec)
    return table.read()
