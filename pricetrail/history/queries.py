"""SCD Type 2 snapshot queries on exported tables. Each uses its own copy of the history table."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetrail.concurrency import run_together
from pricetrail.history import measures, products
from pricetrail.history.products import PRODUCT_SNAPSHOT
from pricetrail.operators.snapshots import SnapshotSpec, compute_change_set
from pricetrail.operators.stored_history import StoredHistory
from pricetrail.sources.exports import read_listings, read_table
from pricetrail.sources.scratch import materialize, create_scratch_dir
from pricetrail.warehouse.staging import staged_listings

SNAPSHOT_TIME = datetime(2026, 1, 12, 5, 7)
LAST_SNAPSHOT_DAY = date(2026, 1, 2)
FAR_FUTURE = datetime(9999, 12, 31)


def product_snapshot(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the product history after a snapshot closes changed versions and inserts new ones."""
    return _apply_snapshot(spark, tables_dir, PRODUCT_SNAPSHOT, as_of)


def snapshot_first_build(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the product history created by an initial snapshot."""
    source = products.get_known_products(_read_staged_listings(spark, tables_dir))
    return (
        _create_scratch_history(spark, PRODUCT_SNAPSHOT)
        .take_snapshot(source, as_of)
        .read()
    )


def snapshot_check_all(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the product history after a snapshot that checks all attributes for changes."""
    return _apply_snapshot(
        spark, tables_dir, replace(PRODUCT_SNAPSHOT, check_columns="all"), as_of
    )


def snapshot_added_column(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Snapshot a new `badge_count` column, both untracked ('carried') and tracked ('checked')."""
    source = materialize(
        products.get_known_products(
            _read_staged_listings(spark, tables_dir), "badge_count"
        )
    )

    def run_variant(variant: str, *extra_columns: str) -> DataFrame:
        spec = replace(
            PRODUCT_SNAPSHOT, check_columns=(*products.CHECK_COLUMNS, *extra_columns)
        )
        history = _copy_history(spark, tables_dir, spec).take_snapshot(source, as_of)
        return history.read().select(lit(variant).alias("variant"), "*")

    variants = [
        partial(run_variant, "carried"),
        partial(run_variant, "checked", "badge_count"),
    ]
    carried, checked = run_together(spark, variants)
    return carried.unionByName(checked)


def snapshot_change_set(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the inserts, updates and deletes for the latest crawl day without applying them."""
    spec = replace(PRODUCT_SNAPSHOT, hard_deletes="invalidate")
    source = materialize(
        products.build_snapshot_source(_read_staged_listings(spark, tables_dir), spec)
    )
    changes = compute_change_set(
        read_table(spark, tables_dir, "product_history"), source, spec, as_of
    )
    return changes.select("change_type", "scd_id", "product_id", "name", "valid_to")


def snapshot_invalidate_deletes(
    spark: SparkSession, tables_dir: str, after: date = LAST_SNAPSHOT_DAY
) -> DataFrame:
    """Apply pending daily snapshots, closing the current version of each deleted product."""
    spec = replace(PRODUCT_SNAPSHOT, hard_deletes="invalidate")
    return _catch_up_history(spark, tables_dir, spec, after)


def snapshot_tombstones(
    spark: SparkSession, tables_dir: str, after: date = LAST_SNAPSHOT_DAY
) -> DataFrame:
    """Apply pending daily snapshots, recording each hard delete as a tombstone version."""
    spec = replace(PRODUCT_SNAPSHOT, hard_deletes="new_record")
    return _catch_up_history(spark, tables_dir, spec, after)


def snapshot_open_sentinel(
    spark: SparkSession,
    tables_dir: str,
    after: date = LAST_SNAPSHOT_DAY,
    open_end: datetime = FAR_FUTURE,
) -> DataFrame:
    """Apply pending daily snapshots, ending new versions at `open_end` instead of null."""
    return _catch_up_history(
        spark, tables_dir, replace(PRODUCT_SNAPSHOT, open_end=open_end), after
    )


def snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the product history as if a snapshot had run on every crawl day."""
    staged = _read_staged_listings(spark, tables_dir)
    history = _create_scratch_history(spark, PRODUCT_SNAPSHOT)
    return history.catch_up(
        products.get_daily_products(staged), products.get_daily_snapshot_times(staged)
    ).read()


def snapshot_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the seller and listing page history, keyed by product and category."""
    rankings = measures.get_rankings_by_run(read_listings(spark, tables_dir))
    history = _create_scratch_history(spark, measures.RANKING_SNAPSHOT).catch_up(
        rankings
    )
    return history.read().drop("updated_at")


def snapshot_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a price history from the feed, adding a version each day the crawl time advances."""
    prices = measures.get_latest_prices_by_received_day(
        read_table(spark, tables_dir, "price_feed")
    )
    history = _create_scratch_history(spark, measures.PRICE_SNAPSHOT).catch_up(prices)
    return history.read().drop("crawled_at", "updated_at")


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ratings as intervals, since they change far less often than they are crawled."""
    return measures.build_rating_intervals(read_listings(spark, tables_dir))


def attribute_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product attribute change with its timestamp, old value and new value."""
    return products.get_attribute_changes(
        read_table(spark, tables_dir, "product_history")
    )


def _read_staged_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_listings(read_listings(spark, tables_dir))


def _create_scratch_history(spark: SparkSession, spec: SnapshotSpec) -> StoredHistory:
    return StoredHistory(spark, create_scratch_dir(spark, "history"), spec)


def _copy_history(
    spark: SparkSession, tables_dir: str, spec: SnapshotSpec
) -> StoredHistory:
    return _create_scratch_history(spark, spec).adopt(
        read_table(spark, tables_dir, "product_history")
    )


def _apply_snapshot(
    spark: SparkSession, tables_dir: str, spec: SnapshotSpec, as_of: datetime
) -> DataFrame:
    source = products.get_known_products(_read_staged_listings(spark, tables_dir))
    return _copy_history(spark, tables_dir, spec).take_snapshot(source, as_of).read()


def _catch_up_history(
    spark: SparkSession, tables_dir: str, spec: SnapshotSpec, after: date
) -> DataFrame:
    staged = staged_listings(
        read_listings(spark, tables_dir).filter(col("dt") > str(after))
    )
    history = _copy_history(spark, tables_dir, spec)
    return history.catch_up(
        products.get_daily_products(staged), products.get_daily_snapshot_times(staged)
    ).read()
