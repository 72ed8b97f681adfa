"""Warehouse pipeline steps. Each step reads its input from the lake's stored tables."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame

from pricetrail.errors import NoDataError
from pricetrail.history import products
from pricetrail.history.products import (
    PRODUCT_HISTORY,
    PRODUCT_SNAPSHOT,
    get_product_history,
)
from pricetrail.operators.snapshots import SnapshotSpec
from pricetrail.quality.suite import run_suite
from pricetrail.sources import files, schemas
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_empty_df
from pricetrail.warehouse import staging, star
from pricetrail.warehouse.raw import RAW_LISTINGS, raw_listings

TEST_RESULTS = "test_results"
DIGESTS = "model_digests"


def snapshot_products(
    lake: Lake, as_of: datetime, spec: SnapshotSpec = PRODUCT_SNAPSHOT
) -> None:
    """Update the product history with a snapshot of the raw listings."""
    staged_df = staging.staged_listings(raw_listings(lake))
    get_product_history(lake, spec).take_snapshot(
        products.build_snapshot_source(staged_df, spec), as_of
    )


def catch_up_products(lake: Lake, spec: SnapshotSpec, anew: bool = False) -> None:
    """Backfill one snapshot per crawl day since the last one. If `anew`, rebuild the full history."""
    # Invalidate the digests: past versions may change, and so may the facts derived from them.
    lake.table(DIGESTS).truncate()
    staged_df = staging.staged_listings(raw_listings(lake))
    daily_df = products.get_daily_products(staged_df)
    snapshot_times = products.get_daily_snapshot_times(staged_df)
    get_product_history(lake, spec).catch_up(daily_df, snapshot_times, anew)


def build_models(lake: Lake) -> None:
    """Rebuild staging, dimensions and facts from the raw listings and the current history."""
    # Any past day may have changed, so later incremental builds must not reuse the stored digests.
    lake.table(DIGESTS).truncate()
    views = staging.publish_views(raw_listings(lake))
    star.build_star(lake, views["stg_listings"], _read_history(lake))


def check_models(lake: Lake) -> DataFrame:
    """Test all stored relations, then store and return the results. Tested tables are not modified."""
    return store_test_results(lake, run_suite(read_stored_relations(lake)))


def store_test_results(lake: Lake, results_df: DataFrame) -> DataFrame:
    """Overwrite the test results table and return its new contents."""
    return lake.table(TEST_RESULTS).overwrite(results_df.hint("rebalance")).read()


def read_stored_relations(lake: Lake) -> dict[str, DataFrame]:
    """Return the raw listings, staging views, star schema and product history, keyed by name."""
    raw_df = raw_listings(lake)
    return {
        RAW_LISTINGS: raw_df,
        **staging.publish_views(raw_df),
        **{name: lake.table(name).read() for name in (*star.DIMENSIONS, *star.FACTS)},
        PRODUCT_HISTORY: _read_history(lake),
    }


def publish_lake(lake: Lake) -> None:
    """Register every lake table as a temp view, along with the staging views if listings exist."""
    for name in files.list_names(lake.spark, lake.warehouse):
        if (table := lake.table(name)).exists:
            df = _read_history(lake) if name == PRODUCT_HISTORY else table.read()
            df.createOrReplaceTempView(f"`{name}`")
    with suppress(NoDataError):
        staging.publish_views(raw_listings(lake))


def _read_history(lake: Lake) -> DataFrame:
    history = get_product_history(lake)
    return (
        history.read()
        if history.table.exists
        else create_empty_df(lake.spark, schemas.PRODUCT_HISTORY)
    )
