"""Queries that run each pipeline end to end on a scratch lake restored from exported tables."""

import logging
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricetrail.concurrency import run_together
from pricetrail.errors import QualityGateError
from pricetrail.functions.keys import surrogate_key
from pricetrail.history.products import PRODUCT_HISTORY, get_product_history
from pricetrail.history.queries import SNAPSHOT_TIME
from pricetrail.ingest.gate import QualityGateThresholds
from pricetrail.plans.extension import extend_warehouse
from pricetrail.plans.runs import (
    LakeSettings,
    RunStatus,
    rebuild_lake,
    refresh_warehouse,
    run_day,
)
from pricetrail.plans.steps import RetryPolicy
from pricetrail.plans.warehouse_steps import read_stored_relations
from pricetrail.sources import layers
from pricetrail.sources.exports import (
    read_listings,
    read_table,
    restore_bronze,
    restore_silver,
)
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_empty_df
from pricetrail.sources.schemas import BIGINT, BOOLEAN, INT, record
from pricetrail.warehouse import facts, star

log = logging.getLogger(__name__)

# These queries run interactively, so use a short retry backoff.
_QUICK_RETRIES = RetryPolicy(first_wait_seconds=1.0)

_PRICE_REPORT = record(
    date_key=INT,
    hour=INT,
    product_key=BIGINT,
    price=BIGINT,
    list_price=BIGINT,
    product_id=BIGINT,
    seller_key=BIGINT,
    category_key=BIGINT,
    is_current=BOOLEAN,
    price_cu=BIGINT,
)


def daily_run(
    spark: SparkSession,
    tables_dir: str,
    day: date = date(2026, 1, 12),
    hour: str = "12",
    snapshot_time: datetime = SNAPSHOT_TIME,
    thresholds: QualityGateThresholds = QualityGateThresholds(min_rows=20),
) -> DataFrame:
    """Run the daily pipeline and return every price with its product and, if changed, old price.

    Returns an empty DataFrame if the quality gate fails.
    """
    lake = Lake.scratch(spark)
    restore_steps = (restore_silver, restore_bronze, _restore_history)
    run_together(
        spark, [partial(restore, lake, tables_dir) for restore in restore_steps]
    )
    categories = read_table(spark, tables_dir, "crawl_categories")
    try:
        status = run_day(
            lake, day, hour, categories, snapshot_time, thresholds, _QUICK_RETRIES
        )
    except QualityGateError:
        return create_empty_df(spark, _PRICE_REPORT)
    _log_failures(status)
    return _build_price_report(lake)


def warehouse_refresh(
    spark: SparkSession, tables_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Refresh the warehouse from Silver and return the row count of each relation."""
    lake = Lake.scratch(spark)
    _restore_history(lake, tables_dir)
    refresh_warehouse(
        lake, snapshot_time, _QUICK_RETRIES, read_listings(spark, tables_dir)
    )
    relations = read_stored_relations(lake)
    relations["product_snapshot"] = relations.pop(PRODUCT_HISTORY)
    row_counts = (
        df.select(lit(name).alias("relation_name"), count("*").alias("row_count"))
        for name, df in relations.items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def warehouse_extension(
    spark: SparkSession,
    tables_dir: str,
    day: date = date(2026, 1, 11),
    snapshot_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the data before `day`, add the rest incrementally, and return the price report."""
    lake = Lake.scratch(spark)
    _restore_history(lake, tables_dir)
    listings = read_listings(spark, tables_dir)
    is_before_day = col("dt") < str(day)
    for batch_filter, as_of in [
        (is_before_day, datetime.combine(day, time.min)),
        (~is_before_day, snapshot_time),
    ]:
        layers.copy_to_silver(listings.filter(batch_filter), lake.silver)
        extend_warehouse(lake, day, as_of)
    return _build_price_report(lake)


def lake_rebuild(
    spark: SparkSession,
    tables_dir: str,
    settings: LakeSettings = LakeSettings(shop_url="https://store.example/"),
) -> DataFrame:
    """Rebuild the lake from Bronze alone and return each product version with fact aggregates."""
    lake = Lake.scratch(spark)
    restore_bronze(lake, tables_dir)
    _log_failures(rebuild_lake(lake, settings, _QUICK_RETRIES))

    version_columns = ["scd_id", "product_id", "name", "url", "valid_from", "valid_to"]
    dimension_keys = ["product_key", "seller_key", "category_key"]
    daily_by_product, changes_by_product = (
        lake.table(name).read().groupBy("product_key") for name in star.FACTS
    )
    price_totals = daily_by_product.agg(
        count("*").alias("readings"), F.sum("price").alias("price_sum")
    )
    return (
        get_product_history(lake)
        .read()
        .select(*version_columns, surrogate_key("scd_id").alias("product_key"))
        .join(lake.table("dim_product").read().select(*dimension_keys), "product_key")
        .join(price_totals, "product_key", "left")
        .join(
            changes_by_product.agg(count("*").alias("price_changes")),
            "product_key",
            "left",
        )
        .select(
            *version_columns, *dimension_keys, "readings", "price_sum", "price_changes"
        )
        .fillna(0, ["readings", "price_changes"])
    )


def _log_failures(status: RunStatus) -> None:
    for failure in status.failed_tests:
        log.warning("data test failed: %s", failure)


def _restore_history(lake: Lake, tables_dir: str) -> None:
    get_product_history(lake).adopt(
        read_table(lake.spark, tables_dir, "product_history")
    )


def _build_price_report(lake: Lake) -> DataFrame:
    price_changes = (
        lake.table("fact_price_change").read().select(*facts.GRAIN, "price_cu")
    )
    return (
        lake.table("fact_price_daily")
        .read()
        .join(price_changes, list(facts.GRAIN), "left")
        .join(lake.table("dim_product").read(), "product_key")
        .select(*_PRICE_REPORT.names)
    )
