"""Tracked columns and snapshot sources for the product history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    max_by,
    struct,
    substring,
    when,
)
from pyspark.sql.types import NumericType

from pricetrail.functions.dates import at_hour
from pricetrail.operators.catch_up import RUN_AT
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.operators.picks import first_per_key, first_per_period
from pricetrail.operators.sequences import with_previous
from pricetrail.operators.snapshots import SnapshotSpec
from pricetrail.operators.stored_history import StoredHistory
from pricetrail.sources.lake import Lake

PRODUCT_HISTORY = "product_history"

# Descriptive product attributes, as opposed to per-crawl measures.
ATTRIBUTES = (
    "sku",
    "name",
    "url_key",
    "url",
    "brand_id",
    "brand_name",
    "seller_id",
    "seller_name",
    "category_id",
    "category_name",
    "is_authentic",
    "thumbnail_url",
)

# Attributes that are stored on each version but excluded from change detection.
UNTRACKED_COLUMNS = ("sku", "category_name")
CHECK_COLUMNS = tuple(name for name in ATTRIBUTES if name not in UNTRACKED_COLUMNS)

PRODUCT_SNAPSHOT = SnapshotSpec(key="product_id", check_columns=CHECK_COLUMNS)

# Columns required to select a product's canonical listing.
CANONICAL_LISTING_COLUMNS = (
    "product_id",
    *ATTRIBUTES,
    "category_slug",
    "crawled_at",
    "dt",
    "hour",
)

# The hour used as each crawl day's snapshot time during catch-up.
DAILY_SNAPSHOT_HOUR = 6

# Pack `crawled_at`, `dt` and `hour` into one order-preserving decimal; unpack them from `_latest`.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_PACKED_TIMES_SQL = f"""
    coalesce(timestampdiff(MICROSECOND, {_EPOCH}, crawled_at), 0) * {2**64}BD
    + (coalesce(unix_date(dt), 0) + {2**31}) * {2**32}BD
    + (coalesce(hour, 0) + {2**31})
"""
_PACKED_RUN_SQL = f"pmod(_latest, {2**64}BD)"
_UNPACK_TIME_EXPRS = {
    "crawled_at": f"{_EPOCH} + INTERVAL '0.000001' SECOND * ((_latest - {_PACKED_RUN_SQL}) div {2**64}BD)",
    "dt": f"date_from_unix_date(int({_PACKED_RUN_SQL} div {2**32} - {2**31}))",
    "hour": f"int({_PACKED_RUN_SQL} % {2**32} - {2**31})",
}


def get_product_history(
    lake: Lake, spec: SnapshotSpec = PRODUCT_SNAPSHOT
) -> StoredHistory:
    """Return the product history stored in the lake."""
    return StoredHistory(lake.spark, lake.table_path(PRODUCT_HISTORY), spec)


def select_canonical_listings(staged: DataFrame) -> DataFrame:
    """Select each product's latest listing in the lowest `category_slug` it ever appeared in.

    Pinning one category prevents a product listed in several from alternating between category
    IDs and creating a new version each time.
    """
    order_by = [
        "category_slug",
        desc_nulls_first("crawled_at"),
        desc("dt"),
        desc("hour"),
    ]
    return first_per_key(_deduplicate_listings(staged), "product_id", order_by)


def _deduplicate_listings(staged: DataFrame) -> DataFrame:
    """Keep the latest of listings differing only in `crawled_at`, `dt`, `hour` or numeric measures.

    Spark uses sort aggregation for the max of a struct but hash aggregation for a number. The time
    columns are therefore packed into one decimal, so a task holds each distinct set of product
    attributes once instead of once per run. Null times are never merged with non-null ones.

    Measures can change on every run, so they come from the latest listing and are not grouping
    keys. Extra string columns are grouping keys, since aggregating them would force a sort again.
    """
    numeric_columns = (
        field.name for field in staged.schema if isinstance(field.dataType, NumericType)
    )
    measures = [
        name for name in numeric_columns if name not in CANONICAL_LISTING_COLUMNS
    ]
    grouped = staged.withColumn("_time", expr(_PACKED_TIMES_SQL)).groupBy(
        *(
            name
            for name in staged.columns
            if name not in (*_UNPACK_TIME_EXPRS, *measures)
        ),
        *(isnotnull(name).alias(f"_has_{name}") for name in _UNPACK_TIME_EXPRS),
    )
    latest = grouped.agg(
        F.max("_time").alias("_latest"),
        *(max_by(name, "_time").alias(name) for name in measures),
    )
    time_columns = {
        name: when(col(f"_has_{name}"), expr(sql))
        for name, sql in _UNPACK_TIME_EXPRS.items()
    }
    return latest.withColumns(time_columns).select(*staged.columns)


def get_known_products(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every product ever listed, with the attributes of its canonical listing."""
    projected = staged.select(
        *dict.fromkeys([*CANONICAL_LISTING_COLUMNS, *extra_columns])
    )
    return select_canonical_listings(projected).select(
        "product_id", *ATTRIBUTES, *extra_columns
    )


def get_daily_products(staged: DataFrame) -> DataFrame:
    """Return each product's latest attributes per crawl day, with that day's snapshot time."""
    valid_listings = staged.filter("product_id IS NOT NULL")
    latest = first_per_period(
        valid_listings, "product_id", "dt", [desc("hour"), "category_slug"]
    )
    return latest.select(
        "product_id", *ATTRIBUTES, at_hour("dt", DAILY_SNAPSHOT_HOUR).alias(RUN_AT)
    )


def build_snapshot_source(staged: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return all known products, or only the latest day's if `spec` tracks hard deletes."""
    if not spec.closes_absent:
        return get_known_products(staged)
    latest_day_listings = staged.filter(col("dt") == staged.agg(F.max("dt")).first()[0])
    return get_daily_products(latest_day_listings).drop(RUN_AT)


def get_daily_snapshot_times(staged: DataFrame) -> list[datetime]:
    """Return the snapshot time of each crawl day, including days with no valid products."""
    snapshot_times = (
        staged.select("dt").distinct().select(at_hour("dt", DAILY_SNAPSHOT_HOUR))
    )
    return sorted(time for (time,) in snapshot_times.collect())


def with_previous_version(history: DataFrame, columns: list[str]) -> DataFrame:
    """Add a `previous` struct containing `columns` from the product's previous version."""
    slice_key = struct("valid_from", substring("scd_id", 1, 2))
    skewed_keys = crowded_keys(history, "product_id")
    return with_previous(
        history, "product_id", ["valid_from", "scd_id"], columns, skewed_keys, slice_key
    )


def get_attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with values as strings."""
    version_pairs = with_previous_version(
        history.filter("product_id IS NOT NULL"), list(ATTRIBUTES)
    )
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in ATTRIBUTES
    )
    return (
        version_pairs.filter("previous IS NOT NULL")
        .selectExpr(
            "product_id",
            "valid_from AS changed_at",
            f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
