"""Validate the fact grain of one row per reading, which overlapping SCD versions would violate."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from pricetrail.concurrency import run_together
from pricetrail.functions.columns import any_of
from pricetrail.functions.numbers import total
from pricetrail.quality.checks import Check, unique
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_literal_df

log = logging.getLogger(__name__)

DAILY_KEYS = {
    "daily_version": ("date_key", "hour", "product_key"),
    "daily_product": ("date_key", "hour", "product_id"),
}
CHANGE_KEYS = {
    "change_version": ("product_key", "changed_at"),
    "change_product": ("product_id", "changed_at"),
}

_RESULTS_SCHEMA = (
    "check_name string, fact_rows bigint, null_key_rows bigint, repeated_keys bigint, "
    "surplus_rows bigint, passed boolean"
)


def check_grain(daily_df: DataFrame, changes_df: DataFrame, lake: Lake) -> DataFrame:
    """Return one uniqueness result per grain key. Both facts must include `product_id`.

    Rows with a null key column are counted but not tested. Each check overwrites its rejects
    table in the lake with the duplicate keys it finds.
    """

    def check_key(name: str, fact_df: DataFrame, key: tuple[str, ...]) -> tuple:
        duplicates_df = Check(name, unique(key)).failing_rows(fact_df, lake)
        duplicate_key_count, surplus_count = duplicates_df.agg(
            count("*"), total(col("n_records") - 1)
        ).first()
        row_count, null_key_count = fact_df.agg(
            count("*"), count_if(any_of(map(isnull, key)))
        ).first()
        return (
            name,
            row_count,
            null_key_count,
            duplicate_key_count,
            surplus_count,
            duplicate_key_count == 0,
        )

    checks = [
        partial(check_key, name, fact_df, key)
        for fact_df, keys in ((daily_df, DAILY_KEYS), (changes_df, CHANGE_KEYS))
        for name, key in keys.items()
    ]
    results = run_together(lake.spark, checks)
    if failed_checks := [name for name, *_, passed in results if not passed]:
        log.warning("the facts' grain is broken: %s", ", ".join(failed_checks))
    return create_literal_df(lake.spark, results, _RESULTS_SCHEMA)


def check_stored_grain(lake: Lake) -> DataFrame:
    """Run `check_grain` on the fact tables stored in the lake."""
    products_df = lake.table("dim_product").read().select("product_key", "product_id")
    daily_df, changes_df = (
        lake.table(name).read().join(products_df, "product_key", "left")
        for name in ("fact_price_daily", "fact_price_change")
    )
    return check_grain(daily_df, changes_df, lake)
