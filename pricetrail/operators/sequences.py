"""Skew-tolerant lag and as-of join operators.

A window sends all rows of a key to one task. That is fine when a schedule bounds the row count, as
with one reading per crawl run, but not for a feed in which one product may have a third of the
rows. Hot keys (see `crowded_keys`) are therefore split into time slices that are processed in
parallel. Each slice is seeded with the last preceding value, computed by small windows over one row
per slice and one row per hour. Other keys need only a single window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, last, lit, max_by, struct, when

from pricetrail.functions import dates
from pricetrail.functions.columns import Names, all_of, as_names


def with_previous(
    df: DataFrame,
    key: Names,
    order_by: Sequence[str],
    columns: Names,
    is_hot_key: Column | None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, null for its first row.

    `order_by` must start with a time column, and only duplicate rows may tie. `slice_by` must be
    non-decreasing in that order and defaults to the time truncated to the second. Null keys form
    one group.
    """
    values_df = df.withColumn("_value", struct(*as_names(columns)))
    lagged_df = _last_value_before(
        values_df, as_names(key), order_by, is_hot_key, slice_by
    )
    return lagged_df.withColumnRenamed("_value", "previous")


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    key: Names,
    left_time: str,
    right_time: str,
    tiebreaker: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Join each left row to the latest right row for its key at or before its timestamp.

    Ties between right rows are resolved by the highest `tiebreaker`. Left rows with no match, or
    with a null key or timestamp, get nulls. Both sides are unioned and sorted per key, so the cost
    scales with their combined size and no row pairs are generated.
    """
    key = as_names(key)
    value_columns = [name for name in right.columns if name not in key]
    tagged_right = right.filter(
        all_of(col(name).isNotNull() for name in [*key, right_time])
    ).select(
        *key,
        col(right_time).alias("_time"),
        lit(False).alias("_asks"),
        col(tiebreaker).alias("_tie"),
        struct(*value_columns).alias("_value"),
    )
    tagged_left = left.withColumns({"_time": col(left_time), "_asks": lit(True)})
    combined_df = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    filled_df = _last_value_before(
        combined_df, key, ["_time", "_asks", "_tie"], is_hot_key
    )
    return filled_df.filter("_asks").select(*left.columns, "_value.*")


def _last_value_before(
    df: DataFrame,
    key: list[str],
    order_by: Sequence[str],
    is_hot_key: Column | None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Replace `_value` with the last non-null `_value` from the key's preceding rows."""
    if is_hot_key is None:
        return _fill_from_preceding(df, key, order_by)
    slice_exprs = {
        "_hour": dates.truncate("hour", order_by[0]),
        "_slice": (
            dates.truncate("second", order_by[0]) if slice_by is None else slice_by
        ),
    }
    sliced_df = df.withColumns(
        {name: when(is_hot_key, expr) for name, expr in slice_exprs.items()}
    )
    return _fill_from_preceding_sliced(
        sliced_df, key, order_by, is_hot_key, list(slice_exprs)
    ).drop(*slice_exprs)


def _fill_from_preceding_sliced(
    df: DataFrame,
    key: list[str],
    order_by: Sequence[str],
    is_hot_key: Column,
    slice_columns: list[str],
) -> DataFrame:
    """Fill `_value` from preceding rows within each slice, computing seed values recursively.

    `slice_columns` is ordered from coarsest to finest granularity.
    """
    if not slice_columns:
        return _fill_from_preceding(df, key, order_by)
    last_value = max_by("_value", when(col("_value").isNotNull(), struct(*order_by)))
    last_per_slice = (
        df.filter(is_hot_key)
        .groupBy(*key, *slice_columns)
        .agg(last_value.alias("_value"))
    )
    seed_df = _fill_from_preceding_sliced(
        last_per_slice, key, slice_columns[-1:], is_hot_key, slice_columns[:-1]
    )
    combined_df = df.withColumn("_real", lit(True)).unionByName(
        seed_df, allowMissingColumns=True
    )
    return (
        _fill_from_preceding(combined_df, [*key, *slice_columns], ["_real", *order_by])
        .filter("_real")
        .drop("_real")
    )


def _fill_from_preceding(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("_value", last("_value", ignorenulls=True).over(window))
