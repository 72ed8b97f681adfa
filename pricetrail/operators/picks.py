"""Top-N selection and deduplication per key.

Per-key selection reduces each input partition before the shuffle: Spark plans a rank filter as a
partial `WindowGroupLimit`, and an aggregate as a partial aggregate. Each task shuffles only its top
rows for a key, however many rows that key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag, row_number

from pricetrail.errors import DuplicateKeyError
from pricetrail.functions.columns import ColumnOrName, Names, all_of, as_names
from pricetrail.operators.partitioning import crowded_keys, partition_by


def top_per_key(
    df: DataFrame,
    key: Names,
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_column`."""
    window = Window.partitionBy(*as_names(key)).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def first_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order_by`. Null keys form one group."""
    return top_per_key(df, key, order_by, 1, "_rank").drop("_rank")


def first_per_period(
    df: DataFrame, entity: str, period: Names, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row by `order_by` for each entity and period, such as a day.

    The result is partitioned by entity and sorted by period, so downstream windows, aggregations
    and joins by entity need no further shuffle. Hot entities are first reduced to one row per
    period across all tasks, so the number of periods bounds the rows a task receives for each.
    """
    period = as_names(period)
    if (is_hot_key := crowded_keys(df, entity)) is not None:
        reduced_df = first_per_key(df.filter(is_hot_key), [entity, *period], order_by)
        df = df.filter(~is_hot_key).unionByName(reduced_df)
    window = Window.partitionBy(entity).orderBy(*period, *order_by)
    is_duplicate = all_of(lag(name).over(window) == col(name) for name in period)
    flagged_df = partition_by(df, entity).withColumn("_repeats", is_duplicate)
    return flagged_df.filter("_repeats IS NOT TRUE").drop("_repeats")


def deduplicate_by_key(
    df: DataFrame, key: Names, order_by: Names, copies: str
) -> DataFrame:
    """Deterministically keep one row per key, with the original row count in column `copies`.

    Keeps the row with the lowest `order_by` values, breaking ties on the remaining columns from
    left to right. Nulls sort last.
    """
    key, order_by = as_names(key), as_names(order_by)
    sort_columns = order_by + [
        name for name in df.columns if name not in key + order_by
    ]
    nulls_last = ", ".join(f"`{name}` IS NULL, `{name}`" for name in sort_columns)
    aggregated_df = df.groupBy(*key).agg(
        expr(f"min(struct({nulls_last}))").alias("_lowest"), count("*").alias(copies)
    )
    select_exprs = (
        f"`{name}`" if name in key else f"_lowest.`{name}`" for name in df.columns
    )
    return aggregated_df.selectExpr(*select_exprs, copies)


def repeated_keys(df: DataFrame, key: Names) -> DataFrame:
    """Return duplicate keys with their count in `n_records`, ignoring keys that contain a null."""
    key = as_names(key)
    non_null_df = df.filter(all_of(col(name).isNotNull() for name in key))
    return (
        non_null_df.groupBy(*key)
        .agg(count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def require_unique(df: DataFrame, key: Names) -> None:
    """Raise `DuplicateKeyError` with a few examples if any fully non-null key is duplicated."""
    if examples := repeated_keys(df, key).take(3):
        raise DuplicateKeyError(
            f"keys repeat, such as {[row.asDict() for row in examples]}"
        )
