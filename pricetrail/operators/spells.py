"""Gaps-and-islands grouping of consecutive rows with the same state."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lead, struct

from pricetrail.functions.columns import ColumnOrName, Names, as_names


def find_state_runs(
    df: DataFrame,
    key: Names,
    order_by: Names,
    time_column: ColumnOrName,
    state_columns: Names,
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same key and state (null-safe).

    The output has the key and state columns, `first_time`, `last_time`, `length` (the row count),
    any `aggregations`, and `next_time` (the start of the key's next run). `time_column` must
    increase with `order_by`. The input has one row per key and crawl time, so the number of crawls
    bounds each window partition. No shuffle is needed if the input is already partitioned by key.
    """
    key = as_names(key)
    state_columns = as_names(state_columns)
    window = Window.partitionBy(*key).orderBy(*as_names(order_by))
    current_state = struct(*state_columns)
    is_run_start = ~current_state.eqNullSafe(lag(current_state).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs_df = (
        df.withColumn("_spell", count_if(is_run_start).over(cumulative_window))
        .groupBy(*key, "_spell", *state_columns)
        .agg(
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            count("*").alias("length"),
            *(expr.alias(name) for name, expr in (aggregations or {}).items()),
        )
    )
    next_run_start = lead("first_time").over(
        Window.partitionBy(*key).orderBy("first_time")
    )
    return runs_df.withColumn("next_time", next_run_start).drop("_spell")
