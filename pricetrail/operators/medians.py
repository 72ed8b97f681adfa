"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, lit, log1p, signum

from pricetrail.functions.columns import Names, as_names
from pricetrail.operators.joins import join_null_safe

# Each bucket spans about 1/64 of its values' magnitude, so under 6,000 buckets cover all bigints.
_BUCKETS_PER_LOG_UNIT = 64


def exact_median(
    df: DataFrame,
    key: Names,
    value_column: str,
    output_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the median of non-null values per key, averaging the middle two for an even count.

    `weight` names a column of frequency weights. Spark's `percentile` would collect all of a
    group's values in one task. Instead, a log-scale histogram locates the bucket that contains the
    median, and only the distinct values in that bucket are sorted.
    """
    key = as_names(key)
    frequency = col(weight) if weight else lit(1)
    log_magnitude = log1p(F.abs(col(value_column).cast("double")))
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*key, value_column)
        .agg(F.sum(frequency).alias("_count"))
        .withColumn(
            "_band", floor(signum(value_column) * log_magnitude * _BUCKETS_PER_LOG_UNIT)
        )
    )

    # `_upto` is the cumulative count in the sorted group. A range of `_count` rows contains a
    # middle value if and only if `_size / 2` lies in the closed interval [_upto - _count, _upto].
    contains_median = expr("2 * (_upto - _count) <= _size AND _size <= 2 * _upto")
    key_window = Window.partitionBy(*key)
    median_buckets = (
        value_counts.groupBy(*key, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_upto", F.sum("_count").over(key_window.orderBy("_band")))
        .withColumn("_size", F.sum("_count").over(key_window))
        .filter(contains_median)
        .select(*key, "_band", "_size", expr("_upto - _count").alias("_before"))
    )
    bucket_window = Window.partitionBy(*key, "_band").orderBy(value_column)
    return (
        join_null_safe(value_counts, median_buckets, [*key, "_band"])
        .withColumn("_upto", col("_before") + F.sum("_count").over(bucket_window))
        .filter(contains_median)
        .groupBy(*key)
        .agg(avg(value_column).cast("double").alias(output_column))
    )
