"""Skew detection and repartitioning helpers for balancing work across tasks.

Operators split hot keys on a separate code path, so other keys avoid its overhead. Both paths
produce the same rows, so the estimates made here affect only query plans, never results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from pricetrail.functions.columns import Names, as_names

ROWS_PER_KEY_SETTING = "spark.pricetrail.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 100_000

# Expected number of sampled rows for a key at the limit, which estimates its size to about 10%.
_SAMPLE_HITS = 100

# A key with less than this fraction of an average task's rows is not worth splitting.
_MAX_TOLERATED_FRACTION = 0.05


def crowded_keys(rows: DataFrame, key: Names) -> Column | None:
    """Return a non-null predicate matching rows with hot keys, or `None` if there are none.

    A key is hot if it exceeds the per-key row limit and would noticeably slow down its task. This
    allows at most 20 hot keys per task, regardless of input size. Sampling reads only the key
    columns.
    """
    spark = rows.sparkSession
    row_limit = int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))
    key_hash = xxhash64(*as_names(key))
    fraction = min(1.0, _SAMPLE_HITS / row_limit)
    key_counts = (
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, 0)
        .groupBy("key_hash")
        .count()
    )
    total, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    threshold = max(
        row_limit * fraction,
        (total or 0) * _MAX_TOLERATED_FRACTION / get_fixed_partition_count(spark),
    )
    if (max_count or 0) <= threshold:
        return None
    return key_hash.isin(
        [row.key_hash for row in key_counts.filter(col("count") > threshold).collect()]
    )


def partition_by(rows: DataFrame, key: Names) -> DataFrame:
    """Repartition by key so that downstream windows, aggregations and joins share one shuffle."""
    return rows.repartition(
        get_fixed_partition_count(rows.sparkSession), *as_names(key)
    )


def ensure_min_parallelism(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, row_id)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core.

    Use this explicit count for work that is expensive relative to its input size, where adaptive
    query execution would otherwise coalesce the partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
