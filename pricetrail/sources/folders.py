"""Read and overwrite Hive-style partition directories, such as `dt=2026-01-12`."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pricetrail.sources import files
from pricetrail.sources.literals import create_empty_df

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_listing_lock = threading.Lock()

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_splitting_lock = threading.Lock()


def scan_partitions(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the given partition directories under `root` without listing any others.

    Partition columns use the types declared in `schema`, so an hour keeps its leading zero and a
    numeric category stays a string regardless of the session's partition type inference setting.
    """
    if not folders:
        return create_empty_df(spark, schema)
    reader = (
        spark.read.format(file_format).schema(schema).options(basePath=root, **options)
    )
    with _limit_listing_parallelism(spark):
        return reader.load([files.escape_glob(folder) for folder in folders])


def replacing_folders(rows: DataFrame, labels: Sequence[str]) -> DataFrameWriter:
    """Return a dynamic overwrite writer, which replaces only the partitions present in `rows`."""
    writer = rows.write.partitionBy(*labels)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@contextmanager
def scanning_in(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Temporarily request at least `min_partitions` per file scan, regardless of input size."""
    with _splitting_lock:
        original_setting = spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        current_min = int(original_setting or spark.sparkContext.defaultParallelism)
        if min_partitions > current_min:
            spark.conf.set(_MIN_PARTITIONS_SETTING, min_partitions)
            try:
                yield
            finally:
                if original_setting:
                    spark.conf.set(_MIN_PARTITIONS_SETTING, original_setting)
                else:
                    spark.conf.unset(_MIN_PARTITIONS_SETTING)
            return
    yield


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """List files with one task per core instead of one per directory, unless already configured."""
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_SETTING, None):
            yield
            return
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_SETTING)
