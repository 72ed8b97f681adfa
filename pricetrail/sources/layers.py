"""Read and write the Bronze and Silver layers, partitioned by `dt=/hour=/category=`."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    substr,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import BinaryType, TimestampType

from pricetrail.functions.keys import content_checksum
from pricetrail.sources import files
from pricetrail.sources.folders import replacing_folders, scan_partitions, scanning_in
from pricetrail.sources.schemas import BIGINT, PARTITION_COLUMNS, SILVER, STRING, record

BRONZE = record(line=STRING, dt=STRING, hour=STRING, category=STRING)

_FILES = record(
    path=STRING, modificationTime=TimestampType(), length=BIGINT, content=BinaryType()
)

# Several times the output size of a typical category crawl.
LARGE_GZIP_BYTES = 1 << 20

# Write tasks sort by the partition columns. These row counts use about 150 MB of memory per task.
LISTINGS_PER_TASK = 250_000
LINES_PER_TASK = 125_000

# Row groups cannot be split, so allow a task up to this multiple of its target row count.
_TOLERATED_OVERLOAD = 5

# Number of rows that justifies an extra output file in a partition.
_ROWS_PER_EXTRA_FILE = 10_000

# Limits the query plan size. Categories share scans when there are more than this.
_MOST_SCANS = 64


def list_day_partitions(spark: SparkSession, layer: str, days: str = "*") -> list[str]:
    """List the layer's day partition paths matching a glob such as '2026-01-12' or '2026-01-*'."""
    return [f"{layer}/{name}" for name in files.list_names(spark, layer, f"dt={days}")]


def read_bronze(spark: SparkSession, layer: str, days: str = "*") -> DataFrame:
    """Read the given days' lines with their partition columns, keeping blank and malformed ones."""
    return read_bronze_partitions(spark, layer, list_day_partitions(spark, layer, days))


def read_bronze_partitions(
    spark: SparkSession, layer: str, folders: Sequence[str]
) -> DataFrame:
    """Read all lines from the given Bronze partition directories."""
    return scan_partitions(spark, layer, folders, BRONZE, "text", lineSep="\n")


def read_silver(spark: SparkSession, layer: str, days: str = "*") -> DataFrame:
    """Read Silver listings for the given days."""
    return scan_partitions(
        spark, layer, list_day_partitions(spark, layer, days), SILVER
    )


def read_silver_since(spark: SparkSession, layer: str, first_day: date) -> DataFrame:
    """Read Silver listings dated on or after `first_day`."""
    day_paths = [
        path
        for path in list_day_partitions(spark, layer)
        if path >= f"{layer}/dt={first_day}"
    ]
    return scan_partitions(spark, layer, day_paths, SILVER)


def read_clustered_by_category(
    silver: DataFrame, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Read Silver so that each task sees many crawls of the same products, without a shuffle.

    Spark packs files into tasks by size alone, which mixes categories and leaves each task few
    repeated strings to compress. Instead, scan each category separately using partition pruning.
    """
    bucket = pmod(xxhash64("category"), lit(_MOST_SCANS))
    row_counts = dict(silver.groupBy(bucket).count().collect())
    if sum(row_counts.values()) <= rows_per_task:
        return silver
    # Use at least two partitions: Spark runs a union of single-partition inputs as one task.
    task_counts = {
        bucket_id: max(2, ceil(count / rows_per_task))
        for bucket_id, count in row_counts.items()
    }
    return reduce(
        DataFrame.union,
        (silver.filter(bucket == n).coalesce(task_counts[n]) for n in task_counts),
    )


def compute_partition_fingerprints(
    spark: SparkSession, layer: str, per_day: bool = False
) -> DataFrame:
    """Checksum file names, sizes and modification times per non-empty partition, or per day.

    Returns `folder` (relative to the layer) and `stamp` (the checksum). No files are opened.
    """
    options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
    files_df = scan_partitions(
        spark, layer, list_day_partitions(spark, layer), _FILES, "binaryFile", **options
    )
    relative_path = substr("path", lit(len(files.qualify_path(spark, layer)) + 2))
    folder = regexp_extract(
        relative_path, "^([^/]*)/" if per_day else "^(.*)/", 1
    ).alias("folder")
    fingerprint = content_checksum(
        relative_path, unix_millis("modificationTime"), "length"
    )
    return files_df.groupBy(folder).agg(fingerprint.alias("stamp"))


def repartition_large_files(
    lines: DataFrame, above_bytes: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Repartition lines from large Bronze files before expensive per-line processing.

    Gzip is not splittable, so one task decompresses each file, but parsing can run in parallel. The
    size filter prunes files before the scan, so each is read once and small ones are not shuffled.
    """
    is_large = col("_metadata.file_size") > above_bytes
    return lines.filter(~is_large).unionByName(lines.filter(is_large).hint("rebalance"))


def by_folder(rows: DataFrame) -> DataFrame:
    """Rebalance by the partition columns for writing, splitting large partitions across tasks."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def write_bronze(lines: DataFrame, layer: str) -> None:
    """Write lines as gzip files using dynamic partition overwrite."""
    replacing_folders(lines.select(*BRONZE.names), PARTITION_COLUMNS).text(
        layer, compression="gzip"
    )


def write_silver(listings: DataFrame, layer: str, *extra_columns: str) -> None:
    """Write listings as Parquet using dynamic partition overwrite."""
    writer = replacing_folders(
        listings.select(*SILVER.names, *extra_columns), PARTITION_COLUMNS
    )
    writer.parquet(layer, compression="zstd")


def copy_to_bronze(source_df: DataFrame, layer: str) -> None:
    """Run `write_bronze` on lines read directly from files, in any order."""
    with _partitioned_for_write(source_df, LINES_PER_TASK) as lines:
        write_bronze(lines, layer)


def copy_to_silver(source_df: DataFrame, layer: str) -> None:
    """Run `write_silver` on listings read directly from files, in any order."""
    with _partitioned_for_write(source_df, LISTINGS_PER_TASK) as listings:
        write_silver(listings, layer)


@contextmanager
def _partitioned_for_write(
    source_df: DataFrame, rows_per_task: int
) -> Iterator[DataFrame]:
    """Yield the input, rebalanced with `by_folder` unless its partitioning already suits the write.

    Shuffling full rows costs many times their size on disk. The output partitions contain the
    same rows either way.
    """
    with scanning_in(source_df.sparkSession, source_df.count() // rows_per_task):
        skip_shuffle = _can_skip_shuffle(source_df, _TOLERATED_OVERLOAD * rows_per_task)
        yield source_df if skip_shuffle else by_folder(source_df)


def _can_skip_shuffle(source_df: DataFrame, row_limit: int) -> bool:
    """Return whether the scan's tasks use enough cores, fit in memory and write few small files."""
    output_files = source_df.groupBy(
        spark_partition_id().alias("task"), *PARTITION_COLUMNS
    ).count()
    task_stats = output_files.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    task_count, file_count, row_count, max_task_rows = task_stats.agg(
        F.count("*"), F.sum("files"), F.sum("rows"), F.max("rows")
    ).first()
    if (
        2 * task_count < source_df.sparkSession.sparkContext.defaultParallelism
        or max_task_rows > row_limit
    ):
        return False
    partition_count = source_df.select(*PARTITION_COLUMNS).distinct().count()
    return file_count <= 2 * partition_count + row_count // _ROWS_PER_EXTRA_FILE
