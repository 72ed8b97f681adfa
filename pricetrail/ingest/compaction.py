"""Compact a month of small Silver files into a few large files per category."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from pricetrail.errors import NoDataError
from pricetrail.functions.dates import format_month
from pricetrail.sources import layers
from pricetrail.sources.folders import replacing_folders, scan_partitions
from pricetrail.sources.lake import Lake
from pricetrail.sources.schemas import SILVER, STRING, extend_schema
from pricetrail.sources.scratch import materialize

log = logging.getLogger(__name__)

COMPACTED = extend_schema(SILVER, month=STRING)
COMPACTED_LABELS = ["category", "month"]

# At most about 128 MB of Parquet.
ROWS_PER_FILE = 1_000_000

# Sorting this many listings takes about 300 MB of memory per read task.
_ROWS_PER_READER = 500_000


def build_compaction_plan(listings: DataFrame, file_id: Column) -> DataFrame:
    """Return source file and row counts per month and category, with each month's total rows."""
    file_row_counts = listings.groupBy(
        format_month("dt").alias("month"), "category", file_id
    ).count()
    partition_stats = materialize(
        file_row_counts.groupBy("month", "category").agg(
            count("*").alias("source_files"), F.sum("count").alias("row_count")
        )
    )
    monthly_totals = partition_stats.groupBy("month").agg(
        F.sum("row_count").alias("month_rows")
    )
    return partition_stats.join(monthly_totals, "month")


def compact_month(
    lake: Lake,
    month: str = "*",
    dry_run: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact one month (YYYY-MM) or all months and return the plan. A dry run skips the write.

    Silver is not modified, and `dt` and `hour` become data columns in the new files. Each category
    gets one file per `rows_per_file` rows, so large categories are written in parallel.
    """
    listings = layers.read_silver(lake.spark, lake.silver, f"{month}-*")
    if listings.isEmpty():
        raise NoDataError(f"Silver has no listings for month {month}")
    plan = build_compaction_plan(listings, col("_metadata.file_path"))
    num_files, num_rows = plan.agg(F.sum("source_files"), F.sum("row_count")).first()
    log.info("month %s: %d files with %d rows to compact", month, num_files, num_rows)
    if dry_run:
        return plan

    num_output_files = ceil(col("row_count") / rows_per_file)
    file_counts = plan.select(*COMPACTED_LABELS, num_output_files.alias("files"))
    # Bucket by product so its strings are stored once. The month's run count bounds its row count.
    bucket = pmod(xxhash64("product_id"), col("files"))
    # Extra partitions make it unlikely that two large files hash to the same task.
    num_partitions = 4 * max(
        lake.spark.sparkContext.defaultParallelism, num_rows // rows_per_file
    )
    clustered = layers.read_clustered_by_category(listings, _ROWS_PER_READER)
    with_file_counts = clustered.withColumn("month", format_month("dt")).join(
        file_counts, COMPACTED_LABELS
    )
    compacted = (
        _sort_for_compression(with_file_counts)
        .repartition(num_partitions, *COMPACTED_LABELS, bucket)
        .sortWithinPartitions(*COMPACTED_LABELS, "product_id", "dt", "hour")
        .select(*COMPACTED.names)
    )
    replacing_folders(compacted, COMPACTED_LABELS).parquet(
        lake.compacted, compression="snappy"
    )
    return plan


def read_compacted(lake: Lake) -> DataFrame:
    """Read all compacted listings, including the `month` column."""
    compacted = scan_partitions(lake.spark, lake.compacted, [lake.compacted], COMPACTED)
    return compacted.select(*COMPACTED.names)


def _sort_for_compression(listings: DataFrame) -> DataFrame:
    """Sort each partition by product so that repeated strings compress well in the shuffle.

    `observe` stops the optimizer from eliminating this sort as redundant with a later one.
    """
    sorted_listings = listings.sortWithinPartitions(
        "product_id", "category", "dt", "hour"
    )
    return sorted_listings.observe("compaction", count("*").alias("shuffled_rows"))
