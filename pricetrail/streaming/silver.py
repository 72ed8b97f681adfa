"""Incremental Silver updates as Bronze files arrive.

A re-ingested crawl keeps its file name, and Spark's file source never reprocesses a path. The
stream is therefore driven by a rate source, and each trigger compares the names, sizes and
modification times of the Bronze files against a stored ledger of processed partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from pricetrail.ingest.silver import SHOP_URL, SilverReport, write_silver_partitions
from pricetrail.operators.picks import first_per_key
from pricetrail.sources import layers
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.scratch import briefly_materialized, create_scratch_dir
from pricetrail.sources.table import Table
from pricetrail.streaming import batches


def start_silver_stream(
    lake: Lake,
    partitions_per_batch: int = batches.FILES_PER_BATCH,
    every: str | None = None,
    on_batch: Callable[[SilverReport], object] | None = None,
    shop_url: str = SHOP_URL,
) -> StreamingQuery:
    """Start a stream that rebuilds the Silver partitions whose Bronze files are new or changed.

    Partitions are read in full and recorded in the ledger afterwards, so the result matches the
    batch job even if a partition's files arrive separately or the stream is interrupted.
    `on_batch` is called with each batch's counts.
    """
    spark = lake.spark

    def rebuild_partitions(partitions: list[str]) -> None:
        paths = [f"{lake.bronze}/{partition}" for partition in partitions]
        lines = layers.read_bronze_partitions(spark, lake.bronze, paths)
        report = write_silver_partitions(
            layers.repartition_large_files(lines), lake.silver, shop_url
        )
        if on_batch:
            on_batch(report)

    def process_pending_partitions(_tick: DataFrame) -> None:
        ledger = Table(spark, lake.stream_checkpoint("bronze_ledger"))
        fingerprints = layers.compute_partition_fingerprints(spark, lake.bronze)
        if ledger.exists:
            fingerprints = fingerprints.join(
                _latest(ledger.read()), fingerprints.columns, "left_anti"
            )
        with briefly_materialized(fingerprints) as pending:
            ordered, cursor = pending.orderBy("folder"), ""
            while batch := ordered.filter(col("folder") > cursor).take(
                partitions_per_batch
            ):
                rebuild_partitions([row.folder for row in batch])
                entries = create_literal_df(spark, batch, pending.schema)
                ledger.append(entries.withColumn("entry", lit(ledger.version)))
                ledger.consolidate(fold=_latest)
                cursor = batch[-1].folder

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return batches.start(
        ticks, process_pending_partitions, create_scratch_dir(spark, "ticks"), every
    )


def _latest(entries: DataFrame) -> DataFrame:
    return first_per_key(entries, "folder", [desc("entry")])
