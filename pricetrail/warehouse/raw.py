"""The warehouse's raw listings table: a complete, reconciled copy of Silver."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from pricetrail.errors import NoDataError, ReconciliationError
from pricetrail.sources.lake import Lake
from pricetrail.sources.layers import (
    read_clustered_by_category,
    list_day_partitions,
    read_silver,
)
from pricetrail.sources.table import Table

log = logging.getLogger(__name__)

RAW_LISTINGS = "raw_listings"

# Product strings repeat in every crawl run. Parquet dictionary-encodes them per row group only if
# they fit in the dictionary and repeat within the first page, so both must hold multiple crawls.
_LARGE_DICTIONARY_OPTIONS = {
    "parquet.dictionary.page.size": 16 << 20,
    "parquet.page.size": 16 << 20,
    "parquet.page.row.count.limit": 250_000,
}


def raw_table(lake: Lake) -> Table:
    """Return the raw table, configured with Parquet write options for listings."""
    return Table(
        lake.spark,
        lake.table_path(RAW_LISTINGS),
        write_options=_LARGE_DICTIONARY_OPTIONS,
    )


def load_raw_listings(lake: Lake, listings: DataFrame | None = None) -> Table:
    """Overwrite the raw table with Silver, or with `listings` if given, without a shuffle.

    The scanned row count is reconciled against the written files. The existing table is left
    unchanged if the source is empty or the counts differ.
    """
    if listings is None:
        listings = read_clustered_by_category(read_silver(lake.spark, lake.silver))
    if listings.isEmpty():
        raise NoDataError("Silver has no listings to load")
    scan_metrics = Observation()

    def reconcile(written: DataFrame) -> None:
        scanned_count = scan_metrics.get["rows"]
        loaded_count = written.count()
        if loaded_count != scanned_count:
            raise ReconciliationError(
                f"scanned {scanned_count} listings but loaded {loaded_count}"
            )
        log.info("loaded %d listings", loaded_count)

    observed = listings.observe(scan_metrics, count("*").alias("rows"))
    return raw_table(lake).overwrite(observed, verify=reconcile)


def raw_listings(lake: Lake) -> DataFrame:
    """Read the raw table, falling back to Silver if it has not been loaded."""
    table = lake.table(RAW_LISTINGS)
    if table.partitions:
        return table.read()
    if not list_day_partitions(lake.spark, lake.silver):
        raise NoDataError(f"{lake.root} has neither raw listings nor Silver")
    return read_silver(lake.spark, lake.silver)


def reconcile_by_day(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare source and loaded row counts per day, with control totals for the loaded table."""
    source_counts = source.groupBy("dt").agg(count("*").alias("scanned_rows"))
    control_totals = loaded.groupBy("dt").agg(
        count("*").alias("loaded_rows"),
        count_distinct("hour", "category").alias("folders"),
        count_distinct("product_id").alias("products"),
        F.sum("price").alias("price_sum"),
    )
    return (
        source_counts.join(control_totals, "dt", "full")
        .fillna(0, ["scanned_rows", "loaded_rows", "folders", "products"])
        .withColumn("reconciled", col("scanned_rows") == col("loaded_rows"))
    )
