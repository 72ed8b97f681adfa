"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pricetrail.sources.scratch import create_scratch_dir
from pricetrail.sources.table import Table


@dataclass(frozen=True)
class Lake:
    """A data lake's root directory and the Spark session used to access it."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty, isolated lake on the cluster's shared storage for a trial run."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    @property
    def bronze(self) -> str:
        """Path to raw listings, stored as gzipped JSON Lines."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to typed, deduplicated listings, stored as Parquet."""
        return f"{self.root}/silver"

    @property
    def compacted(self) -> str:
        """Path to a copy of Silver compacted into a few large files per category and month."""
        return f"{self.root}/silver_compacted"

    @property
    def warehouse(self) -> str:
        """Path to the warehouse, which has one directory per table."""
        return f"{self.root}/warehouse"

    @property
    def runs(self) -> str:
        """Path to run state: which run holds the lake's lock, and each run's progress."""
        return f"{self.root}/runs"

    @property
    def migrations(self) -> str:
        """Path to the Silver partitions that migrations have staged or moved out."""
        return f"{self.root}/migrations"

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location where a stream tracks its processed files."""
        return f"{self.root}/streams/{name}"

    def table_path(self, name: str) -> str:
        """Return the directory of a warehouse table."""
        return f"{self.warehouse}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the current version of a warehouse table, which may not exist yet."""
        return Table(self.spark, self.table_path(name), partition_by)

    def rejects(self, name: str, partition_by: str | None = None) -> Table:
        """Return the quarantine table for rows rejected by a data quality test or a parser."""
        return Table(self.spark, f"{self.root}/rejects/{name}", partition_by)
