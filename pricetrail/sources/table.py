"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new directory. The change is committed by creating a numbered manifest
that lists the table's active directories, so a job that fails before then leaves the table
unchanged, and a job can read the table it is overwriting. Stored files are immutable.

A run deletes the directories it wrote `RETAINED_VERSIONS` versions after replacing them. Data from
other runs is never deleted here; `unused_folders` lists it for a retention policy.

    <table>/data/write_id=<id>[/<partition column>=<value>]/*.parquet
    <table>/manifests/<version>.json
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pricetrail.errors import ConcurrentWriteError, JobError, NoDataError, SchemaError
from pricetrail.sources import files
from pricetrail.sources.folders import scan_partitions

Partition = str | None
CommitMetadata = Mapping[str, object]

# Number of previous versions kept readable for in-flight readers.
RETAINED_VERSIONS = 2

MAX_PARTITIONS = 50_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Table path -> directory written by this run -> last version that may reference it.
_own_folders: dict[str, dict[str, int]] = defaultdict(dict)


class Table:
    """A handle to the table version that was current when the handle was created.

    Writes through the handle advance its version. If another writer has committed in the meantime,
    a write raises `ConcurrentWriteError` instead of overwriting that change.

    `partition_by` names a low-cardinality column, such as a date; an existing table keeps its
    original partition column. Partitions are identified by their value as a string. `notes` is
    metadata committed together with the rows, such as the deliveries applied so far.
    `write_options` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        write_options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.write_options = {"compression": "zstd", **(write_options or {})}
        self.version = 0
        self.schema = StructType()
        self.notes: dict = {}
        self._folders: list[str] = []
        if latest_version := self._latest_version():
            self._adopt(files.read_text(spark, self._manifest_path(latest_version)))

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rpartition("/")[2]

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    @property
    def folders(self) -> list[str]:
        """The active directories, relative to the table's `data` directory."""
        return list(self._folders)

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions. An unpartitioned table has the single partition `None`."""
        return {self._partition_of(folder) for folder in self._folders}

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `rows`."""
        if not self.partition_by:
            return {None}
        values_df = rows.select(col(self.partition_by).cast("string")).distinct()
        values = values_df.orderBy(self.partition_by).take(MAX_PARTITIONS + 1)
        if len(values) > MAX_PARTITIONS:
            raise JobError(
                f"{self.partition_by} has too many values to partition {self.name}"
            )
        return {value for (value,) in values}

    def partitions_hit_by(self, rows: DataFrame) -> set[Partition]:
        """Return the existing partitions whose values appear in `rows`."""
        return self.partitions & self.partitions_of(rows) if self._folders else set()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise NoDataError(f"there is no table at {self.path}")
        selected = self.partitions if partitions is None else set(partitions)
        folders = [
            folder for folder in self._folders if self._partition_of(folder) in selected
        ]
        return self._scan(folders, self.schema)

    def overwrite(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        """Overwrite the table's data, schema and commit metadata.

        `verify` receives the written rows before the commit and may raise to abort it.
        """
        new_folders = self._write(rows)
        if verify:
            verify(self._scan(new_folders, rows.schema))
        return self._publish(new_folders, rows.schema, notes or {})

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> "Table":
        """Append rows without modifying existing data."""
        return self.replace(set(), rows, notes)

    def replace(
        self,
        partitions: Iterable[Partition],
        rows: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> "Table":
        """Atomically drop the given partitions and append rows, which may belong to any partition.

        The rows may add new columns, which read as null in the retained partitions.
        """
        dropped = set(partitions)
        retained = [
            folder
            for folder in self._folders
            if self._partition_of(folder) not in dropped
        ]
        stored_types = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if retained and (missing_columns := stored_types - set(rows.dtypes)):
            raise SchemaError(
                f"rows for {self.name} lack stored columns: {sorted(missing_columns)}"
            )
        return self._publish(
            retained + self._write(rows), rows.schema, {**self.notes, **(notes or {})}
        )

    def consolidate(
        self,
        most_folders: int = 30,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> "Table":
        """Compact partitions that appends have fragmented across over `most_folders` directories.

        `fold` may merge their rows, provided the result is equivalent for the table's readers.
        """
        folder_counts = Counter(map(self._partition_of, self._folders))
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > most_folders
        }
        return (
            self.replace(fragmented, fold(self.read(fragmented)))
            if fragmented
            else self
        )

    def truncate(self) -> "Table":
        """Remove all rows and commit metadata, keeping the schema. No-op for a missing table."""
        return (
            self._publish([], self.schema, {}) if self._folders or self.notes else self
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for a retention policy to expire."""
        active_folders = set(self._folders)
        return [
            f"{self.path}/data/{folder}"
            for write_dir in files.list_names(
                self.spark, f"{self.path}/data", "write_id=*"
            )
            for folder in self._folders_of(write_dir)
            if folder not in active_folders
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as streams write too many to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write_id=w{uuid4().hex}"
        writer = rows.write.options(**self.write_options)
        writer.parquet(f"{self.path}/data/{write_dir}", partitionBy=self.partition_by)
        new_folders = self._folders_of(write_dir)
        _own_folders[self.path].update(dict.fromkeys(new_folders, self.version + 1))
        return new_folders

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = files.list_names(self.spark, f"{self.path}/data/{write_dir}", "*=*")
        return [f"{write_dir}/{name}" for name in names]

    def _partition_of(self, folder: str) -> Partition:
        value = folder.rpartition("=")[2]
        return (
            unquote(value) if self.partition_by and value != _NULL_PARTITION else None
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        data_dir = f"{self.path}/data"
        df = scan_partitions(
            self.spark, data_dir, [f"{data_dir}/{name}" for name in folders], schema
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _publish(
        self, folders: list[str], schema: StructType, notes: CommitMetadata
    ) -> "Table":
        version = self.version + 1
        manifest_json = json.dumps(
            {
                "version": version,
                "schema": schema.jsonValue(),
                "partition_by": self.partition_by,
                "folders": folders,
                "notes": dict(notes),
            }
        )
        if not files.create_text(
            self.spark, self._manifest_path(version), manifest_json
        ):
            raise ConcurrentWriteError(
                f"another job published version {version} of {self.name}"
            )
        self._adopt(manifest_json)
        self._free_own_folders()
        return self

    def _free_own_folders(self) -> None:
        tracked = _own_folders[self.path]
        tracked.update(dict.fromkeys(tracked.keys() & self._folders, self.version))
        expired = {
            folder
            for folder, version in tracked.items()
            if version + RETAINED_VERSIONS < self.version
        }
        write_dirs_in_use = {
            folder.partition("/")[0] for folder in tracked.keys() - expired
        }
        for folder in expired:
            del tracked[folder]
            write_dir = folder.partition("/")[0]
            dir_to_delete = folder if write_dir in write_dirs_in_use else write_dir
            file_system, path = files.resolve(
                self.spark, f"{self.path}/data/{dir_to_delete}"
            )
            file_system.delete(path, True)

    def _adopt(self, manifest_json: str) -> None:
        manifest = json.loads(manifest_json)
        self.version = manifest["version"]
        self.schema = StructType.fromJson(manifest["schema"])
        self.partition_by = manifest["partition_by"]
        self.notes = manifest["notes"]
        self._folders = manifest["folders"]
