"""Incremental loading of batches into tables.

A load rewrites only the partitions it can affect and commits atomically, so its cost scales with
the batch rather than the table, and an interrupted load leaves the table unchanged.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetrail.functions.columns import Names, as_names
from pricetrail.functions.dates import parse_day_range
from pricetrail.functions.keys import content_checksum
from pricetrail.operators import upserts
from pricetrail.operators.picks import require_unique
from pricetrail.operators.schema_drift import (
    SchemaDrift,
    conform_to_schema,
    evolve_schema,
)
from pricetrail.sources.scratch import briefly_materialized
from pricetrail.sources.table import CommitMetadata, Partition, Table

log = logging.getLogger(__name__)

STRATEGIES = ("append", "delete+insert", "merge", "insert_overwrite")

# Commit metadata keys: all applied load IDs, and the completed days of a backfill without an ID.
_NAMED_LOADS, _LAST_BACKFILL = "loads", "backfill"


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading batches into a table.

    `strategy` defaults to 'delete+insert' if a `key` is set and to 'append' otherwise. Both keyed
    strategies fall back to 'append' without a key. `condition` is a SQL predicate that limits which
    target rows can be modified; for 'insert_overwrite' it defines the range to replace. A merge
    updates `update_columns`, or all columns except `exclude_columns`. See `evolve_schema` for the
    `on_schema_change` policies.
    """

    strategy: str | None = None
    key: Names = ()
    condition: str | None = None
    update_columns: Sequence[str] = ()
    exclude_columns: Sequence[str] = ()
    on_schema_change: str = "ignore"

    def __post_init__(self) -> None:
        if self.strategy not in (None, *STRATEGIES):
            raise ValueError(
                f"unknown strategy {self.strategy!r}; use one of {STRATEGIES}"
            )
        if self.update_columns and self.exclude_columns:
            raise ValueError("name the columns to update or those to exclude, not both")

    @property
    def action(self) -> str:
        """The effective load strategy."""
        if self.strategy == "insert_overwrite":
            return self.strategy
        return (self.strategy or "delete+insert") if self.key else "append"

    def columns_to_update(self, batch_columns: Sequence[str]) -> list[str]:
        """Return the batch columns that a merge updates, matching names case-insensitively."""
        requested = {name.lower() for name in self.update_columns}
        if unknown := requested - {name.lower() for name in batch_columns}:
            raise ValueError(
                f"cannot update columns that are not loaded: {sorted(unknown)}"
            )
        if requested:
            return [name for name in batch_columns if name.lower() in requested]
        excluded = {name.lower() for name in self.exclude_columns}
        return [name for name in batch_columns if name.lower() not in excluded]


def load(
    table: Table,
    batch: DataFrame,
    spec: LoadSpec = LoadSpec(),
    load_id: str | None = None,
    notes: CommitMetadata | None = None,
) -> SchemaDrift:
    """Load a batch into a table, creating the table if needed, and return the schema drift.

    `load_id` and `notes` are committed together with the data. A load whose ID is already recorded
    on the table is skipped, which makes even appends idempotent.
    """
    applied_ids = table.notes.get(_NAMED_LOADS, [])
    if load_id in applied_ids:
        return SchemaDrift()
    notes = {
        **(notes or {}),
        _NAMED_LOADS: [*applied_ids, load_id] if load_id else applied_ids,
    }
    if spec.action in ("append", "insert_overwrite"):
        return _apply_batch(table, batch, spec, notes)
    # Keyed strategies read the batch several times, so materialize it to keep the reads consistent.
    with briefly_materialized(batch) as materialized_batch:
        if spec.action == "merge":
            require_unique(materialized_batch, spec.key)
        return _apply_batch(table, materialized_batch, spec, notes)


def backfill_days(
    table: Table,
    batch: DataFrame,
    spec: LoadSpec,
    day_range: str,
    day_column: str = "dt",
    load_id: str | None = None,
) -> list[date]:
    """Merge the batch one day at a time over `day_range`, given as 'start' or 'start,end'.

    Each day is committed separately, and a retry skips the completed days. A retry is identified by
    its `load_id` or, without one, by identical rows with no other load in between. Any other batch
    for these days is merged in full. Returns the days applied.
    """
    if not spec.key:
        raise ValueError("a backfill merges, so it needs a key")
    spec = replace(spec, strategy="merge")
    days = list(parse_day_range(day_range))
    dated_df = batch.withColumn("_day", col(day_column).cast("date"))
    with briefly_materialized(
        dated_df.filter(col("_day").isin(days)), "_day"
    ) as staged_df:
        require_unique(staged_df, [*as_names(spec.key), "_day"])
        batch_id = load_id or staged_df.agg(content_checksum("*")).first()[0]
        metadata_key = _NAMED_LOADS if load_id else _LAST_BACKFILL
        completed = table.notes.get(metadata_key, [])
        completed = [
            entry for entry in completed if load_id or entry.startswith(f"{batch_id}/")
        ]
        pending_days = [day for day in days if f"{batch_id}/{day}" not in completed]
        for day in pending_days:
            completed.append(f"{batch_id}/{day}")
            _apply_batch(
                table,
                staged_df.filter(col("_day") == day).drop("_day"),
                spec,
                {metadata_key: completed},
            )
    return pending_days


def run_model(
    table: Table,
    model: Callable[[bool], DataFrame],
    spec: LoadSpec = LoadSpec(),
    full_refresh: bool = False,
    notes: CommitMetadata | None = None,
) -> None:
    """Run an incremental model once, passing it a flag for whether the run is incremental.

    On an incremental run, the model returns a batch to load. On the first run or a full refresh, it
    returns the whole table, which replaces the existing one only after the write completes.
    """
    is_incremental = table.exists and not full_refresh
    df = model(is_incremental)
    if is_incremental:
        load(table, df, spec, notes=notes)
    else:
        table.overwrite(df, notes)


def _apply_batch(
    table: Table, batch: DataFrame, spec: LoadSpec, notes: CommitMetadata
) -> SchemaDrift:
    notes = {_LAST_BACKFILL: [], **notes}
    if not table.exists:
        overwrite_condition = (
            spec.condition if spec.action == "insert_overwrite" else None
        )
        table.overwrite(
            batch.filter(upserts.matches_condition(overwrite_condition)), notes
        )
        return SchemaDrift()

    canonical_names = {name.lower(): name for name in table.schema.names}
    batch = batch.toDF(
        *(canonical_names.get(name.lower(), name) for name in batch.columns)
    )
    drift = SchemaDrift.between(batch.schema, table.schema)
    schema = evolve_schema(batch.schema, table.schema, spec.on_schema_change)
    if drift.changed:
        log.info("drift in %s, policy %r: %s", table.name, spec.on_schema_change, drift)
    batch_columns = [name for name in batch.columns if name in schema.names]
    if missing := [name for name in as_names(spec.key) if name not in batch_columns]:
        raise ValueError(f"key columns missing from the batch or the table: {missing}")
    batch = conform_to_schema(batch, schema)

    # Existing files can omit a new column, but dropping or retyping one requires a full rewrite.
    needs_rewrite = any(field not in schema.fields for field in table.schema)
    partitions = (
        table.partitions
        if needs_rewrite
        else _find_affected_partitions(table, batch, spec)
    )
    target = conform_to_schema(table.read(partitions), schema)
    table.replace(
        partitions, _apply_strategy(target, batch, spec, batch_columns), notes
    )
    return drift


def _find_affected_partitions(
    table: Table, batch: DataFrame, spec: LoadSpec
) -> set[Partition]:
    if spec.action == "append":
        return set()
    partitions = table.partitions
    if spec.action != "insert_overwrite" and table.partition_by in as_names(spec.key):
        partitions = table.partitions_hit_by(batch)
    if spec.condition:
        partitions = table.partitions_hit_by(
            table.read(partitions).filter(spec.condition)
        )
    return partitions


def _apply_strategy(
    target: DataFrame, batch: DataFrame, spec: LoadSpec, batch_columns: Sequence[str]
) -> DataFrame:
    match spec.action:
        case "merge":
            update_columns = spec.columns_to_update(batch_columns)
            return upserts.merge(
                target, batch, spec.key, update_columns, spec.condition
            )
        case "delete+insert":
            return upserts.delete_insert(target, batch, spec.key, spec.condition)
        case "insert_overwrite":
            return upserts.insert_overwrite(target, batch, spec.condition)
        case _:
            return target.unionByName(batch)
