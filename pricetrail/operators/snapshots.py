"""SCD Type 2 history, built by applying one source snapshot at a time.

A history has the source columns plus `scd_id`, `updated_at`, `valid_from` and `valid_to`. A
snapshot is compared against open versions only. The snapshot time is always passed in, never read
from the system clock, so runs are reproducible.

The source is read twice, so it should be materialized first.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from pricetrail.errors import SchemaError
from pricetrail.functions.columns import Names, all_of, any_of, as_names
from pricetrail.functions.dates import timestamp_ntz_literal, to_wall_clock_time
from pricetrail.functions.keys import build_version_id
from pricetrail.operators.schema_drift import conform_to_schema

SCD_METADATA_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to", "is_deleted")
HARD_DELETE_MODES = ("ignore", "invalidate", "new_record")


@dataclass(frozen=True)
class SnapshotSpec:
    """Configuration for change detection and hard-delete handling.

    - Strategy 'check' opens a version when any of `check_columns` (a list or 'all') changes.
      Versions start at the snapshot time, or at the source's `updated_at` column if configured.
    - Strategy 'timestamp' opens one when `updated_at` is later than the open version's start.
    - `hard_deletes`: a key missing from the source stays open ('ignore'), is closed ('invalidate'),
      or is closed and followed by a tombstone whose `is_deleted` is 'True' ('new_record').
    - `open_end` is the `valid_to` of new versions. A null `valid_to` always counts as open too.
    """

    key: Names
    strategy: str = "check"
    check_columns: str | Sequence[str] | None = None
    updated_at: str | None = None
    hard_deletes: str = "ignore"
    open_end: datetime | None = None

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a history needs a key")
        if self.hard_deletes not in HARD_DELETE_MODES:
            raise ValueError(f"hard_deletes must be one of {HARD_DELETE_MODES}")
        if self.strategy not in ("check", "timestamp"):
            raise ValueError("strategy must be 'check' or 'timestamp'")
        if self.strategy == "timestamp" and not self.updated_at:
            raise ValueError("the timestamp strategy needs an updated_at column")
        has_column_list = (
            isinstance(self.check_columns, (list, tuple))
            and len(self.check_columns) > 0
        )
        if self.strategy == "check" and not (
            has_column_list or self.check_columns == "all"
        ):
            raise ValueError(
                "check_columns must be 'all' or a non-empty list of columns"
            )

    @property
    def key_columns(self) -> list[str]:
        """The key column names as a list."""
        return as_names(self.key)

    @property
    def closes_absent(self) -> bool:
        """Whether a version is closed when its key is missing from the source."""
        return self.hard_deletes != "ignore"

    @property
    def keeps_tombstones(self) -> bool:
        """Whether hard deletes are recorded as tombstone versions."""
        return self.hard_deletes == "new_record"

    def checked(self, source_columns: Sequence[str]) -> list[str]:
        """Return the columns compared by the check strategy."""
        if self.check_columns == "all":
            return [name for name in source_columns if name not in self.key_columns]
        if missing := [
            name for name in self.check_columns if name not in source_columns
        ]:
            raise SchemaError(f"the source lacks checked columns: {missing}")
        return list(self.check_columns)

    def is_open(self) -> Column:
        """Return a predicate for open versions that never evaluates to null."""
        return col("valid_to").isNull() | col("valid_to").eqNullSafe(
            timestamp_ntz_literal(self.open_end)
        )

    def lacks_key(self) -> Column:
        """Return a predicate for rows with a null in any key column, which never match in a join."""
        return any_of(col(name).isNull() for name in self.key_columns)

    def same_key(self) -> Column:
        """Return the join condition for DataFrames aliased `stored` and `fresh`."""
        return all_of(col(f"stored.{n}") == col(f"fresh.{n}") for n in self.key_columns)

    def supersedes(
        self, history_columns: Sequence[str], source_columns: Sequence[str]
    ) -> Column:
        """Return a predicate for whether `fresh` supersedes the `stored` version of the same key.

        Tombstones are always superseded. A check column that is not yet in the history counts as
        changed in every row.
        """
        if self.strategy == "timestamp":
            is_changed = F.expr("coalesce(fresh.valid_from > stored.valid_from, false)")
        elif set(check_columns := self.checked(source_columns)) <= set(history_columns):
            is_changed = ~F.expr(
                " AND ".join(f"stored.`{n}` <=> fresh.`{n}`" for n in check_columns)
            )
        else:
            is_changed = lit(True)
        return is_changed | self.is_tombstone()

    def is_tombstone(self) -> Column:
        """Return a predicate for whether the `stored` version records a deletion."""
        return (
            F.expr("stored.is_deleted = 'True'")
            if self.keeps_tombstones
            else lit(False)
        )


def build_initial_history(
    source: DataFrame, spec: SnapshotSpec, as_of: datetime
) -> DataFrame:
    """Build a new history with one open version per source row."""
    validate_source(source, spec)
    return as_open_versions(
        source,
        spec,
        to_wall_clock_time(spec.updated_at or timestamp_ntz_literal(as_of)),
    )


def snapshot(
    history: DataFrame, source: DataFrame, spec: SnapshotSpec, as_of: datetime
) -> DataFrame:
    """Apply one snapshot and return the updated history. Source keys must be unique."""
    updated_df = _apply_changes(history, source, spec, as_of).drop("change_type")
    closed_df = with_delete_flag(history, spec).filter(~spec.is_open())
    return closed_df.unionByName(updated_df, allowMissingColumns=True)


def compute_change_set(
    history: DataFrame, source: DataFrame, spec: SnapshotSpec, as_of: datetime
) -> DataFrame:
    """Return the versions that a snapshot would insert or close.

    `change_type` is 'insert' for a new version, 'update' for one closed by a change, and 'delete'
    for one closed because its key is missing from the source.
    """
    return _apply_changes(history, source, spec, as_of).filter(
        "change_type IS NOT NULL"
    )


def _apply_changes(
    history: DataFrame, source: DataFrame, spec: SnapshotSpec, as_of: datetime
) -> DataFrame:
    """Apply a snapshot to the open versions. `change_type` is null for unchanged rows."""
    open_df = with_delete_flag(history, spec).filter(spec.is_open())
    incoming_df = build_initial_history(
        cast_to_history_types(source, history), spec, as_of
    )

    is_matched = col("fresh.scd_id").isNotNull()
    is_updated = is_matched & spec.supersedes(history.columns, source.columns)
    is_deleted = ~is_matched & ~spec.is_tombstone() & lit(spec.closes_absent)
    end_time = when(is_updated, col("fresh.valid_from")).when(
        is_deleted, timestamp_ntz_literal(as_of)
    )
    change_columns = {
        "change_type": when(is_updated, "update").when(is_deleted, "delete"),
        "_end": end_time,
        "_gone": is_deleted,
        "_back": timestamp_ntz_literal(None),
    }
    compared_df = compare_versions(
        open_df, incoming_df, spec, spec.same_key(), change_columns
    )

    # Null keys never match, so use scd_id to detect rows already inserted for this timestamp.
    null_key_ids = history.filter(spec.lacks_key()).select("scd_id")
    closed_counts = compared_df.groupBy(*spec.key_columns).agg(
        count("change_type").alias("_closings")
    )
    inserts_df = (
        incoming_df.join(
            closed_counts.filter("_closings = 0"), spec.key_columns, "left_anti"
        )
        .join(null_key_ids, "scd_id", "left_anti")
        .withColumn("change_type", lit("insert"))
    )
    updated_df = close_versions(compared_df, spec, change_type=lit("insert"))
    return updated_df.unionByName(inserts_df, allowMissingColumns=True)


def compare_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    spec: SnapshotSpec,
    join_condition: Column,
    change_columns: Mapping[str, Column],
) -> DataFrame:
    """Add `change_columns` to the existing versions by left-joining the incoming ones.

    The two sides are aliased `stored` and `fresh`. Null-key versions bypass the main join, where
    they would all land in one task and cause skew.
    """

    def add_change_columns(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        joined_df = left_df.alias("stored").join(
            right_df.alias("fresh"), join_condition, "left"
        )
        return joined_df.select(
            "stored.*", *(expr.alias(name) for name, expr in change_columns.items())
        )

    keyed_df = add_change_columns(existing_df.filter(~spec.lacks_key()), incoming_df)
    return keyed_df.unionByName(
        add_change_columns(existing_df.filter(spec.lacks_key()), incoming_df.limit(0))
    )


def validate_source(source: DataFrame, spec: SnapshotSpec) -> None:
    """Reject reserved SCD column names, and warn if `updated_at` is not timestamp_ntz."""
    if conflicts := set(source.columns) & (
        set(SCD_METADATA_COLUMNS) - {spec.updated_at}
    ):
        raise SchemaError(
            f"the source uses bookkeeping column names: {sorted(conflicts)}"
        )
    if (
        spec.updated_at
        and (dtype := dict(source.dtypes)[spec.updated_at]) != "timestamp_ntz"
    ):
        warnings.warn(
            f"{spec.updated_at} is {dtype}, but the history keeps timestamp_ntz; it will be cast",
            stacklevel=3,
        )


def cast_to_history_types(source: DataFrame, history: DataFrame) -> DataFrame:
    """Cast the source columns that also exist in the history to the history's types."""
    history_fields = {field.name: field for field in history.schema}
    return conform_to_schema(
        source,
        StructType([history_fields.get(field.name, field) for field in source.schema]),
    )


def with_delete_flag(versions: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Default a missing or null `is_deleted` to 'False' when tombstones are enabled."""
    if not spec.keeps_tombstones:
        return versions
    if "is_deleted" not in versions.columns:
        return versions.withColumn("is_deleted", lit("False"))
    return versions.fillna("False", ["is_deleted"])


def as_open_versions(df: DataFrame, spec: SnapshotSpec, start: Column) -> DataFrame:
    """Add SCD metadata columns that make each row an open version valid from `start`."""
    with_id_df = df.select(
        build_version_id(*spec.key_columns, start).alias("scd_id"), "*"
    )
    timestamps = {
        "updated_at": start,
        "valid_from": start,
        "valid_to": timestamp_ntz_literal(spec.open_end),
    }
    return with_delete_flag(with_id_df.withColumns(timestamps), spec)


def close_versions(
    versions: DataFrame, spec: SnapshotSpec, **tombstone_overrides: Column
) -> DataFrame:
    """Set `valid_to` to `_end` wherever `_end` is not null.

    If tombstones are enabled, each version flagged `_gone` is followed by a tombstone valid from
    `_end` to `_back`, or left open if `_back` is null.
    """
    result_df = versions.withColumn("valid_to", coalesce("_end", "valid_to"))
    if spec.keeps_tombstones:
        tombstone_columns = {
            "scd_id": build_version_id("scd_id", "_end"),
            "updated_at": col("_end"),
            "valid_from": col("_end"),
            "valid_to": coalesce("_back", timestamp_ntz_literal(spec.open_end)),
            "is_deleted": lit("True"),
            **tombstone_overrides,
        }
        tombstone_flags = F.expr("explode(IF(_gone, array(false, true), array(false)))")
        result_df = result_df.withColumn("_tombstone", tombstone_flags).withColumns(
            {
                name: when(col("_tombstone"), value).otherwise(col(name))
                for name, value in tombstone_columns.items()
            }
        )
    return result_df.drop("_end", "_gone", "_back", "_tombstone")
