"""A persisted SCD Type 2 history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pricetrail.errors import JobError
from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.operators import snapshots
from pricetrail.operators.catch_up import CLOSED_IN, OPENED_IN, RUN_AT, catch_up
from pricetrail.operators.picks import require_unique
from pricetrail.sources.scratch import briefly_materialized
from pricetrail.sources.table import Table

_STATE_COLUMN = "version_state"

# Versions opened or closed by a backfill's last run get their own partitions to allow rollback.
_OPEN = "open"
_JUST_OPENED = "just_opened"
_JUST_CLOSED = "just_closed"
_CLOSED = "closed"
_ACTIVE_STATES = {_OPEN, _JUST_OPENED, _JUST_CLOSED}


class StoredHistory:
    """An SCD Type 2 table that stores open and closed versions in separate partitions.

    A snapshot rewrites the open versions and only appends to the closed ones, so its cost scales
    with the number of keys, not the length of the history. Closed versions, new versions and the
    snapshot time are committed atomically, so a restart never sees a partially applied snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, spec: snapshots.SnapshotSpec):
        self.table = Table(spark, path, partition_by=_STATE_COLUMN)
        self.spec = spec

    @property
    def last_snapshot(self) -> datetime | None:
        """The time of the latest applied snapshot, if any."""
        iso_timestamp = self.table.notes.get("last_snapshot")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def read(self) -> DataFrame:
        """Read all versions."""
        return snapshots.with_delete_flag(
            self.table.read().drop(_STATE_COLUMN), self.spec
        )

    def adopt(self, versions: DataFrame) -> "StoredHistory":
        """Overwrite the table with a history imported from elsewhere."""
        self.table.overwrite(versions.withColumn(_STATE_COLUMN, self._state()))
        return self

    def take_snapshot(self, source: DataFrame, as_of: datetime) -> "StoredHistory":
        """Apply a snapshot, creating the table if needed. Repeating the last `as_of` is a no-op."""
        if self.last_snapshot == as_of:
            return self
        if self.last_snapshot and as_of < self.last_snapshot:
            raise JobError(
                f"{self.table.name} is already at {self.last_snapshot}, past {as_of}"
            )
        with briefly_materialized(source) as materialized_df:
            require_unique(materialized_df, self.spec.key)
            if self.table.exists:
                versions = snapshots.snapshot(
                    self._versions(*_ACTIVE_STATES), materialized_df, self.spec, as_of
                )
            else:
                versions = snapshots.build_initial_history(
                    materialized_df, self.spec, as_of
                )
            metadata = {"last_snapshot": as_of.isoformat(), "redoable": False}
            self.table.replace(
                _ACTIVE_STATES,
                versions.withColumn(_STATE_COLUMN, self._state()),
                metadata,
            )
        return self

    def catch_up(
        self,
        observations: DataFrame,
        run_times: Sequence[datetime] | None = None,
        anew: bool = False,
    ) -> "StoredHistory":
        """Backfill runs after the last snapshot in one pass, or rebuild from all runs if `anew`.

        `observations` holds each row's run time in `run_at`. `run_times` defaults to its distinct
        values; pass it explicitly if a run may have produced no rows. The last run of a backfill
        may be incomplete, such as a partial day. If it is supplied again with all its rows, it is
        rolled back and reapplied.
        """
        if run_times is None:
            run_times = [
                time for (time,) in observations.select(RUN_AT).distinct().collect()
            ]
        existing_df, pending_runs = None, list(run_times)
        if self.table.exists and not anew:
            pending_runs = [
                time
                for time in run_times
                if time > (self.last_snapshot or datetime.min)
            ]
            if self.table.notes.get("redoable") and self.last_snapshot in run_times:
                existing_df = self._before_last_run()
                pending_runs = [self.last_snapshot, *pending_runs]
            elif pending_runs:
                existing_df = self._versions(*_ACTIVE_STATES)
            else:
                return self

        first_run = min(pending_runs, default=None)
        last_run = max(pending_runs, default=None)
        pending_df = observations.filter(
            col(RUN_AT).between(
                timestamp_ntz_literal(first_run), timestamp_ntz_literal(last_run)
            )
        )
        state = (
            when(col(OPENED_IN) == timestamp_ntz_literal(last_run), _JUST_OPENED)
            .when(col(CLOSED_IN) == timestamp_ntz_literal(last_run), _JUST_CLOSED)
            .otherwise(self._state())
        )
        versions = catch_up(
            existing_df, pending_df, self.spec, pending_runs
        ).withColumn(_STATE_COLUMN, state)
        metadata = {
            "last_snapshot": last_run and last_run.isoformat(),
            "redoable": True,
        }
        partitions_to_replace = self.table.partitions if anew else _ACTIVE_STATES
        self.table.replace(
            partitions_to_replace, versions.drop(OPENED_IN, CLOSED_IN), metadata
        )
        return self

    def _versions(self, *states: str) -> DataFrame:
        return self.table.read(states).drop(_STATE_COLUMN)

    def _before_last_run(self) -> DataFrame:
        reopened_df = self._versions(_JUST_CLOSED).withColumn(
            "valid_to", timestamp_ntz_literal(self.spec.open_end)
        )
        return self._versions(_OPEN).unionByName(reopened_df)

    def _state(self) -> Column:
        return when(self.spec.is_open(), _OPEN).otherwise(_CLOSED)
