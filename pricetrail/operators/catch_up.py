"""Apply multiple snapshots to an SCD Type 2 history in a single pass.

The result is the same as applying the snapshots sequentially, but the observations are shuffled
once and the stored versions are joined once, regardless of the number of runs. Window partitions
hold one row per key and run, so their size is bounded by the number of runs.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lag,
    last,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from pricetrail.functions.dates import timestamp_ntz_literal, to_wall_clock_time
from pricetrail.operators.snapshots import (
    SnapshotSpec,
    as_open_versions,
    validate_source,
    cast_to_history_types,
    compare_versions,
    with_delete_flag,
    close_versions,
)
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.scratch import materialize

RUN_AT = "run_at"
OPENED_IN = "opened_in_run"
CLOSED_IN = "closed_in_run"


def catch_up(
    history: DataFrame | None,
    observations: DataFrame,
    spec: SnapshotSpec,
    run_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Apply one snapshot per run to `history`, or build a new history if it is `None`.

    `observations` holds the source rows of all runs, with each row's run timestamp in `run_at`.
    Rows with a null key are ignored, and a duplicate key within a run fails the job. If the spec
    closes versions for missing keys, `run_times` must list every run, including empty ones.

    The `OPENED_IN` and `CLOSED_IN` columns record which runs opened and closed each version, so
    that a run can be rolled back. They may be null for earlier runs.
    """
    versions = _apply_snapshot_runs(history, observations, spec, run_times)
    if spec.strategy == "timestamp":
        return versions
    closed_in = when(~spec.is_open(), col("valid_to"))
    return versions.withColumns({OPENED_IN: col("valid_from"), CLOSED_IN: closed_in})


def _apply_snapshot_runs(
    history: DataFrame | None,
    observations: DataFrame,
    spec: SnapshotSpec,
    run_times: Sequence[datetime] | None,
) -> DataFrame:
    if spec.updated_at and (spec.strategy == "check" or spec.closes_absent):
        raise ValueError(
            "this mix of source times and run times needs one snapshot per run"
        )
    if spec.closes_absent and run_times is None:
        raise ValueError("absence can only be told from the list of runs")
    validate_source(observations, spec)
    run_times = sorted(run_times or ())
    source_columns = [name for name in observations.columns if name != RUN_AT]
    if history is not None:
        observations = cast_to_history_types(observations, history)
    observations = _deduplicate_per_run(
        observations.dropna(subset=spec.key_columns), spec
    )

    if spec.strategy == "timestamp":
        incoming = _timestamp_strategy_versions(observations, spec)
    else:
        incoming = _check_strategy_versions(
            observations, spec, source_columns, run_times
        )
    if history is None:
        return close_versions(incoming.drop("_after"), spec)

    flagged_history = with_delete_flag(history, spec)
    stored = flagged_history.filter(spec.is_open())
    incoming = materialize(incoming)
    if spec.strategy == "timestamp":
        stored, incoming = _reconcile_by_timestamp(stored, incoming, spec)
    else:
        stored, incoming = _reconcile_by_check(
            stored, incoming, spec, source_columns, run_times
        )
    reconciled = stored.unionByName(incoming.drop("_after"), allowMissingColumns=True)
    already_closed = flagged_history.filter(~spec.is_open())
    return already_closed.unionByName(
        close_versions(reconciled, spec), allowMissingColumns=True
    )


def _run_window(spec: SnapshotSpec) -> WindowSpec:
    return Window.partitionBy(*spec.key_columns).orderBy(RUN_AT)


def _deduplicate_per_run(observations: DataFrame, spec: SnapshotSpec) -> DataFrame:
    is_duplicate = lag(RUN_AT).over(_run_window(spec)) == col(RUN_AT)
    message = concat_ws(
        " ", lit("a key repeats within a run:"), *spec.key_columns, RUN_AT
    )
    unique_check = when(col("_repeated"), raise_error(message)).otherwise(True)
    return (
        observations.withColumn("_repeated", is_duplicate)
        .filter(unique_check)
        .drop("_repeated")
    )


def _check_strategy_versions(
    observations: DataFrame,
    spec: SnapshotSpec,
    source_columns: Sequence[str],
    run_times: Sequence[datetime],
) -> DataFrame:
    """Build versions from the observations alone, using the check strategy.

    In addition to the columns used by `close_versions`, each version has `_after`, the start time
    of the previous version.
    """
    run_window = _run_window(spec)
    checked_values = struct(*spec.checked(source_columns))
    is_new_version = ~checked_values.eqNullSafe(lag(checked_values).over(run_window))
    if spec.closes_absent:
        # An observation is valid until the next run; a longer gap means the key was missing. The
        # schedule has only one row per run, so it is safe to broadcast.
        schedule = create_literal_df(
            observations.sparkSession,
            zip_longest(run_times, run_times[1:]),
            f"{RUN_AT} timestamp_ntz, _holds_until timestamp_ntz",
        )
        full_window = run_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        observations = observations.join(broadcast(schedule), RUN_AT).withColumns(
            {
                "_earlier_held": lag("_holds_until").over(run_window),
                "_last_holds": last("_holds_until").over(full_window),
            }
        )
        is_new_version |= col("_earlier_held") < col(RUN_AT)
        end_time = coalesce(lead("_earlier_held").over(run_window), col("_last_holds"))
    else:
        end_time = lead(RUN_AT).over(run_window)

    version_starts = (
        observations.withColumn("_opens", is_new_version)
        .filter("_opens")
        .select(
            *source_columns,
            RUN_AT,
            end_time.alias("_end"),
            lead(RUN_AT).over(run_window).alias("_back"),
            lag(RUN_AT).over(run_window).alias("_after"),
        )
        .withColumn("_gone", ~col("_end").eqNullSafe(col("_back")))
    )
    return as_open_versions(version_starts, spec, col(RUN_AT)).drop(RUN_AT)


def _timestamp_strategy_versions(
    observations: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Build a version for each update that is newer than all previous updates of its key."""
    run_window = _run_window(spec)
    updated_at = to_wall_clock_time(spec.updated_at)
    previous_max = F.max(updated_at).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    version_starts = (
        observations.withColumn("_after", previous_max)
        .filter(coalesce(updated_at > col("_after"), updated_at.isNotNull()))
        .withColumns(
            {
                "_end": lead(updated_at).over(run_window),
                CLOSED_IN: lead(RUN_AT).over(run_window),
            }
        )
    )
    return as_open_versions(version_starts, spec, updated_at).withColumnRenamed(
        RUN_AT, OPENED_IN
    )


def _reconcile_by_check(
    stored: DataFrame,
    incoming: DataFrame,
    spec: SnapshotSpec,
    source_columns: Sequence[str],
    run_times: Sequence[datetime],
) -> tuple[DataFrame, DataFrame]:
    """Set each stored version's end time from the first incoming version of its key.

    That incoming version is dropped if it only continues the stored version unchanged.
    """
    first_run = timestamp_ntz_literal(
        run_times[0] if run_times and spec.closes_absent else None
    )
    first_seen = col("fresh.valid_from")
    missed_first_run = (
        first_run.isNotNull() & ~first_seen.eqNullSafe(first_run) & ~spec.is_tombstone()
    )
    is_unchanged = ~missed_first_run & ~spec.supersedes(stored.columns, source_columns)
    stored_end = when(missed_first_run, first_run).otherwise(first_seen)
    updates = {
        "_end": when(is_unchanged, col("fresh._end")).otherwise(stored_end),
        "_gone": when(is_unchanged, col("fresh._gone")).otherwise(missed_first_run),
        "_back": when(is_unchanged, col("fresh._back")).otherwise(first_seen),
        "_goes_on": is_unchanged,
    }
    updated = compare_versions(
        stored, incoming.filter("_after IS NULL"), spec, spec.same_key(), updates
    )
    key_status = updated.groupBy(*spec.key_columns).agg(
        bool_and("_goes_on").alias("_settled")
    )
    to_insert = incoming.alias("fresh").join(
        key_status.filter("_settled").alias("stored"),
        spec.same_key() & col("fresh._after").isNull(),
        "left_anti",
    )
    return updated.drop("_goes_on"), to_insert


def _reconcile_by_timestamp(
    stored: DataFrame, incoming: DataFrame, spec: SnapshotSpec
) -> tuple[DataFrame, DataFrame]:
    """End each stored version at the first newer update, and drop stale updates."""
    is_first_newer = expr(
        "fresh.valid_from > stored.valid_from"
        " AND (fresh._after IS NULL OR fresh._after <= stored.valid_from)"
    )
    updates = {"_end": col("fresh.valid_from"), CLOSED_IN: col(f"fresh.{OPENED_IN}")}
    oldest = stored.groupBy(*spec.key_columns).agg(
        F.min("valid_from").alias("valid_from")
    )
    is_stale = expr("fresh.valid_from <= stored.valid_from")
    to_insert = incoming.alias("fresh").join(
        oldest.alias("stored"), spec.same_key() & is_stale, "left_anti"
    )
    return (
        compare_versions(
            stored, incoming, spec, spec.same_key() & is_first_newer, updates
        ),
        to_insert,
    )
