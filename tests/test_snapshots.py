"""Test SCD Type 2 histories: single snapshots, backfills and crash recovery."""

import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from pricetrail.errors import DuplicateKeyError, JobError, SchemaError
from pricetrail.history.measures import (
    PRICE_SNAPSHOT,
    get_latest_prices_by_received_day,
)
from pricetrail.operators.snapshots import (
    SnapshotSpec,
    compute_change_set,
    build_initial_history,
    snapshot,
)
from pricetrail.operators.stored_history import StoredHistory
from pricetrail.sources import files
from pricetrail.sources.exports import read_table
from pricetrail.sources.literals import create_literal_df
from tests.support import SimulatedKill, row_multiset, session_settings, values

CHECK_STRATEGY_SPEC = SnapshotSpec(key="k", check_columns=["name"])
TIMESTAMP_STRATEGY_SPEC = SnapshotSpec(key="k", strategy="timestamp", updated_at="seen")


def day(day_of_month: int) -> datetime:
    return datetime(2026, 1, day_of_month)


def source(spark, *rows):
    return create_literal_df(spark, rows, "k int, name string")


def stored(lake, spec=CHECK_STRATEGY_SPEC, table_name="history") -> StoredHistory:
    return StoredHistory(lake.spark, lake.table_path(table_name), spec)


def spans(history_df, *extra_columns):
    return row_multiset(
        history_df.select(
            "k", "name", F.day("valid_from"), F.day("valid_to"), *extra_columns
        )
    )


def test_null_transitions_create_versions_but_missing_keys_do_not(spark):
    initial_df = source(spark, (1, None), (2, "b"), (3, None), (4, "d"))
    history_df = build_initial_history(initial_df, CHECK_STRATEGY_SPEC, day(1))
    updated_df = snapshot(
        history_df,
        source(spark, (1, "a"), (2, None), (3, None)),
        CHECK_STRATEGY_SPEC,
        day(2),
    )
    closed_versions = [(1, None, 1, 2), (2, "b", 1, 2)]
    current_versions = [
        (1, "a", 2, None),
        (2, None, 2, None),
        (3, None, 1, None),
        (4, "d", 1, None),
    ]
    assert spans(updated_df) == row_multiset(closed_versions + current_versions)


def test_null_key_is_inserted_once_per_snapshot_time(spark):
    null_key_df = source(spark, (None, "a"))
    history_df = build_initial_history(null_key_df, CHECK_STRATEGY_SPEC, day(1))
    assert snapshot(history_df, null_key_df, CHECK_STRATEGY_SPEC, day(1)).count() == 1
    assert snapshot(history_df, null_key_df, CHECK_STRATEGY_SPEC, day(2)).count() == 2


def test_change_set_excludes_unchanged_rows(spark):
    spec = replace(CHECK_STRATEGY_SPEC, hard_deletes="invalidate")
    history_df = build_initial_history(
        source(spark, (1, "a"), (2, "b"), (3, "c")), spec, day(1)
    )
    changes_df = compute_change_set(
        history_df, source(spark, (1, "a"), (2, "B"), (4, "d")), spec, day(2)
    )
    assert row_multiset(changes_df.select("change_type", "name")) == row_multiset(
        [("update", "b"), ("insert", "B"), ("delete", "c"), ("insert", "d")]
    )


def test_tombstone_is_written_once_and_closed_when_row_reappears_unchanged(spark, lake):
    history = stored(lake, replace(CHECK_STRATEGY_SPEC, hard_deletes="new_record"))
    for day_of_month, rows in enumerate([[(1, "a")], [], [], [(1, "a")]], start=1):
        history.take_snapshot(source(spark, *rows), day(day_of_month))
    assert spans(history.read(), "is_deleted") == row_multiset(
        [(1, "a", 1, 2, "False"), (1, "a", 2, 4, "True"), (1, "a", 4, None, "False")]
    )


@pytest.mark.parametrize(
    "spec",
    [
        replace(CHECK_STRATEGY_SPEC, open_end=datetime(9999, 12, 31)),
        replace(CHECK_STRATEGY_SPEC, hard_deletes="invalidate"),
        replace(CHECK_STRATEGY_SPEC, hard_deletes="new_record"),
        TIMESTAMP_STRATEGY_SPEC,
    ],
    ids=["open_end", "invalidate", "tombstones", "timestamp"],
)
def test_backfill_in_two_batches_matches_sequential_snapshots(spark, lake, spec):
    rng = random.Random(6)
    run_times = [day(day_of_month) for day_of_month in range(1, 5)]
    observations_df = create_literal_df(
        spark,
        [
            (key, rng.choice([None, "a", "a", "b"]), day(rng.randint(1, 5)), run_at)
            for key in range(120)
            for run_at in run_times
            if rng.random() < 0.6
        ],
        "k int, name string, seen timestamp_ntz, run_at timestamp_ntz",
    )
    sequential_history = stored(lake, spec, "one_by_one")
    for run_at in run_times:
        sequential_history.take_snapshot(
            observations_df.filter(F.day("run_at") == run_at.day).drop("run_at"), run_at
        )
    backfilled_history = (
        stored(lake, spec)
        .catch_up(observations_df, run_times[:2])
        .catch_up(observations_df, run_times)
    )
    assert row_multiset(backfilled_history.read()) == row_multiset(
        sequential_history.read()
    )

    # Simulate a partial third run that initially sees only some keys, with different values.
    partial_df = observations_df.filter("day(run_at) < 3 OR k % 2 = 0").withColumns(
        {
            "name": expr("IF(day(run_at) = 3, 'early', name)"),
            "seen": expr("IF(day(run_at) = 3, seen - INTERVAL 1 HOUR, seen)"),
        }
    )
    partial_history = (
        stored(lake, spec, "begun")
        .catch_up(partial_df, run_times[:2])
        .catch_up(partial_df, run_times[2:3])
    )
    assert row_multiset(
        partial_history.catch_up(observations_df, run_times).read()
    ) == row_multiset(sequential_history.read())


def test_price_history_resumed_from_partial_day_matches_full_build(
    spark, lake, larger_tables
):
    feed_df = read_table(spark, larger_tables, "price_feed")
    partial_df = get_latest_prices_by_received_day(
        feed_df.filter("received_at < '2026-01-18 06:00:00'")
    )
    full_df = get_latest_prices_by_received_day(feed_df)
    resumed_history = (
        stored(lake, PRICE_SNAPSHOT).catch_up(partial_df).catch_up(full_df)
    )
    assert row_multiset(resumed_history.read()) == row_multiset(
        stored(lake, PRICE_SNAPSHOT, "all").catch_up(full_df).read()
    )


def test_null_key_versions_do_not_cause_partition_skew(spark):
    null_key_df = spark.range(800, numPartitions=8).selectExpr(
        "int(nullif(id, id)) k", "'a' name"
    )
    history_df = build_initial_history(null_key_df, CHECK_STRATEGY_SPEC, day(1))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        updated_df = snapshot(
            history_df, source(spark, (1, "a")), CHECK_STRATEGY_SPEC, day(2)
        )
        partition_sizes = values(
            updated_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert (sum(partition_sizes), max(partition_sizes)) == (801, 100)


def test_duplicate_key_raises_and_writes_nothing(spark, lake):
    duplicate_key_df = source(spark, (1, "a"), (1, "b"))
    with pytest.raises(DuplicateKeyError):
        stored(lake).take_snapshot(duplicate_key_df, day(1))
    with pytest.raises(Exception, match="a key repeats within a run"):
        stored(lake).catch_up(
            duplicate_key_df.selectExpr("*", "TIMESTAMP_NTZ '2026-01-01' AS run_at")
        )
    assert not stored(lake).table.exists


def test_restart_does_not_lose_or_duplicate_versions(spark, lake, monkeypatch):
    def simulate_crash(*_):
        raise SimulatedKill

    stored(lake).take_snapshot(source(spark, (1, "a")), day(1))
    changed_df = source(spark, (1, "b"), (None, "c"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(files, "create_text", simulate_crash)
        stored(lake).take_snapshot(changed_df, day(2))
    assert spans(stored(lake).read()) == row_multiset([(1, "a", 1, None)])
    for _ in range(2):
        stored(lake).take_snapshot(changed_df, day(2))
    expected = [(1, "a", 1, 2), (1, "b", 2, None), (None, "c", 2, None)]
    assert spans(stored(lake).read()) == row_multiset(expected)
    with pytest.raises(JobError, match="already at"):
        stored(lake).take_snapshot(changed_df, day(1))


def test_schema_evolution_does_not_rewrite_closed_versions(spark, lake):
    history = stored(lake)
    history.take_snapshot(source(spark, (1, "a")), day(1))
    history.take_snapshot(source(spark, (1, "b")), day(2))
    closed_files = set(history.table.read({"closed"}).inputFiles())
    history.take_snapshot(source(spark, (1, "c")).withColumn("size", lit(5)), day(3))
    assert closed_files < set(history.table.read({"closed"}).inputFiles())
    assert row_multiset(history.read().select("name", "size")) == row_multiset(
        [("a", None), ("b", None), ("c", 5)]
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"check_columns": []},
        {"check_columns": "name"},
        {"check_columns": None},
        {"key": ()},
        {"hard_deletes": "forget"},
        {"strategy": "timestamp"},
    ],
)
def test_invalid_snapshot_spec_raises(settings):
    with pytest.raises(ValueError):
        replace(CHECK_STRATEGY_SPEC, **settings)


def test_source_with_reserved_scd_column_raises(spark):
    with pytest.raises(SchemaError, match="valid_to"):
        build_initial_history(
            source(spark).withColumn("valid_to", lit(1)), CHECK_STRATEGY_SPEC, day(1)
        )


def test_updated_at_type_mismatch_warns(spark):
    with pytest.warns(UserWarning, match="seen is date"):
        build_initial_history(
            create_literal_df(spark, [], "k int, seen date"),
            TIMESTAMP_STRATEGY_SPEC,
            day(1),
        )
