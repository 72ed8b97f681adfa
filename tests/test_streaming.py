"""Tests comparing streams with batch SQL under out-of-order input, restarts and batch replays."""

import os
import random
from datetime import datetime
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from pricetrail.operators.partitioning import ROWS_PER_KEY_SETTING
from pricetrail.sources import layers
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.table import Table
from pricetrail.streaming import (
    arrivals,
    batches,
    duckdb_sql,
    feed,
    price_changes,
    queries,
)
from pricetrail.streaming.silver import start_silver_stream
from tests.awkward_tables import write_tables
from tests.shop import listing, write_bronze_file
from tests.support import (
    SimulatedKill,
    assert_same_table,
    row_multiset,
    data_files,
    run_sql,
    session_settings,
    to_tuples,
    values,
)

UPDATES_SCHEMA = (
    "update_id bigint, product_id bigint, crawled_at timestamp_ntz, price bigint"
)


@pytest.fixture(autouse=True)
def early_folding(monkeypatch):
    """Lower the compaction threshold so that a few micro-batches trigger compaction."""
    monkeypatch.setattr(
        Table, "consolidate", partialmethod(Table.consolidate, most_folders=2)
    )


@pytest.fixture
def updates(awkward_tables):
    return pq.read_table(f"{awkward_tables}/price_feed.parquet")


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def stream_roughly(spark, lake, updates, inbox):
    """Stream the feed as three shuffled files; the second batch writes, fails and is replayed."""

    def run_stream(process_batch) -> None:
        calls = []

        def process_and_fail_once(*args) -> None:
            process_batch(*args)
            calls.append(args)
            if len(calls) == 2:
                raise OSError("made-up failure")

        def process_available_files() -> None:
            feed_df = batches.read_feed(spark, str(inbox), files_per_batch=1)
            feed.start_feed_stream(
                lake, "feed", feed_df, process_and_fail_once
            ).awaitTermination()

        shuffled_indices = random.Random(7).sample(range(len(updates)), len(updates))
        for index in range(3):
            pq.write_table(
                updates.take(shuffled_indices[index::3]), inbox / f"{index}.parquet"
            )
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            process_available_files()
        process_available_files()
        assert len(calls) == 4

    return run_stream


def test_current_prices(lake, stream_roughly, awkward_tables):
    stream_roughly(feed.upsert_current_prices)
    expected = run_sql(duckdb_sql.STREAM_PRICE_UPSERT, awkward_tables)
    assert_same_table(feed.read_current_prices(lake).toArrow(), expected)


def assert_one_delivered_row_per_key(df, updates) -> None:
    output_rows = to_tuples(df.toArrow())
    input_rows = set(to_tuples(updates.select(df.columns)))
    assert set(output_rows) <= input_rows
    assert row_multiset(row[:3] for row in output_rows) == row_multiset(
        {row[:3] for row in input_rows}
    )


def test_deduplicates_streamed_readings(lake, stream_roughly, updates):
    stream_roughly(feed.append_first_readings)
    assert_one_delivered_row_per_key(feed.read_first_readings(lake), updates)


def test_deduplicates_exported_readings(spark, awkward_tables, updates):
    assert_one_delivered_row_per_key(
        queries.stream_reading_dedupe(spark, awkward_tables), updates
    )


def test_price_changes_with_skewed_product_key(
    spark, lake, stream_roughly, awkward_tables
):
    with session_settings(spark, {ROWS_PER_KEY_SETTING: "20"}):
        stream_roughly(price_changes.maintain_price_changes)
    expected = run_sql(duckdb_sql.STREAM_PRICE_CHANGE, awkward_tables)
    assert_same_table(price_changes.read_price_changes(lake).toArrow(), expected)


@pytest.fixture
def changes_after(spark, lake):
    """Process a batch of product 1 updates and return all changes as (day, old, new price)."""

    def process_batch(*days_and_prices):
        rows = [
            (day, 1, f"2026-01-{day:02}T00:00:00", price)
            for day, price in days_and_prices
        ]
        price_changes.maintain_price_changes(
            lake, create_literal_df(spark, rows, UPDATES_SCHEMA)
        )
        changes_df = price_changes.read_price_changes(lake)
        return sorted(changes_df.select("update_id", "price_cu", "price_moi").collect())

    return process_batch


def test_late_updates_insert_modify_and_retract_price_changes(changes_after):
    assert changes_after((1, 10), (2, 10), (6, 20)) == [(6, 10, 20)]
    assert changes_after((4, 15)) == [(4, 10, 15), (6, 15, 20)]
    assert changes_after((5, None), (7, 21)) == [(4, 10, 15), (7, 20, 21)]


def test_compacted_days_provide_previous_prices_and_accept_late_updates(
    spark, lake, changes_after
):
    def update_sparse_product(day: int, price: int):
        rows = [(100 + day, 2, f"2026-01-{day:02}T00:00:00", price)]
        price_changes.maintain_price_changes(
            lake, create_literal_df(spark, rows, UPDATES_SCHEMA)
        )
        changes_df = price_changes.read_price_changes(lake).filter("product_id = 2")
        return sorted(changes_df.select("price_cu", "price_moi").collect())

    changes_after(*((day, day) for day in range(1, 13)))
    update_sparse_product(1, 50)
    assert update_sparse_product(20, 70) == [(50, 70)]
    assert lake.table(price_changes.COMPACTED_TRANSITIONS).notes == {
        "before": "2026-01-06"
    }
    assert update_sparse_product(3, 55) == [(50, 55), (55, 70)]
    assert not lake.table(price_changes.COMPACTED_TRANSITIONS).unused_folders()
    assert update_sparse_product(19, 60) == [(50, 55), (55, 60), (60, 70)]


def test_price_changes_with_month_of_out_of_order_updates(spark, lake, tmp_path):
    rng = random.Random(4)
    rows = [
        (n, rng.randrange(12), datetime(2026, 1, 1 + n // 5), rng.choice([None, 1, 2]))
        for n in range(150)
    ]
    for batch in (
        rows[:100:2],
        rows[140:],
        rows[1:40:2],
        rows[120:140],
        rows[41:120],
        rows[:9],
    ):
        price_changes.maintain_price_changes(
            lake, create_literal_df(spark, batch, UPDATES_SCHEMA)
        )
    columns = ("update_id", "product_id", "crawled_at", "price")
    export_dir = write_tables(
        tmp_path, {"price_feed": [dict(zip(columns, row)) for row in rows]}
    )
    expected = run_sql(duckdb_sql.STREAM_PRICE_CHANGE, export_dir)
    assert_same_table(price_changes.read_price_changes(lake).toArrow(), expected)


def test_feed_monitor(lake, stream_roughly, awkward_tables):
    stream_roughly(feed.monitor_feed)
    expected = run_sql(duckdb_sql.STREAM_FEED_MONITOR, awkward_tables)
    assert_same_table(feed.read_windows(lake).toArrow(), expected)
    expected_rejects_sql = """
        SELECT DISTINCT update_id FROM price_feed
        WHERE crawled_at IS NULL OR received_at > crawled_at + INTERVAL 1 DAY"""
    rejected_df = lake.rejects(feed.SET_ASIDE).read().select("update_id")
    assert_same_table(
        rejected_df.toArrow(), run_sql(expected_rejects_sql, awkward_tables)
    )


def test_delivery_lag(lake, stream_roughly, awkward_tables):
    stream_roughly(arrivals.track_lag)
    expected = run_sql(duckdb_sql.STREAM_DELIVERY_LAG, awkward_tables)
    assert_same_table(arrivals.read_hourly_lag(lake).toArrow(), expected)


def test_delivery_lag_includes_late_files_and_ignores_duplicates(
    spark, lake, updates, inbox, awkward_tables
):
    sorted_updates = updates.sort_by("received_at")
    for index, batch in enumerate(
        [sorted_updates[90:], sorted_updates[:90], sorted_updates]
    ):
        pq.write_table(batch, inbox / f"{index}.parquet")
        feed_df = batches.read_feed(spark, str(inbox))
        feed.start_feed_stream(
            lake, "lag", feed_df, arrivals.track_lag
        ).awaitTermination()
    expected = run_sql(duckdb_sql.STREAM_DELIVERY_LAG, awkward_tables)
    assert_same_table(arrivals.read_hourly_lag(lake).toArrow(), expected)


def test_replay_recovers_batch_interrupted_between_table_writes(
    spark, lake, awkward_tables, monkeypatch
):
    def simulate_kill(*_) -> None:
        raise SimulatedKill

    batch_df = spark.read.parquet(f"{awkward_tables}/price_feed.parquet")
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(feed, "follow", simulate_kill)
        feed.monitor_feed(lake, batch_df)
    feed.monitor_feed(lake, batch_df)
    expected = run_sql(duckdb_sql.STREAM_FEED_MONITOR, awkward_tables)
    assert_same_table(feed.read_windows(lake).toArrow(), expected)


@pytest.mark.parametrize(
    "take_in",
    [
        feed.upsert_current_prices,
        feed.monitor_feed,
        price_changes.maintain_price_changes,
        arrivals.track_lag,
    ],
)
def test_single_late_update_appends_few_rows_without_rewrites(
    spark, lake, awkward_tables, take_in
):
    feed_df = spark.read.parquet(f"{awkward_tables}/price_feed.parquet")
    oldest_df = (
        feed_df.dropna(subset=["product_id", "crawled_at"])
        .orderBy("crawled_at")
        .limit(1)
    )
    take_in(lake, feed_df)
    files_before = data_files(lake.root)
    overrides = {"update_id": lit(10**10), "price": lit(12_345).cast("long")}
    take_in(lake, oldest_df.withColumns(overrides))

    new_files = data_files(lake.root).keys() - files_before.keys()
    assert (
        0
        < sum(pq.read_metadata(f"{lake.root}/{file}").num_rows for file in new_files)
        <= 4
    )
    assert not any(
        lake.table(name).unused_folders() for name in os.listdir(lake.warehouse)
    )


def test_silver_stream_reprocesses_overwritten_bronze_file(spark, lake):
    reports = []
    write_bronze_file(lake, [listing(9, price=9)], category="cups")
    for crawl in (
        [listing(1, price=1)],
        [listing(1, price=2), listing(2, price=3)],
        None,
    ):
        if crawl:
            write_bronze_file(lake, crawl)
        start_silver_stream(lake, 1, on_batch=reports.append).awaitTermination()
    assert values(layers.read_silver(spark, lake.silver), "price") == [2, 3, 9]
    assert [report.bronze_rows for report in reports] == [1, 1, 2]


def test_empty_bronze_file_does_not_block_stream(lake):
    reports = []
    write_bronze_file(lake, [])
    assert start_silver_stream(lake, on_batch=reports.append).awaitTermination(60)
    assert [report.bronze_rows for report in reports] == [0]


def test_silver_stream_processes_incremental_and_late_bronze_files(spark, lake):
    reports = []
    write_bronze_file(lake, [listing(1, price=1, _page=2), "made-up corrupt line"])
    write_bronze_file(lake, [listing(2, price=2)], category="tea sets")
    start_silver_stream(lake, on_batch=reports.append).awaitTermination()
    write_bronze_file(lake, [listing(1, price=3)], file_name="more.jsonl.gz")
    write_bronze_file(lake, [listing(1, price=4)], day="2020-01-01")
    start_silver_stream(lake, on_batch=reports.append).awaitTermination()
    assert values(layers.read_silver(spark, lake.silver), "price") == [2, 3, 4]
    assert [(report.bronze_rows, report.corrupt_rows) for report in reports] == [
        (3, 1),
        (4, 1),
    ]
