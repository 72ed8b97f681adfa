"""Test end-to-end runs: step order, retries, restarts, and incremental versus full refresh."""

import os
from dataclasses import replace
from datetime import date, datetime, time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetrail.errors import QualityGateError, NoDataError, RunInProgressError
from pricetrail.history.products import (
    PRODUCT_SNAPSHOT,
    get_known_products,
    get_product_history,
)
from pricetrail.ingest.gate import QualityGateThresholds
from pricetrail.ingest.silver import build_silver
from pricetrail.operators.snapshots import compute_change_set
from pricetrail.plans import queries, warehouse_steps
from pricetrail.plans.extension import extend_warehouse
from pricetrail.plans.runs import LakeSettings, rebuild_lake, refresh_warehouse, run_day
from pricetrail.plans.steps import RetryPolicy, exclusive_run, run_steps
from pricetrail.quality.suite import run_suite
from pricetrail.sources import layers, schemas
from pricetrail.sources.exports import read_listings, read_table
from pricetrail.sources.literals import create_empty_df
from pricetrail.warehouse import staging, star
from tests.shop import (
    categories,
    export_by_category,
    listing,
    write_bronze_file,
    silver_rows,
)
from tests.support import SimulatedKill, row_multiset, data_folders, values

NO_BACKOFF = RetryPolicy(first_wait_seconds=0)


def run(lake, day: str, min_rows: int = 1, incremental: bool = False, **settings):
    run_at = datetime.fromisoformat(f"{day} 05:07")
    args = (
        categories(lake.spark),
        run_at,
        QualityGateThresholds(min_rows),
        NO_BACKOFF,
        incremental,
    )
    return run_day(lake, run_at.date(), "06", *args, LakeSettings(**settings))


def price_changes(lake):
    return row_multiset(
        lake.table("fact_price_change")
        .read()
        .select("date_key", "price_cu", "price_moi")
    )


def test_failed_quality_gate_writes_nothing(lake):
    write_bronze_file(lake, [listing()], "2026-01-12")
    with pytest.raises(QualityGateError):
        run(lake, "2026-01-12", min_rows=2)
    assert os.listdir(lake.root) == ["bronze"]


def test_interrupted_run_resumes_on_restart_and_reports_failed_tests(lake, monkeypatch):
    def snapshot_then_crash(*args):
        original_snapshot_products(*args)
        raise SimulatedKill

    write_bronze_file(lake, [listing(1), listing(None)], "2026-01-12")
    write_bronze_file(lake, [listing(1, price=90)], "2026-01-12", hour="12")
    original_snapshot_products = warehouse_steps.snapshot_products
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(warehouse_steps, "snapshot_products", snapshot_then_crash)
        run(lake, "2026-01-12")
    assert not lake.table("dim_product").exists

    status = run(lake, "2026-01-12")
    assert "not_null on dim_product.product_id: 1 failures" in status.failed_tests
    assert values(get_product_history(lake).read(), "product_id") == [None, 1]
    assert price_changes(lake) == row_multiset([(20260112, 100, 90)])
    assert data_folders(lake.compacted) == ["category=pots/month=2026-01"]
    assert run(lake, "2026-01-12") == status
    assert lake.table("raw_listings").version == lake.table("dim_product").version == 1


def test_incremental_run_does_not_read_finalized_partitions(lake):
    listings_by_day = {
        "2025-12-30": [listing(1), listing(2)],
        "2025-12-31": [listing(2, price=70)],
    }
    for day, listings in listings_by_day.items():
        write_bronze_file(lake, listings, day)
        assert run(lake, day, incremental=True).passed
    for file in Path(lake.silver, "dt=2025-12-30").rglob("part-*"):
        # Corrupt the file so any job that reads it fails, but preserve its size and mtime.
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    write_bronze_file(lake, [listing(1, price=80)], "2026-01-02")
    assert run(lake, "2026-01-02", incremental=True).passed
    assert price_changes(lake) == row_multiset(
        [(20251231, 100, 70), (20260102, 100, 80)]
    )
    assert lake.table("fact_price_daily").read().count() == 4


def test_incremental_loads_match_full_rebuild(spark, lake, awkward_tables):
    listings_df = read_listings(spark, awkward_tables)
    get_product_history(lake).adopt(
        read_table(spark, awkward_tables, "product_history")
    )
    for day in (date(2026, 1, 3), date(2026, 1, 8), date(2026, 1, 11)):
        run_at = datetime.combine(day, time(5))
        extend_warehouse(lake, day, run_at, listings_df.filter(col("dt") <= str(day)))

    late_arriving_df = silver_rows(
        spark, {"product_id": 77, "dt": "2026-01-09"}, {"dt": "2026-01-09"}
    )
    listings_df = listings_df.unionByName(late_arriving_df)
    run_at = datetime(2026, 1, 12)
    finalized_files = (
        lake.table("fact_price_daily").read({"20260103", "20260105"}).inputFiles()
    )
    extend_warehouse(lake, day, run_at, listings_df)
    assert finalized_files and set(finalized_files) < set(
        lake.table(star.FACTS[0]).read().inputFiles()
    )

    staged_df = staging.staged_listings(listings_df)
    history_df = get_product_history(lake).read()
    assert compute_change_set(
        history_df, get_known_products(staged_df), PRODUCT_SNAPSHOT, run_at
    ).isEmpty()
    models = star.star_models(staged_df, history_df)
    for name, rebuilt_df in models.items():
        assert row_multiset(lake.table(name).read()) == row_multiset(rebuilt_df), name
    inputs = {
        "product_history": history_df,
        "stg_price_readings": staging.price_readings(staged_df),
    }
    results = row_multiset(lake.table(warehouse_steps.TEST_RESULTS).read())
    assert len(results) == 32 and results == row_multiset(run_suite(models | inputs))


def test_incremental_run_retains_past_failures_and_detects_backfill(lake):
    expected_failures = ["not_null on fact_price_daily.price: 1 failures"]
    for day, price in (("2026-01-01", None), ("2026-01-02", 100)):
        write_bronze_file(lake, [listing(1, price=price)], day)
        assert run(lake, day, incremental=True).failed_tests == expected_failures

    write_bronze_file(lake, [listing(1, price=120)], "2026-01-01")
    build_silver(lake, "2026-01-01")
    write_bronze_file(lake, [listing(1, price=100)], "2026-01-03")
    assert run(lake, "2026-01-03", incremental=True).passed
    assert price_changes(lake) == row_multiset([(20260102, 120, 100)])


def test_daily_run_continues_from_rebuild_with_same_settings(lake):
    spec = replace(PRODUCT_SNAPSHOT, hard_deletes="invalidate")
    settings = {"shop_url": "https://pots.example/", "snapshot": spec}
    write_bronze_file(
        lake, [listing(1), listing(2), "made-up corrupt line"], "2026-01-01"
    )
    write_bronze_file(lake, [listing(1, price=90)], "2026-01-02")
    bronze_contents = {
        file: file.read_bytes() for file in Path(lake.bronze).rglob("*.gz")
    }
    for _ in range(2):
        assert rebuild_lake(lake, LakeSettings(**settings), NO_BACKOFF).passed
    assert bronze_contents == {
        file: file.read_bytes() for file in Path(lake.bronze).rglob("*.gz")
    }

    write_bronze_file(lake, [listing(1, price=80)], "2026-01-03")
    assert run(lake, "2026-01-03", **settings).passed
    assert row_multiset(
        get_product_history(lake).read().select("url", F.day("valid_to"))
    ) == row_multiset(
        [
            ("https://pots.example/teapot-p1.html", None),
            ("https://pots.example/teapot-p2.html", 2),
        ]
    )
    assert price_changes(lake) == row_multiset(
        [(20260102, 100, 90), (20260103, 90, 80)]
    )


def test_rebuild_fails_when_all_lines_are_corrupt(lake):
    write_bronze_file(lake, ["made-up corrupt line"])
    with pytest.raises(NoDataError, match="all 1 Bronze lines are corrupt"):
        rebuild_lake(lake, retry=NO_BACKOFF)
    assert not Path(lake.warehouse).exists()


def test_incremental_load_of_finalized_day_triggers_full_refresh(spark, lake):
    def load_prices(day: int, run_day_of_month: int, *prices: int) -> None:
        rows = [
            {"dt": f"2026-01-0{n}", "price": price}
            for n, price in enumerate(prices, start=1)
        ]
        run_at = datetime(2026, 1, run_day_of_month)
        extend_warehouse(lake, date(2026, 1, day), run_at, silver_rows(spark, *rows))

    load_prices(3, 3, 10, 10, 30)
    load_prices(1, 4, 20, 10, 30)
    assert price_changes(lake) == row_multiset([(20260102, 20, 10), (20260103, 10, 30)])


def test_late_arriving_first_version_covers_already_processed_days(spark, lake):
    spec = replace(PRODUCT_SNAPSHOT, hard_deletes="invalidate")
    rows = [
        {"product_id": k, "dt": f"2026-01-0{n}"} for n, k in enumerate([1, 2, 1], 1)
    ]
    for day in (2, 3):
        listings_df = silver_rows(spark, *rows[:day])
        extend_warehouse(
            lake, date(2026, 1, day), datetime(2026, 1, day), listings_df, spec
        )
    assert lake.table("fact_price_daily").partitions == {
        "20260101",
        "20260102",
        "20260103",
    }


def test_refresh_stops_at_first_failed_step(lake):
    with pytest.raises(NoDataError):
        refresh_warehouse(lake, datetime(2026, 1, 12), NO_BACKOFF)
    assert not Path(lake.root, "warehouse").exists()


def make_flaky_step(
    calls: list[str],
    name: str,
    num_failures: int,
    error_type: type[Exception] = OSError,
):
    def step() -> None:
        calls.append(name)
        if calls.count(name) <= num_failures:
            raise error_type("made-up failure")

    return step


def test_step_is_retried_three_times_and_restart_skips_completed_steps(lake):
    calls = []
    steps = {
        name: make_flaky_step(calls, name, num_failures)
        for name, num_failures in zip("abc", (3, 4, 0))
    }
    with pytest.raises(OSError):
        run_steps(lake, "run", steps, NO_BACKOFF)
    assert "".join(calls) == "aaaabbbb"
    run_steps(lake, "run", steps, NO_BACKOFF)
    assert "".join(calls) == "aaaabbbbbc"


def test_data_error_is_not_retried():
    calls = []
    with pytest.raises(NoDataError):
        NO_BACKOFF.run("load", make_flaky_step(calls, "load", 1, NoDataError))
    assert calls == ["load"]


def test_lake_lock_prevents_concurrent_runs(lake):
    with exclusive_run(lake), pytest.raises(RunInProgressError):
        run_steps(lake, "second", {}, NO_BACKOFF)
    run_steps(lake, "second", {}, NO_BACKOFF)


def test_stale_lock_from_killed_run_expires(lake):
    stale_lock = Path(lake.runs, "locks", "killed")
    stale_lock.parent.mkdir(parents=True)
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    run_steps(lake, "next", {}, NO_BACKOFF)
    assert stale_lock.exists()


def test_incremental_load_skips_shuffle_for_prepartitioned_listings(
    spark, tmp_path, monkeypatch
):
    listings_df = export_by_category(spark, tmp_path, "2026-01-10", "2026-01-11")
    create_empty_df(spark, schemas.PRODUCT_HISTORY).write.parquet(
        str(tmp_path / "product_history.parquet")
    )
    monkeypatch.setattr(layers, "by_folder", lambda df: pytest.fail("shuffled"))
    prices_df = queries.warehouse_extension(spark, str(tmp_path))
    assert row_multiset(prices_df.select("product_id", "price")) == row_multiset(
        listings_df.select("product_id", "price")
    )
