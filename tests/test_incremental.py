"""Tests for incremental table loads and schema drift handling."""

from datetime import date
from pathlib import Path

import pytest

from pricetrail.errors import DuplicateKeyError, SchemaError
from pricetrail.loads.prices import refresh_updates
from pricetrail.operators.incremental import LoadSpec, backfill_days, load, run_model
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.table import Table
from tests.support import SimulatedKill, row_multiset, inject_task_failure, values

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))
KEY = ("k", "dt")
STORED_ROWS = [
    (1, MONDAY, 10, "old"),
    *[(1, TUESDAY, 11, "old")] * 2,
    (None, TUESDAY, 12, "old"),
]


def prices(spark, *rows):
    return create_literal_df(spark, rows, "k int, dt date, price int, note string")


@pytest.fixture
def table(spark, lake) -> Table:
    return lake.table("prices", partition_by="dt").overwrite(
        prices(spark, *STORED_ROWS)
    )


@pytest.mark.parametrize(
    "spec, action",
    [
        (LoadSpec(), "append"),
        (LoadSpec(key="k"), "delete+insert"),
        (LoadSpec("merge"), "append"),
        (LoadSpec("delete+insert"), "append"),
        (LoadSpec("insert_overwrite"), "insert_overwrite"),
    ],
)
def test_default_strategy_depends_on_key(spec, action):
    assert spec.action == action


def test_merge_updates_all_matches_inserts_null_keys_and_skips_other_partitions(
    spark, table
):
    monday_files = table.read({str(MONDAY)}).inputFiles()
    batch = [(1, TUESDAY, None, "new"), (None, TUESDAY, 20, "new")]
    load(table, prices(spark, *batch), LoadSpec("merge", KEY))
    assert row_multiset(table.read()) == row_multiset(
        [STORED_ROWS[0], STORED_ROWS[3], batch[0], *batch]
    )
    assert table.read({str(MONDAY)}).inputFiles() == monday_files


def test_merge_can_move_rows_between_partitions(spark, table):
    load(table, prices(spark, (1, WEDNESDAY, 20, "new")), LoadSpec("merge", "k"))
    assert row_multiset(table.read()) == row_multiset(
        [STORED_ROWS[3], *[(1, WEDNESDAY, 20, "new")] * 3]
    )


def test_merge_rejects_duplicate_source_keys(spark, lake, table):
    with pytest.raises(DuplicateKeyError):
        load(table, prices(spark, *STORED_ROWS), LoadSpec("merge", KEY))
    assert lake.table("prices").version == 1


def test_merge_creates_missing_table(spark, lake):
    load(lake.table("new"), prices(spark, STORED_ROWS[0]), LoadSpec("merge", KEY))
    assert row_multiset(lake.table("new").read()) == row_multiset(STORED_ROWS[:1])


@pytest.mark.parametrize(
    "choice", [{"update_columns": ["price"]}, {"exclude_columns": ["NOTE"]}]
)
def test_merge_updates_only_selected_columns(spark, table, choice):
    load(table, prices(spark, (1, MONDAY, 20, "new")), LoadSpec("merge", KEY, **choice))
    assert row_multiset(table.read()) == row_multiset(
        [(1, MONDAY, 20, "old"), *STORED_ROWS[1:]]
    )


def test_update_columns_and_exclude_columns_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        LoadSpec("merge", KEY, update_columns=["price"], exclude_columns=["note"])


def test_delete_insert_deletes_only_rows_matching_condition(spark, table):
    batch = [(1, MONDAY, 20, "new")] * 2
    load(table, prices(spark, *batch), LoadSpec(key="k", condition="price > 10"))
    assert row_multiset(table.read()) == row_multiset(
        [STORED_ROWS[0], STORED_ROWS[3], *batch]
    )


def test_insert_overwrite_replaces_matching_range_or_whole_table(spark, table):
    batch = [(7, MONDAY, 20, "new"), (7, WEDNESDAY, 21, "new")]
    monday_files = table.read({str(MONDAY)}).inputFiles()
    load(
        table,
        prices(spark, *batch),
        LoadSpec("insert_overwrite", condition="dt > '2026-01-05'"),
    )
    assert row_multiset(table.read()) == row_multiset([STORED_ROWS[0], batch[1]])
    assert table.read({str(MONDAY)}).inputFiles() == monday_files
    load(table, prices(spark, *batch), LoadSpec("insert_overwrite"))
    assert row_multiset(table.read()) == row_multiset(batch)


def test_append_with_load_id_is_idempotent(spark, lake, table):
    for _ in range(2):
        load(lake.table("prices"), prices(spark, STORED_ROWS[0]), load_id="delivery-1")
    assert row_multiset(lake.table("prices").read()) == row_multiset(
        [*STORED_ROWS, STORED_ROWS[0]]
    )


def test_interrupted_backfill_resumes_with_remaining_days(
    spark, lake, table, monkeypatch
):
    def crash_after_commit(*args):
        Table.replace(table, *args)
        raise SimulatedKill

    batch_df = prices(
        spark, *[(None, day, 20, "new") for day in (MONDAY, TUESDAY, WEDNESDAY)]
    )
    backfill_args = (batch_df, LoadSpec(key=KEY), f"{MONDAY},{TUESDAY}")
    monkeypatch.setattr(table, "replace", crash_after_commit)
    with pytest.raises(SimulatedKill):
        backfill_days(table, *backfill_args)
    assert backfill_days(lake.table("prices"), *backfill_args) == [TUESDAY]
    assert backfill_days(lake.table("prices"), *backfill_args) == []
    assert values(lake.table("prices").read().filter("note = 'new'"), "dt") == [
        MONDAY,
        TUESDAY,
    ]


def test_backfill_upserts_each_new_batch_for_same_days(spark, lake, table):
    def run_backfill(*rows, load_id=None) -> list[int]:
        batch_df = prices(spark, *rows)
        spec = LoadSpec(key=KEY)
        backfill_days(
            lake.table("prices"), batch_df, spec, str(MONDAY), load_id=load_id
        )
        return values(lake.table("prices").read({str(MONDAY)}), "price")

    initial = (1, MONDAY, 20, "new")
    corrected = [(1, MONDAY, 21, "new"), (2, MONDAY, 30, "new")]
    assert run_backfill(initial) == [20]
    assert run_backfill(*corrected) == [21, 30]
    assert run_backfill(initial) == [20, 30]
    assert run_backfill(*corrected, load_id="named") == [21, 30]
    assert run_backfill(initial) == [20, 30]
    assert run_backfill(*corrected, load_id="named") == [20, 30]


def test_incremental_run_gets_watermark_without_scanning_table(spark, lake):
    def make_updates(*hours: int):
        rows = [(hour, 1, 10, f"2026-01-05T0{hour}:00:00") for hour in hours]
        schema = "update_id int, product_id int, price int, crawled_at timestamp_ntz"
        return create_literal_df(spark, rows, schema)

    refresh_updates(lake.table("updates"), make_updates(2))
    (data_file,) = Path(lake.table_path("updates")).rglob("part-*")
    original_bytes = data_file.read_bytes()
    data_file.write_text("made-up damage, which fails any job that reads this file")
    refresh_updates(lake.table("updates"), make_updates(1, 2, 3))
    data_file.write_bytes(original_bytes)
    lake.table("updates").append(make_updates(5))
    refresh_updates(lake.table("updates"), make_updates(4, 6))
    assert values(lake.table("updates").read(), "update_id") == [2, 3, 5, 6]


def test_backfill_requires_key(spark, lake):
    with pytest.raises(ValueError, match="needs a key"):
        backfill_days(lake.table("prices"), prices(spark), LoadSpec(), str(MONDAY))


def test_run_model_passes_incremental_flag(spark, lake):
    flags = []

    def model(incremental: bool):
        flags.append(incremental)
        return spark.range(len(flags), len(flags) + 1)

    run_model(lake.table("t"), model)
    run_model(lake.table("t"), model)
    failing_df = inject_task_failure(spark.range(9), "id", 8)
    with pytest.raises(Exception, match="made-up failure"):
        run_model(lake.table("t"), lambda _: failing_df, full_refresh=True)
    assert values(lake.table("t").read(), "id") == [1, 2]
    run_model(lake.table("t"), model, full_refresh=True)
    assert (flags, values(lake.table("t").read(), "id")) == ([False, True, False], [3])


def make_schema_drift_batch(spark, price=20):
    """Return a batch that drops `note`, adds `flash`, and widens `price` to bigint."""
    rows = [(2, WEDNESDAY, price, True)]
    return create_literal_df(spark, rows, "k int, dt date, price bigint, flash boolean")


@pytest.mark.parametrize(
    "policy, columns",
    [
        ("ignore", {"price": "int", "note": "string"}),
        ("no such policy", {"price": "int", "note": "string"}),
        ("append_new_columns", {"price": "int", "note": "string", "flash": "boolean"}),
        ("sync_all_columns", {"price": "bigint", "flash": "boolean"}),
    ],
)
def test_schema_change_policy_determines_target_schema(
    spark, lake, table, policy, columns
):
    drift = load(
        table, make_schema_drift_batch(spark), LoadSpec(on_schema_change=policy)
    )
    drifted_columns = [
        drift.names(status) for status in ("added", "removed", "retyped")
    ]
    assert drifted_columns == [["flash"], ["note"], ["price"]]
    result_df = lake.table("prices").read()
    assert result_df.drop(*KEY).dtypes == list(columns.items())
    assert values(result_df, "price") == [10, 11, 11, 12, 20]


def test_fail_policy_reports_drift_and_leaves_table_unchanged(spark, lake, table):
    with pytest.raises(SchemaError, match="price retyped.*note removed.*flash added"):
        load(table, make_schema_drift_batch(spark), LoadSpec(on_schema_change="fail"))
    assert lake.table("prices").version == 1


def test_load_fails_when_value_overflows_target_type(spark, lake, table):
    with pytest.raises(Exception, match="price does not fit int"):
        load(
            table,
            make_schema_drift_batch(spark, 2**40),
            LoadSpec(on_schema_change="append_new_columns"),
        )
    assert lake.table("prices").version == 1


def test_load_matches_columns_by_name_ignoring_order_and_case(spark, table):
    batch_df = create_literal_df(
        spark, [("new", 20, MONDAY, 2)], "note string, price int, dt date, K int"
    )
    assert not load(table, batch_df).changed
    assert row_multiset(table.read()) == row_multiset(
        [*STORED_ROWS, (2, MONDAY, 20, "new")]
    )
