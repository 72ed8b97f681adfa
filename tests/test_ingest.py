"""Tests for the Bronze and Silver ingestion and maintenance jobs."""

import gzip
import json
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricetrail.errors import QualityGateError, NoDataError
from pricetrail.ingest import compaction, relabel
from pricetrail.ingest.bronze_audits import audit_parsing, profile_json_fields
from pricetrail.ingest.gate import QualityGateThresholds, require_complete_run
from pricetrail.ingest.landing import land_pages
from pricetrail.ingest.silver import SilverReport, build_silver, parse_listings
from pricetrail.sources import files, layers, schemas
from pricetrail.sources.literals import create_literal_df
from tests.shop import DAY, categories, listing, write_bronze_file, silver_rows
from tests.support import (
    SimulatedKill,
    row_multiset,
    data_files,
    data_folders,
    inject_task_failure,
    values,
)

# Synthetic test data: a truncated line and a blank line.
CORRUPT_LINES = ['{"id": 1, "na', ""]


def responses(spark, *pages, crawled_at="2026-01-11T23:00:00+00:00"):
    """Build a DataFrame of HTTP 200 responses from (category token, page, listings) tuples."""
    rows = [
        (response_id, crawled_at, token, page, 200, json.dumps({"data": listings}))
        for response_id, (token, page, listings) in enumerate(pages)
    ]
    return create_literal_df(spark, rows, schemas.LISTING_PAGES)


def landed(lake) -> list[dict]:
    paths = Path(lake.bronze).rglob("*.gz")
    lines = [
        line
        for path in paths
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    return sorted(map(json.loads, lines), key=lambda record: record["id"])


def bronze_lines(spark, *lines):
    rows = [(line, "a file", DAY, "06", "pots") for line in lines]
    schema = "line string, file_path string, dt string, hour string, category string"
    return create_literal_df(spark, rows, schema)


def test_landing_preserves_fields_adds_metadata_and_partitions_by_local_date(
    spark, lake
):
    payload = {
        "id": 1,
        "name": "Ấm \U0001fad6\n",
        "undeclared": {"sizes": [1, 2.5, None]},
    }
    land_pages(lake, responses(spark, (" pots ", 1, [payload])), categories(spark))
    metadata = {
        "_category_id": 12,
        "_page": 1,
        "_crawled_at": "2026-01-11T23:00:00+00:00",
    }
    assert landed(lake) == [{**payload, **metadata}]
    assert data_folders(lake.bronze) == ["dt=2026-01-12/hour=06/category=pots"]


def test_landing_stops_at_empty_page_and_reports_unknown_tokens(spark, lake):
    pages = [("pots", 1, [{"id": 1}]), ("pots", 2, []), ("pots", 3, [{"id": 3}])]
    pages += [("cups", 1, []), ("mugs", 1, [{"id": 4}]), ("007", 1, [{"id": 5}])]
    report = land_pages(lake, responses(spark, *pages), categories(spark))
    assert [(record["id"], record["_category_id"]) for record in landed(lake)] == [
        (1, 12),
        (5, 7),
    ]
    assert (report.listings, values(report.unknown_tokens, "category")) == (2, ["mugs"])
    assert not list(Path(lake.bronze).rglob("category=cups"))


def test_landing_rerun_overwrites_only_affected_partitions(spark, lake):
    first_df = responses(
        spark, ("pots", 1, [{"id": 1}]), ("cups", 1, [{"id": 2}]), ("9", 1, [{}])
    )
    land_pages(lake, first_df, categories(spark), tokens="all", hour="12")
    second_df = responses(spark, ("pots", 1, [{"id": 3}]), ("cups", 1, [{"id": 4}]))
    land_pages(lake, second_df, categories(spark), tokens="pots", hour="12")
    assert [record["id"] for record in landed(lake)] == [2, 3]
    assert data_folders(lake.bronze) == [
        f"dt={DAY}/hour=12/category={c}" for c in ("cups", "pots")
    ]


def test_landing_fails_with_no_listings_to_write(spark, lake):
    with pytest.raises(NoDataError):
        land_pages(lake, responses(spark, ("pots", 2, [{"id": 1}])), categories(spark))
    assert not Path(lake.bronze).exists()


def test_quality_gate_counts_all_lines_and_detects_missing_category_partition(
    spark, lake
):
    write_bronze_file(lake, [listing(), *CORRUPT_LINES])
    write_bronze_file(lake, [listing()], hour="12", category="cups")

    def run_quality_gate(hour: str, *thresholds: int):
        return require_complete_run(
            lake, DAY, hour, categories(spark), QualityGateThresholds(*thresholds)
        )

    assert run_quality_gate("06", 3, 1).total_rows == 3
    with pytest.raises(QualityGateError, match="3 lines"):
        run_quality_gate("06", 4, 1)
    with pytest.raises(QualityGateError, match="cups$"):
        run_quality_gate("06", 3, 0)
    with pytest.raises(QualityGateError, match="no lines"):
        run_quality_gate("18", 0, 9)


def badges(*codes):
    return {"badges_new": [{"code": code} for code in codes]}


@pytest.mark.parametrize(
    "fields, expected",
    [
        ({"list_price": 0}, {"list_price": 120}),
        ({"list_price": 150}, {"list_price": 150}),
        ({"list_price": None, "original_price": None}, {"list_price": 0}),
        (badges("gift", "authentic_brand"), {"is_authentic": True, "badge_count": 2}),
        (badges("Authentic_Brand", None), {"is_authentic": False, "badge_count": 2}),
        ({"badges_new": None}, {"is_authentic": False, "badge_count": 0}),
        ({"id": 42}, {"url": "https://shop.example/teapot-p42.html"}),
        ({"url_key": None}, {"url": None}),
        ({"brand_id": 3}, {"brand_id": None, "seller_name": None}),
        (
            {"quantity_sold": {"value": 5}},
            {"quantity_sold": 5, "category_id": 12, "page": 1},
        ),
        (
            {
                "visible_impression_info": {
                    "amplitude": {"primary_category_name": "Clay"}
                }
            },
            {"primary_category_name": "Clay"},
        ),
    ],
)
def test_parse_listings_maps_fields_to_silver_columns(spark, fields, expected):
    parsed_df = parse_listings(bronze_lines(spark, json.dumps(listing(**fields))))
    assert parsed_df.select(*expected).first().asDict() == expected


def test_silver_deduplicates_products_within_each_partition(spark, lake):
    duplicates = [
        listing(price=5, _page=2),
        listing(price=7),
        listing(price=None),
        listing(price=7),
    ]
    write_bronze_file(lake, [*duplicates, listing(None), listing(None), *CORRUPT_LINES])
    write_bronze_file(lake, [listing()], hour="12", category="007")
    write_bronze_file(lake, [listing()], day="2026-01-13")
    report = build_silver(lake, DAY)
    assert (report, report.duplicates_removed) == (SilverReport(9, 2, 3), 4)
    silver_df = layers.read_silver(spark, lake.silver)
    assert row_multiset(
        silver_df.select("product_id", "price", "hour", "category")
    ) == row_multiset(
        [(1, 7, "06", "pots"), (None, 100, "06", "pots"), (1, 100, "12", "007")]
    )
    assert f"dt={DAY}/hour=06/category=pots" in data_folders(lake.silver)


def test_silver_overwrites_only_partitions_with_valid_rows(spark, lake):
    existing_df = silver_rows(
        spark, {"product_id": 8}, {"product_id": 9, "category": "cups"}
    )
    layers.write_silver(existing_df, lake.silver)
    untouched_files = {
        item for item in data_files(lake.silver).items() if "cups" in item[0]
    }
    write_bronze_file(lake, [listing(1)])
    write_bronze_file(lake, CORRUPT_LINES, category="cups")
    build_silver(lake, DAY)
    assert values(layers.read_silver(spark, lake.silver), "product_id") == [1, 9]
    assert untouched_files < data_files(lake.silver).items()


def test_failed_silver_write_leaves_layer_unchanged(spark, lake):
    layers.write_silver(silver_rows(spark, {"product_id": 8}), lake.silver)
    batch_df = silver_rows(
        spark, {}, {"product_id": 2, "category": "cups"}
    ).repartition(2)
    with pytest.raises(Exception, match="made-up failure"):
        layers.write_silver(inject_task_failure(batch_df, "product_id", 2), lake.silver)
    assert values(layers.read_silver(spark, lake.silver), "product_id") == [8]


def test_silver_fails_on_empty_day_and_writes_nothing(lake):
    write_bronze_file(lake, [])
    for day in (DAY, "2026-02-01"):
        with pytest.raises(NoDataError):
            build_silver(lake, day)
    assert not Path(lake.silver).exists()


def test_repartition_large_files_preserves_rows(spark, lake):
    write_bronze_file(lake, [listing(product_id) for product_id in range(500)])
    write_bronze_file(lake, CORRUPT_LINES, category="cups")
    lines_df = layers.read_bronze(spark, lake.bronze)
    assert row_multiset(
        layers.repartition_large_files(lines_df, above_bytes=200)
    ) == row_multiset(lines_df)


def test_parse_audit_stores_corrupt_lines_unchanged(spark, lake):
    lines_df = bronze_lines(spark, "{}", "{}", '{"id": 1}', *CORRUPT_LINES)
    counts_df = audit_parsing(lines_df, lake.rejects("corrupt"))
    assert row_multiset(counts_df.drop(*schemas.PARTITION_COLUMNS)) == row_multiset(
        [(5, 2, 2, 1, 2)]
    )
    assert row_multiset(lake.rejects("corrupt").read()) == row_multiset(
        ("a file", line) for line in CORRUPT_LINES
    )


@pytest.fixture
def two_months(spark, lake):
    january_rows = [{"product_id": n, "hour": f"{n % 3:02}"} for n in range(30)]
    silver_df = silver_rows(
        spark, *january_rows, {"category": "007"}, {"dt": "2025-12-31"}
    )
    layers.write_silver(silver_df, lake.silver)
    return silver_df


def test_compaction_preserves_columns_source_files_and_other_months(lake, two_months):
    source_files = data_files(lake.silver)
    compaction.compact_month(lake)
    december_files = {
        item for item in data_files(lake.compacted).items() if "2025-12" in item[0]
    }
    compaction.compact_month(lake, "2026-01")
    assert row_multiset(compaction.read_compacted(lake).drop("month")) == row_multiset(
        two_months
    )
    output_files = data_files(lake.compacted)
    assert (len(output_files), data_files(lake.silver)) == (3, source_files)
    assert december_files < output_files.items()
    first_column = (
        pq.read_metadata(Path(lake.compacted, min(output_files))).row_group(0).column(0)
    )
    assert first_column.compression == "SNAPPY"


def test_compaction_splits_large_category_across_files(lake, two_months):
    compaction.compact_month(lake, "2026-01", rows_per_file=5)
    assert data_folders(lake.compacted).count("category=pots/month=2026-01") > 2
    assert compaction.read_compacted(lake).count() == 31


def test_compaction_dry_run_only_returns_plan_and_fails_on_empty_month(
    lake, two_months
):
    plan_df = compaction.compact_month(lake, "2026-01", dry_run=True)
    assert row_multiset(plan_df.drop("month")) == row_multiset(
        [("pots", 3, 30, 31), ("007", 1, 1, 31)]
    )
    with pytest.raises(NoDataError):
        compaction.compact_month(lake, "2026-02", dry_run=True)
    assert not Path(lake.compacted).exists()


def test_profile_json_fields_infers_types_with_duplicate_nested_keys(spark):
    lines = [
        '{"id":3,"seller":{"a":1,"a":2}}',
        '{"id":"3","id":null,"t":true,"":[1e999]}',
        "[]",
    ]
    profile_df = profile_json_fields(bronze_lines(spark, *lines)).select(
        "field_name", "json_type", "declared"
    )
    expected = [("id", json_type, True) for json_type in ("number", "string", "null")]
    expected += [
        ("seller", "object", False),
        ("t", "boolean", False),
        ("", "array", False),
    ]
    assert row_multiset(profile_df) == row_multiset(expected)


@pytest.fixture
def mislabelled(spark, lake):
    """Write Silver rows and return the (product_id, dt) pairs expected after migration.

    Product 1 moves to the next day and replaces product 2. Product 3 stays in place,
    product 4 leaves its source partition empty, and product 5 is on an unaffected date.
    """
    late_evening = {"dt": "2026-01-11", "crawled_at": "2026-01-11T23:30:00+00:00"}
    silver_df = silver_rows(
        spark,
        {"product_id": 1, **late_evening},
        {"product_id": 2, "crawled_at": "2026-01-12T06:00:00+07:00"},
        {"product_id": 3, "dt": "2026-01-11"},
        {"product_id": 4, "category": "50% off", **late_evening},
        {"product_id": 5, "dt": "2026-01-01"},
    )
    layers.write_silver(silver_df, lake.silver)
    return row_multiset([(1, DAY), (3, "2026-01-11"), (4, DAY), (5, "2026-01-01")])


def labels(lake):
    return row_multiset(
        layers.read_silver(lake.spark, lake.silver).select("product_id", "dt")
    )


def test_migration_reports_moved_rows_and_is_idempotent(spark, lake, mislabelled):
    untouched_files = data_files(f"{lake.silver}/dt=2026-01-01")
    assert relabel.migrate_silver(lake) == relabel.RelabelReport(moved=2, dropped=1)
    assert labels(lake) == mislabelled
    assert data_files(f"{lake.silver}/dt=2026-01-01") == untouched_files
    (backup_dir,) = Path(lake.migrations).glob("*/replaced")
    assert values(layers.read_silver(spark, str(backup_dir)), "product_id") == [
        1,
        2,
        3,
        4,
    ]
    assert relabel.migrate_silver(lake) == relabel.RelabelReport(moved=0, dropped=0)


@pytest.mark.parametrize("moves_made", [1, 5])
def test_interrupted_migration_completes_on_rerun(
    lake, mislabelled, monkeypatch, moves_made
):
    def move_or_crash(*args) -> None:
        if next(call_counter) == moves_made:
            raise SimulatedKill
        original_move(*args)

    call_counter, original_move = count(), files.move
    monkeypatch.setattr(files, "move", move_or_crash)
    with pytest.raises(SimulatedKill):
        relabel.migrate_silver(lake)
    relabel.migrate_silver(lake)
    assert labels(lake) == mislabelled


def test_compaction_clusters_by_product_in_shuffle_and_output_files(
    spark, lake, monkeypatch, capsys
):
    def explain_and_build_writer(df, partition_columns):
        df.explain()
        return build_writer(df, partition_columns)

    rows = ({"product_id": n % 10, "hour": f"0{n // 10}"} for n in range(60))
    layers.write_silver(silver_rows(spark, *rows), lake.silver)
    build_writer = compaction.replacing_folders
    monkeypatch.setattr(compaction, "replacing_folders", explain_and_build_writer)
    compaction.compact_month(lake, rows_per_file=12)
    assert (
        "Sort [product_id" in capsys.readouterr().out.partition("REPARTITION_BY_NUM")[2]
    )
    compacted_df = spark.read.parquet(lake.compacted).select(
        "product_id", "_metadata.file_path"
    )
    assert sorted(row_multiset(compacted_df).values()) == [6] * 10


def test_categories_are_read_by_separate_tasks_without_shuffle(
    spark, lake, two_months, capsys
):
    clustered_df = layers.read_clustered_by_category(
        layers.read_silver(spark, lake.silver), rows_per_task=31
    )
    clustered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert row_multiset(clustered_df) == row_multiset(two_months)
    partition_ids = values(
        clustered_df.selectExpr("spark_partition_id() AS task", "category").distinct(),
        "task",
    )
    assert len(partition_ids) == len(set(partition_ids))
