"""Test data quality checks, severity thresholds, source freshness and schema contracts."""

from datetime import datetime, timedelta

import pytest

from pricetrail.errors import SchemaError
from pricetrail.quality import checks, declared_schema
from pricetrail.quality.checks import Check
from pricetrail.quality.freshness import FreshnessSource, evaluate_freshness
from pricetrail.quality.suite import ModelTests, failed_tests, run_suite
from pricetrail.sources.literals import create_literal_df
from tests.support import row_multiset, inject_task_failure, values


@pytest.fixture
def rows(spark):
    stock_rows = [(1, "in"), (1, "In"), (2, None), (None, "in"), (None, None)]
    return create_literal_df(spark, stock_rows, "k int, status string")


def test_nulls_fail_only_not_null_check(spark, rows):
    parent_df = create_literal_df(spark, [(2,), (2,), (None,)], "id int")
    assert checks.not_null("k")(rows).count() == 2
    assert row_multiset(checks.unique("k")(rows)) == row_multiset([(1, 2)])
    assert row_multiset(checks.accepted_values("status", ["in"])(rows)) == row_multiset(
        [("In", 1)]
    )
    assert values(checks.relationship("k", parent_df, "id")(rows), "k") == [1, 1]
    assert values(checks.functional_dependency("k", "status")(rows), "k") == [1]


def test_stored_failures_are_overwritten_even_when_no_rows_fail(lake, rows):
    Check("has_key", checks.not_null("k"), where="status = 'in'").failing_rows(
        rows, lake
    )
    assert row_multiset(lake.rejects("has_key").read()) == row_multiset([(None, "in")])
    Check("has_key", checks.not_null("k"), where="status = 'In'").failing_rows(
        rows, lake
    )
    assert lake.rejects("has_key").read().isEmpty()


def test_thresholds_limits_and_measures_determine_check_status(lake, rows):
    quality_checks = [
        Check("limited", checks.not_null("k"), limit=1, error_if="> 1"),
        Check("summed", checks.unique("k"), measure="sum(n_records)", warn_if="> 5"),
        Check("clean", checks.unique("k"), where="k = 2", measure="sum(n_records)"),
    ]
    results_df = checks.evaluate_checks(rows, quality_checks, lake)
    assert row_multiset(results_df) == row_multiset(
        [
            ("limited", 1, True, False, "warn"),
            ("summed", 2, False, True, "error"),
            ("clean", 0, False, False, "pass"),
        ]
    )
    assert lake.rejects("limited").read().count() == 1
    assert checks.has_errors(results_df)
    assert not checks.has_errors(results_df.filter("check_name != 'summed'"))


def test_suite_runs_all_tests_and_reports_failures(rows):
    tests = dict.fromkeys(
        ["full", "empty"], ModelTests(keys=["k"], required=["status"])
    )
    results_df = run_suite({"full": rows, "empty": rows.limit(0)}, tests)
    assert results_df.count() == 6
    assert failed_tests(results_df) == [
        "not_null on full.k: 2 failures",
        "not_null on full.status: 2 failures",
        "unique on full.k: 1 failures",
    ]


def test_freshness_status_changes_when_threshold_is_exceeded(spark):
    now = datetime(2026, 2, 1)
    week_seconds = 7 * 86_400
    ages = {
        "future": -5,
        "a week": week_seconds,
        "over a week": week_seconds + 1,
        "stale": 2 * week_seconds + 1,
    }
    loads = [(name, now - timedelta(seconds=age)) for name, age in ages.items()]
    loads_df = create_literal_df(spark, loads, "name string, at timestamp_ntz")
    sources = [
        FreshnessSource(name, loads_df, "at", f"name = '{name}'")
        for name in [*ages, "never"]
    ]
    freshness_df = evaluate_freshness(sources, now).select("age_seconds", "status")
    expected_statuses = ["pass", "pass", "warn", "error", "error"]
    assert row_multiset(freshness_df) == row_multiset(
        zip([*ages.values(), None], expected_statuses)
    )


def test_schema_contract_is_validated_without_reading_rows(rows):
    unreadable_df = inject_task_failure(rows, "k", 1)
    report_df = declared_schema.build_contract_report(
        unreadable_df, {"k": "bigint", "price": "int"}
    )
    assert dict(report_df.select("column_name", "verdict").collect()) == {
        "k": "wrong_type",
        "price": "missing",
        "status": "undeclared",
    }


def test_publish_enforces_schema_contract(lake, rows):
    with pytest.raises(SchemaError, match="status added"):
        declared_schema.publish(lake.table("t"), rows, {"k": "int"})
    assert not lake.table("t").exists
    declared_schema.publish(lake.table("t"), rows, {"status": "string", "k": "integer"})
    assert lake.table("t").read().columns == ["status", "k"]


def test_empty_contract_raises_and_decimal_without_precision_warns(rows):
    with pytest.raises(ValueError, match="at least one column"):
        declared_schema.compare_with_contract(rows, {})
    with pytest.warns(UserWarning, match="without precision"):
        declared_schema.compare_with_contract(rows, {"k": "decimal"})
