"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from pricetrail.analytics import product_prices
from pricetrail.ingest.silver import parse_listings
from pricetrail.operators.partitioning import ROWS_PER_KEY_SETTING
from pricetrail.reports import all_queries
from pricetrail.sources.exports import read_lines, read_listings, read_table
from pricetrail.warehouse import facts, staging
from tests.support import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a query's physical plan for tables too large to broadcast."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield explain


@pytest.fixture
def listings(spark, sample_tables):
    return read_listings(spark, sample_tables)


@pytest.mark.parametrize(
    "name",
    [
        "product_price_profile",
        "price_outliers",
        "promotion_episodes",
        "inflated_discounts",
        "stockout_spells",
        "weekly_sales_estimate",
        "rating_history",
        "stg_price_readings",
        "zero_price_audit",
    ],
)
def test_report_shuffles_listings_once(spark, sample_tables, plan_of, name):
    assert plan_of(all_queries()[name](spark, sample_tables)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "catalog_turnover",
        "category_price_index",
        "fact_coverage_audit",
        "listing_detail_enrichment",
        "period_spines",
        "seller_product_lists",
        "top_price_drops",
        "version_age_boundaries",
    ],
)
def test_report_avoids_broadcast_cross_join_single_partition_and_udf(
    spark, sample_tables, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, sample_tables))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


def test_price_change_fact_reads_six_columns_and_shuffles_them_once(
    spark, sample_tables, listings, plan_of
):
    readings_df = staging.readings_by_product(staging.staged_listings(listings))
    history_df = read_table(spark, sample_tables, "product_history")
    plan = plan_of(facts.price_change_fact(readings_df, history_df))
    plan_above_scan, _, scan = plan.partition("FileScan")
    assert plan_above_scan.count("Exchange") == 1
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", scan)[1]
    )
    assert scanned_columns == [
        "product_id",
        "price",
        "crawled_at",
        "dt",
        "hour",
        "category",
    ]


def test_salted_join_preserves_column_pruning(spark, awkward_tables, plan_of):
    with session_settings(spark, {ROWS_PER_KEY_SETTING: "8"}):
        plan = plan_of(all_queries()["version_age_boundaries"](spark, awkward_tables))
    assert "_salt" in plan
    assert (
        "ReadSchema: struct<fetch_id:bigint,product_id:bigint,fetched_at:timestamp_ntz>"
        in plan
    )


def test_price_filter_is_pushed_down(listings, plan_of):
    plan = plan_of(product_prices.build_price_profiles(staging.day_prices(listings)))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(price,0\)", plan)


def test_deduplication_applies_window_group_limit_before_shuffle(listings, plan_of):
    plan = plan_of(staging.price_readings(staging.staged_listings(listings)))
    assert re.search("WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_bronze_line_is_not_reparsed_per_column_or_filter(
    spark, sample_tables, plan_of
):
    valid_df = parse_listings(read_lines(spark, sample_tables)).filter(
        "NOT corrupt AND price > 0"
    )
    assert plan_of(valid_df).count('concat({"seal_') == 1
