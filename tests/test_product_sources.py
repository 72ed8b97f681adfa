"""Test that each product's canonical listing is selected without sorting all listings."""

import re
from itertools import combinations, product

from pyspark.sql.functions import col, desc, desc_nulls_first

from pricetrail.history.products import (
    CANONICAL_LISTING_COLUMNS,
    select_canonical_listings,
    get_known_products,
)
from pricetrail.operators.picks import first_per_key
from pricetrail.warehouse.staging import staged_listings
from tests.shop import silver_rows
from tests.support import row_multiset


def assert_hash_aggregate_before_sort(df, capsys):
    df.explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage
    assert "Sort" not in scan_stage


def test_duplicate_listings_are_aggregated_before_sorting(spark, capsys):
    staged_df = staged_listings(
        silver_rows(spark, {}, {"hour": "12"}).repartition(2).checkpoint()
    )
    assert_hash_aggregate_before_sort(get_known_products(staged_df), capsys)


def test_aggregation_selects_same_listing_as_sorting(spark):
    crawl_timestamps = [
        None,
        "0001-01-01T00:00:00+00:00",
        "1969-12-31T23:59:59.999999+00:00",
        "2026-03-08T02:30:00+07:00",
        "9999-12-31T23:59:59.999999+00:00",
    ]
    sort_keys = product(
        crawl_timestamps, [None, "1969-12-31", "2026-01-12"], [None, "-1", "00", "25"]
    )
    rows = (
        {
            "product_id": product_id or None,
            **dict(zip(("crawled_at", "dt", "hour"), sort_key)),
        }
        for product_id, pair in enumerate(combinations(sort_keys, 2))
        for sort_key in pair
    )
    staged_df = staged_listings(silver_rows(spark, *rows)).select(
        *CANONICAL_LISTING_COLUMNS
    )
    order_by = [desc_nulls_first("crawled_at"), desc("dt"), desc("hour")]
    string_columns = [col(name).cast("string") for name in staged_df.columns]
    actual_df = select_canonical_listings(staged_df)
    expected_df = first_per_key(staged_df, "product_id", order_by)
    assert actual_df.dtypes == expected_df.dtypes
    assert row_multiset(actual_df.select(*string_columns)) == row_multiset(
        expected_df.select(*string_columns)
    )


def test_extra_column_comes_from_canonical_listing_without_full_sort(spark, capsys):
    rows = [
        {"hour": f"0{hour}", "badge_count": n} for hour, n in enumerate([2, 3, 1, 2])
    ]
    other_category_row = {"hour": "09", "category": "woks", "badge_count": 7}
    staged_df = staged_listings(
        silver_rows(spark, *rows, other_category_row).repartition(2).checkpoint()
    )
    products_df = get_known_products(staged_df, "badge_count", "hour")
    assert_hash_aggregate_before_sort(products_df, capsys)
    assert row_multiset(
        products_df.select("product_id", "badge_count", "hour")
    ) == row_multiset([(1, 2, 3)])


def test_changing_measures_are_excluded_from_grouping_keys(spark, capsys):
    rows = (
        {"hour": f"{n:02}", "badge_count": 24 - n, "rating_average": n / 8}
        for n in range(24)
    )
    staged_df = staged_listings(silver_rows(spark, *rows).repartition(2).checkpoint())
    products_df = get_known_products(staged_df, "badge_count", "rating_average")
    assert_hash_aggregate_before_sort(products_df, capsys)
    products_df.explain()
    grouping_keys = " ".join(
        re.findall(r"HashAggregate\(keys=\[(.*?)\]", capsys.readouterr().out)
    )
    assert "product_id" in grouping_keys
    assert not re.search("badge_count|rating_average", grouping_keys)
    assert row_multiset(
        products_df.select("badge_count", "rating_average")
    ) == row_multiset([(1, 23 / 8)])


def test_extra_columns_match_sort_based_selection(spark):
    crawl_timestamps = [None, "2026-01-11T05:00:06+00:00", "2026-01-12T05:00:06+00:00"]
    sort_keys = product(["cups", "pots"], crawl_timestamps, [None, "06", "12"])
    extra_columns = ("badge_count", "price", "inventory_status")
    readings = [(None, 5, "available"), (3, None, "available"), (1, 9, None)]
    cases = product(combinations(sort_keys, 2), product(readings, repeat=2))
    column_names = ("category", "crawled_at", "hour", *extra_columns)
    rows = (
        {
            "product_id": product_id or None,
            **dict(zip(column_names, sort_key + reading)),
        }
        for product_id, case in enumerate(cases)
        for sort_key, reading in zip(*case)
    )
    staged_df = staged_listings(silver_rows(spark, *rows))
    order_by = ["category_slug", desc_nulls_first("crawled_at"), desc("hour")]
    actual_df = get_known_products(
        staged_df.union(staged_df).repartition(3), *extra_columns
    )
    expected_df = first_per_key(staged_df, "product_id", order_by).select(
        *actual_df.columns
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert row_multiset(actual_df) == row_multiset(expected_df)
