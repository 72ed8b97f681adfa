"""Tests for the raw load, staging models, dimensions and facts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, udf

from pricetrail.errors import NoDataError, ReconciliationError, SchemaError
from pricetrail.history.products import PRODUCT_SNAPSHOT, get_known_products
from pricetrail.operators.snapshots import build_initial_history
from pricetrail.quality.grain import check_stored_grain
from pricetrail.sources import layers
from pricetrail.sources.table import RETAINED_VERSIONS, Table
from pricetrail.warehouse import dimensions, duckdb_sql, facts, staging, star
from pricetrail.warehouse.declarations import DECLARED_SCHEMAS
from pricetrail.warehouse.publication import publish_catalog
from pricetrail.warehouse.raw import RAW_LISTINGS, load_raw_listings
from tests.shop import silver_rows
from tests.support import assert_same_table, row_multiset, data_folders, run_sql, values


def test_empty_silver_preserves_existing_raw_table(spark, lake):
    load_raw_listings(lake, silver_rows(spark, {}))
    with pytest.raises(NoDataError):
        load_raw_listings(lake)
    assert lake.table(RAW_LISTINGS).read().count() == 1


def test_load_with_row_count_mismatch_is_not_committed(spark, lake, monkeypatch):
    write = Table._write
    monkeypatch.setattr(
        Table, "_write", lambda table, df: write(table, df.filter("price > 1"))
    )
    with pytest.raises(ReconciliationError, match="scanned 2 listings but loaded 1"):
        load_raw_listings(lake, silver_rows(spark, {"price": 1}, {"price": 2}))
    assert not lake.table(RAW_LISTINGS).exists


def test_staging_views_drop_utc_offset_and_prefer_lowest_category(spark):
    preferred_row = {"category": "Pots", "crawled_at": "2026-01-12T06:00:02+07:00"}
    staging.publish_views(
        silver_rows(spark, preferred_row, {"category": "cups", "price": 5})
    )
    readings_df = spark.sql("SELECT hour, price, crawled_at FROM stg_price_readings")
    assert row_multiset(readings_df) == row_multiset(
        [(6, None, datetime(2026, 1, 12, 6, 0, 2))]
    )
    assert spark.table("stg_listings").count() == 2


def test_staging_fails_on_quantity_sold_int_overflow(spark):
    with pytest.raises(Exception, match="quantity_sold does not fit int"):
        staging.staged_listings(silver_rows(spark, {"quantity_sold": 2**31})).collect()


def test_date_dimension_has_iso_weeks_and_weekdays(spark, empty_tables):
    dates_df = dimensions.date_dimension(spark)
    assert_same_table(dates_df.toArrow(), run_sql(duckdb_sql.DIM_DATE, empty_tables))
    assert dates_df.count() == 5844
    assert row_multiset(dates_df.filter("date_key = 20210103")) == row_multiset(
        [(20210103, date(2021, 1, 3), 53, 1, 7)]
    )


def test_seller_dimension_prefers_null_timestamp_and_breaks_ties_by_lowest_name(spark):
    early = "2026-01-01T00:00:00+00:00"
    late = "2026-01-02T00:00:00+00:00"
    seller_records = [
        (1, "A", late),
        (1, "Z", None),
        (1, "Z", early),
        (None, "X", late),
    ]
    seller_records += [(2, None, late), (2, "C", late), (2, "B", late), (2, "A", early)]
    rows = [
        dict(zip(("seller_id", "seller_name", "crawled_at"), row))
        for row in seller_records
    ]
    staged_df = staging.staged_listings(silver_rows(spark, *rows))
    sellers_df = dimensions.lookup_dimension(staged_df, "seller")
    assert row_multiset(sellers_df.drop("seller_key")) == row_multiset(
        [(1, "Z"), (2, "B")]
    )


def test_price_change_requires_consecutive_non_null_prices(spark):
    prices = [5, 5, None, 7, 0]
    rows = [{"hour": f"{hour:02}", "price": price} for hour, price in enumerate(prices)]
    staged_df = staging.staged_listings(
        silver_rows(spark, {"dt": "2019-12-31", "price": 4}, *rows)
    )
    history_df = build_initial_history(
        get_known_products(staged_df), PRODUCT_SNAPSHOT, datetime(2026, 2, 1)
    )
    readings_df = staging.readings_by_product(staged_df)
    changes_df = facts.price_change_fact(readings_df, history_df)
    assert row_multiset(changes_df.select("price_cu", "price_moi")) == row_multiset(
        [(4, 5), (7, 0)]
    )
    assert (
        values(facts.daily_price_fact(readings_df, history_df), "date_key")
        == [20260112] * 5
    )


def test_store_fact_supports_full_and_incremental_overwrite(spark, lake, monkeypatch):
    monkeypatch.setitem(
        DECLARED_SCHEMAS, "fact", {"date_key": "bigint", "note": "string"}
    )

    def store_days(
        first_day: int, last_day: int, note: str, since: date = date.min
    ) -> list[str]:
        dates_df = spark.range(20260100 + first_day, 20260101 + last_day).toDF(
            "date_key"
        )
        star.store_fact(lake, "fact", dates_df.withColumn("note", lit(note)), since)
        return values(
            lake.table("fact").read().selectExpr("date_key % 100 || note AS day"), "day"
        )

    store_days(1, 3, "a")
    assert store_days(1, 2, "b", since=date(2026, 1, 2)) == ["1a", "2b"]
    assert store_days(3, 3, "c") == ["3c"]


def build(lake, *prices: int):
    """Build the star schema for a single product with the given hourly prices."""
    rows = [{"hour": f"{hour:02}", "price": price} for hour, price in enumerate(prices)]
    listings_df = silver_rows(lake.spark, *rows)
    staged_df = staging.staged_listings(listings_df)
    history_df = build_initial_history(
        get_known_products(staged_df), PRODUCT_SNAPSHOT, datetime(2026, 1, 1)
    )
    star.build_star(lake, staged_df, history_df)
    return listings_df, staged_df, history_df


def test_build_facts_scans_listings_once(spark, lake):
    _, staged_df, history_df = build(lake, 5, 6)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_read(price):
        rows_read.add(1)
        return price

    fact_dfs = star.build_facts(
        lake, staged_df.withColumn("price", count_read("price")), history_df
    )
    assert ([df.count() for df in fact_dfs.values()], rows_read.value) == ([2, 1], 2)


def test_rejects_model_that_violates_declared_schema(lake):
    build(lake, 5, 6)
    products_df, prices_df = (
        lake.table(name).read() for name in ("dim_product", "fact_price_daily")
    )
    with pytest.raises(SchemaError, match="url removed"):
        star.store_dimension(lake, "dim_product", products_df.drop("url"))
    with pytest.raises(SchemaError, match="price retyped"):
        star.store_fact(
            lake, "fact_price_daily", prices_df.withColumn("price", lit(0.5))
        )
    assert (
        lake.table("dim_product").version == lake.table("fact_price_daily").version == 1
    )
    reordered_df = star.store_fact(
        lake, "fact_price_daily", prices_df.select(sorted(prices_df.columns))
    )
    assert (reordered_df.columns, row_multiset(reordered_df)) == (
        prices_df.columns,
        row_multiset(prices_df),
    )


def test_new_session_reads_latest_published_tables_from_catalog(spark, lake):
    def read_prices(name: str) -> list:
        return values(reader_session.table(name), "price")

    reader_session = spark.newSession()
    with pytest.raises(NoDataError, match="build the models first"):
        publish_catalog(lake)
    listings_df, *_ = build(lake, 5, 6)
    load_raw_listings(lake, listings_df)
    publish_catalog(lake, "shown", "staged")
    for name, view_df in staging.publish_views(listings_df).items():
        assert_same_table(
            reader_session.table(f"staged.{name}").toArrow(), view_df.toArrow()
        )
    assert "hour" not in reader_session.table("shown.fact_price_change").columns

    listings_df, *_ = build(lake, 7)
    assert read_prices("shown.fact_price_daily") == [5, 6]
    lake.table(RAW_LISTINGS).truncate()
    layers.write_silver(listings_df, lake.silver)
    publish_catalog(lake, "shown", "staged")
    assert (
        read_prices("shown.fact_price_daily")
        == read_prices("staged.stg_price_readings")
        == [7]
    )
    assert reader_session.table("shown.fact_price_change").isEmpty()


def test_repeated_builds_respect_version_retention_limit(lake):
    build(lake, 5)
    for _ in range(RETAINED_VERSIONS + 3):
        prices_df = star.store_fact(
            lake, "fact_price_daily", lake.table("fact_price_daily").read()
        )
    assert (
        len(data_folders(lake.table_path("fact_price_daily"))) == RETAINED_VERSIONS + 1
    )
    assert values(prices_df, "price") == [5]


def test_grain_check_detects_overlapping_versions_and_overwrites_rejects(lake):
    _, staged_df, history_df = build(lake, 5, 6)
    overlapping_df = build_initial_history(
        get_known_products(staged_df), PRODUCT_SNAPSHOT, datetime(2026, 1, 2)
    )
    star.build_star(lake, staged_df, history_df.union(overlapping_df))
    assert row_multiset(check_stored_grain(lake)) == row_multiset(
        [
            ("daily_version", 4, 0, 0, 0, True),
            ("daily_product", 4, 0, 2, 2, False),
            ("change_version", 2, 2, 0, 0, True),
            ("change_product", 2, 2, 0, 0, True),
        ]
    )
    assert values(lake.rejects("daily_product").read(), "n_records") == [2, 2]
    star.build_facts(lake, staged_df, history_df)
    assert values(check_stored_grain(lake), "passed") == [True] * 4
    assert lake.rejects("daily_product").read().isEmpty()


def test_raw_table_compresses_repeated_strings_in_large_crawl(spark, lake):
    num_products, num_runs = 40_000, 6
    crawls_df = spark.range(0, num_products * num_runs, 1, 1).selectExpr(
        f"id % {num_products} AS product_id",
        f"sha2(string(id % {num_products}), 512) AS url",
        f"concat('0', id div {num_products}) AS hour",
    )
    assert load_raw_listings(lake, crawls_df).read().count() == num_products * num_runs
    files = Path(lake.table_path(RAW_LISTINGS)).rglob("part-*")
    assert sum(file.stat().st_size for file in files) < 128 * num_products
