"""Data tests and audits of exported tables. Failing rows are stored in a scratch lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.functions.dates import parse_utc_timestamp
from pricetrail.functions.sql_functions import DISCOUNT_PERCENT
from pricetrail.operators.comparison import surplus_rows
from pricetrail.quality import audits, checks, listing_checks
from pricetrail.quality.declared_schema import build_contract_report
from pricetrail.quality.freshness import FreshnessSource, evaluate_freshness
from pricetrail.quality.grain import check_grain
from pricetrail.quality.suite import run_suite
from pricetrail.sources.exports import read_listings, read_table
from pricetrail.sources.lake import Lake
from pricetrail.sources.scratch import briefly_materialized
from pricetrail.warehouse import facts, staging
from pricetrail.warehouse.staging import READING_KEY, publish_views
from pricetrail.warehouse.star import star_models

LISTING_KEY = ("product_id", "dt", "hour", "category")

# Schema contract that downstream consumers of the stored price table rely on.
STORED_PRICES_DECLARATION = {
    "dt": "date",
    "hour": "int",
    "product_id": "bigint",
    "price": "bigint",
    "list_price": "bigint",
    "discount_rate": "int",
    "quantity_sold": "bigint",
    "inventory_status": "string",
    "crawled_at": "timestamp",
}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the listings that are available but have a null price."""
    listings_df = read_listings(spark, tables_dir)
    failures_df = listing_checks.AVAILABLE_HAS_PRICE.failing_rows(
        listings_df, Lake.scratch(spark)
    )
    return failures_df.select(
        *LISTING_KEY, "name", "seller_id", "list_price", "crawled_at"
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the products duplicated within a crawl run, in Silver or in the stored prices."""
    silver_df = read_listings(spark, tables_dir).selectExpr(
        "'silver_listings' AS table_name",
        "product_id",
        "date(dt) AS dt",
        "int(hour) AS hour",
    )
    stored_df = read_table(spark, tables_dir, "stored_prices").selectExpr(
        "'stored_prices' AS table_name", *READING_KEY
    )
    check = checks.Check(
        "one_reading_per_run", checks.unique(["table_name", *READING_KEY])
    )
    return check.failing_rows(silver_df.unionByName(stored_df), Lake.scratch(spark))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unrecognized inventory statuses with their row counts."""
    listings_df = read_listings(spark, tables_dir)
    return listing_checks.STATUS_KNOWN.failing_rows(listings_df, Lake.scratch(spark))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the listings whose `product_id` has no match in the product history."""
    history_df = read_table(spark, tables_dir, "product_history")
    check = checks.Check(
        "product_known", checks.relationship("product_id", history_df, "product_id")
    )
    listings_df = read_listings(spark, tables_dir).select(*LISTING_KEY)
    return check.failing_rows(listings_df, Lake.scratch(spark))


def check_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each listing check against its thresholds and report pass, warn or error."""
    listings_df = read_listings(spark, tables_dir)
    return checks.evaluate_checks(
        listings_df, listing_checks.SEVERITY_CHECKS, Lake.scratch(spark)
    )


def warehouse_test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every configured test on staging, the product history and the star schema."""
    history_df = read_table(spark, tables_dir, "product_history")
    views = publish_views(read_listings(spark, tables_dir))
    models = star_models(views["stg_listings"], history_df)
    return run_suite({**views, **models, "product_history": history_df})


def fact_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check both fact tables for duplicate readings, per product version and per product."""
    staged_df = staging.staged_listings(read_listings(spark, tables_dir))
    history_df = read_table(spark, tables_dir, "product_history")
    fact_df = facts.fact_rows(staging.readings_by_product(staged_df), history_df)
    projected_df = fact_df.select(
        *facts.GRAIN, "product_id", "crawled_at", "price", "old_price"
    )
    with briefly_materialized(projected_df) as daily_df:
        return check_grain(
            daily_df, facts.as_change_fact(daily_df, "product_id"), Lake.scratch(spark)
        )


def source_freshness(
    spark: SparkSession,
    tables_dir: str,
    checked_at: datetime = datetime(2026, 1, 23, 12),
) -> DataFrame:
    """Report the freshness of each source as of `checked_at` (UTC)."""

    def build_source(name: str, *load_time_and_filter) -> FreshnessSource:
        return FreshnessSource(
            name, read_table(spark, tables_dir, name), *load_time_and_filter
        )

    sources = [
        build_source("silver_listings", parse_utc_timestamp("crawled_at")),
        build_source("product_history", "updated_at"),
        build_source("stored_prices", "crawled_at"),
        build_source("price_feed", "received_at", "price IS NOT NULL"),
        build_source("product_details", "fetched_at"),
    ]
    return evaluate_freshness(sources, checked_at)


def table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff the feed (actual) against the stored prices (expected) for the dates both cover."""
    feed_df = read_table(spark, tables_dir, "price_feed")
    stored_df = read_table(spark, tables_dir, "stored_prices")
    shared_days_df = (
        feed_df.select("dt").distinct().intersect(stored_df.select("dt").distinct())
    )
    is_shared_day = col("dt").isin([day for (day,) in shared_days_df.collect()])
    compare_columns = [*READING_KEY, "price", "inventory_status"]
    return surplus_rows(
        feed_df.filter(is_shared_day), stored_df.filter(is_shared_day), compare_columns
    )


def schema_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether the stored price table's columns and types exactly match its contract."""
    stored_df = read_table(spark, tables_dir, "stored_prices")
    return build_contract_report(stored_df, STORED_PRICES_DECLARATION)


def history_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit each product's history for gaps, overlaps and an invalid number of open versions."""
    return audits.audit_history_integrity(
        read_table(spark, tables_dir, "product_history")
    )


def fact_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per day how many readings are excluded from the price fact, and why."""
    history_df = read_table(spark, tables_dir, "product_history")
    return audits.audit_fact_coverage(read_listings(spark, tables_dir), history_df)


def zero_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify zero prices as stock-outs or likely crawl errors, and average the positive prices."""
    return audits.audit_zero_prices(read_listings(spark, tables_dir))


def missed_crawl_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the crawl calendar, flagging the days on which a category was not crawled."""
    categories_df = read_table(spark, tables_dir, "crawl_categories")
    return audits.build_crawl_calendar(read_listings(spark, tables_dir), categories_df)


def discount_rate_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the listings whose stated discount rate differs from the one computed from prices."""
    DISCOUNT_PERCENT.define(spark)
    rates_df = read_listings(spark, tables_dir).select(
        *LISTING_KEY,
        "price",
        "list_price",
        "discount_rate",
        DISCOUNT_PERCENT("price", "list_price").alias("computed_rate"),
    )
    return rates_df.filter(
        "computed_rate IS NOT NULL AND computed_rate IS DISTINCT FROM discount_rate"
    )
