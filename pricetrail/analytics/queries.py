"""Price reports over exported tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetrail.analytics import market, product_prices, sales
from pricetrail.sources.exports import read_listings, read_table
from pricetrail.warehouse.staging import day_prices, product_readings


def category_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dashboard's weekly price trend per category, based on daily price fact rows."""
    readings = product_readings(read_listings(spark, tables_dir))
    return market.compute_weekly_trend(
        readings, read_table(spark, tables_dir, "product_history")
    )


def price_change_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the price change rate per day and category."""
    return market.compute_price_change_rates(
        product_readings(read_listings(spark, tables_dir))
    )


def weekday_repricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count price increases and drops per category and weekday, based on price-change fact rows."""
    readings = product_readings(read_listings(spark, tables_dir))
    return market.count_price_changes_by_weekday(
        readings, read_table(spark, tables_dir, "product_history")
    )


def sale_event_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return price drop counts, average drop and post-sale recoveries per sale and category."""
    prices = day_prices(read_listings(spark, tables_dir))
    return sales.compute_sale_impact(
        prices, read_table(spark, tables_dir, "sale_calendar")
    )


def top_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten largest relative price drops per day and category."""
    return market.get_top_price_drops(day_prices(read_listings(spark, tables_dir)))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a chained price index (base 100) for each category."""
    return market.compute_chained_price_index(read_listings(spark, tables_dir))


def seller_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly seller metrics for assortment, prices, discounts, availability and ratings."""
    return market.build_seller_scorecards(
        product_readings(read_listings(spark, tables_dir))
    )


def brand_price_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each brand's median price relative to the category median."""
    return market.compute_brand_price_positions(read_listings(spark, tables_dir))


def period_spines(
    spark: SparkSession,
    tables_dir: str,
    grains: Sequence[str] = ("hour", "day", "week", "month"),
    start: datetime = datetime(2025, 11, 1),
    end: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Count listings per hour, day, week and month, zero-filling empty periods."""
    return market.count_listings_per_period(
        read_listings(spark, tables_dir), grains, start, end
    )


def product_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each product's price history in one row."""
    return product_prices.build_price_profiles(
        day_prices(read_listings(spark, tables_dir))
    )


def daily_price_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a daily price series per product, forward-filling up to a week of missed crawls."""
    listings = read_listings(spark, tables_dir)
    end_date = listings.agg(F.max(col("dt").cast("date"))).scalar()
    return product_prices.forward_fill_prices(day_prices(listings), end_date)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return readings so far from the product's median price that they are likely errors."""
    return product_prices.find_price_outliers(
        product_readings(read_listings(spark, tables_dir))
    )


def promotion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return product promotions with their duration, discount and prices before and after."""
    return product_prices.find_promotion_episodes(
        day_prices(read_listings(spark, tables_dir))
    )


def inflated_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return discounts created by raising the list price rather than lowering the price."""
    return product_prices.find_inflated_discounts(
        day_prices(read_listings(spark, tables_dir))
    )


def stockout_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods and their durations."""
    return product_prices.find_stockout_periods(
        product_readings(read_listings(spark, tables_dir))
    )


def weekly_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate units sold and revenue per product and week."""
    return product_prices.estimate_weekly_sales(
        product_readings(read_listings(spark, tables_dir))
    )
