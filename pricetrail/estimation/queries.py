"""Estimation and modeling queries over exported tables."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.estimation import forecast, sketches
from pricetrail.estimation.adjusted_index import compute_adjusted_index
from pricetrail.estimation.change_prediction import predict_change_probabilities
from pricetrail.estimation.discount_response import fit_sales_response
from pricetrail.estimation.pricing_styles import cluster_pricing_styles
from pricetrail.estimation.sale_days import get_announced_sale_days
from pricetrail.sources import files
from pricetrail.sources.exports import read_listings, read_table
from pricetrail.sources.scratch import materialize
from pricetrail.warehouse.dimensions import CALENDAR_START
from pricetrail.warehouse.staging import day_prices


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct product and seller counts per category and month, with totals."""
    return sketches.estimate_distinct_counts(read_listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate price quantiles per category and week."""
    return sketches.estimate_weekly_price_quantiles(read_listings(spark, tables_dir))


def discount_sales_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the response of daily sales to the discount rate for each category."""
    return fit_sales_response(day_prices(read_listings(spark, tables_dir)))


def product_adjusted_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each category's daily price index, adjusted for product mix."""
    return compute_adjusted_index(read_listings(spark, tables_dir))


def pricing_style_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster products into four pricing styles by repricing and discount frequency."""
    return cluster_pricing_styles(day_prices(read_listings(spark, tables_dir)))


def price_change_prediction(
    spark: SparkSession, tables_dir: str, first_predicted_day: date = date(2026, 1, 1)
) -> DataFrame:
    """Return predicted price change probabilities and actual outcomes for the holdout days."""
    return predict_change_probabilities(
        day_prices(read_listings(spark, tables_dir)), first_predicted_day
    )


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each product's price for the seven days after the last day with price data."""
    prices, last_day = _read_prices_and_last_day(spark, tables_dir)
    sale_days = _read_announced_sale_days(spark, tables_dir, last_day)
    return forecast.forecast_prices(prices, last_day, announced_sales=sale_days)


def price_forecast_backtest(
    spark: SparkSession, tables_dir: str, weeks: int = 2
) -> DataFrame:
    """Compute the forecast error for each of the last `weeks` weeks, using only prior data."""
    prices, last_day = _read_prices_and_last_day(spark, tables_dir)
    origins = (last_day - timedelta(weeks=offset) for offset in range(1, weeks + 1))
    errors = (
        forecast.backtest(
            prices,
            day,
            announced_sales=_read_announced_sale_days(spark, tables_dir, day),
        )
        for day in origins
    )
    return reduce(DataFrame.unionByName, errors)


def _read_announced_sale_days(
    spark: SparkSession, tables_dir: str, day: date
) -> set[date]:
    """Read sale days announced by `day`, up to the forecast horizon; empty without a calendar."""
    if not files.exists(spark, f"{tables_dir}/sale_calendar.parquet"):
        return set()
    calendar = read_table(spark, tables_dir, "sale_calendar")
    return get_announced_sale_days(
        calendar, day, day + timedelta(forecast.HORIZON_DAYS)
    )


def _read_prices_and_last_day(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, date]:
    listings = read_listings(spark, tables_dir)
    prices = materialize(
        day_prices(listings).select("product_id", "dt", "price", "list_price")
    )
    return prices, prices.agg(F.max("dt")).first()[0] or CALENDAR_START
