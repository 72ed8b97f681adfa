"""Forecast next week's prices and backtest the method.

Between sales a price is close to a random walk, so the best forecast is the last regular price. On
sale days it is scaled by a factor estimated from the product's earlier sales. Everything is
estimated per product, using windows and aggregations that share one shuffle.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    last,
    least,
    lit,
    log,
    max_by,
    median,
    sequence,
    when,
)

from pricetrail.analytics.product_prices import product_day_window
from pricetrail.estimation.sale_days import is_sale_day, detect_sale_days

HORIZON_DAYS = 7

# Prices this many times above or below the product's median are treated as crawl or seller errors.
OUTLIER_FACTOR = 5


def forecast_prices(
    daily_prices: DataFrame,
    origin: date,
    horizon_days: int = HORIZON_DAYS,
    announced_sales: Collection[date] = (),
) -> DataFrame:
    """Forecast each product's daily price after `origin`, using prices up to and including it.

    Sale days are those detected in that history plus `announced_sales`.
    """
    history = daily_prices.filter(col("dt") <= origin)
    sale_days = {*detect_sale_days(history), *announced_sales}
    expected_price = col("regular_price") * when(
        col("sale_day"), col("sale_factor")
    ).otherwise(1)
    return (
        _estimate_product_baselines(history, sale_days)
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("dt", date_add(lit(origin), "days_ahead"))
        .withColumn("sale_day", is_sale_day("dt", sale_days))
        .select(
            "product_id",
            "dt",
            "days_ahead",
            "sale_day",
            greatest(F.round(expected_price).try_cast("bigint"), lit(1)).alias(
                "forecast_price"
            ),
            "last_price",
            "last_seen",
        )
    )


def backtest(
    daily_prices: DataFrame,
    origin: date,
    horizon_days: int = HORIZON_DAYS,
    announced_sales: Collection[date] = (),
) -> DataFrame:
    """Compare forecast error with a naive last-price baseline for each held-out day after `origin`.

    Errors are mean absolute log ratios, so 0.02 is about 2% of the price.
    """
    held_out = daily_prices.filter(
        col("dt").between(origin, origin + timedelta(days=horizon_days))
    )
    forecasts_with_actuals = forecast_prices(
        daily_prices, origin, horizon_days, announced_sales
    ).join(held_out.select("product_id", "dt", "price"), ["product_id", "dt"])
    return forecasts_with_actuals.groupBy(
        lit(origin).alias("origin"), "dt", "days_ahead", "sale_day"
    ).agg(
        count("*").alias("products"),
        expr("avg(abs(ln(forecast_price / price)))").alias("forecast_error"),
        expr("avg(abs(ln(last_price / price)))").alias("last_price_error"),
    )


def _estimate_product_baselines(
    history: DataFrame, sale_days: Collection[date]
) -> DataFrame:
    """Return each product's latest price and date, regular price and median sale factor."""
    ratio_to_median = col("price") / median("price").over(
        Window.partitionBy("product_id")
    )
    flagged_prices = history.select(
        "product_id",
        "dt",
        "price",
        is_sale_day("dt", sale_days).alias("on_sale"),
        (F.abs(log(ratio_to_median)) < log(lit(OUTLIER_FACTOR))).alias("credible"),
    )
    last_regular_price = last(
        expr("IF(credible AND NOT on_sale, price, NULL)"), ignorenulls=True
    )
    baselines = (
        flagged_prices.withColumn(
            "regular", last_regular_price.over(product_day_window())
        )
        .groupBy("product_id")
        .agg(
            F.max("dt").alias("last_seen"),
            max_by("price", "dt").alias("last_price"),
            max_by("regular", "dt").alias("regular_price"),
            expr("median(IF(credible AND on_sale, price / regular, NULL))").alias(
                "sale_factor"
            ),
        )
    )
    return baselines.withColumns(
        {
            "regular_price": coalesce("regular_price", "last_price"),
            "sale_factor": least("sale_factor", lit(1.0)),
        }
    )
