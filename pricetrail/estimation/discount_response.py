"""Estimate how sales volume responds to discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    log1p,
    regr_intercept,
    regr_slope,
    when,
)

from pricetrail.analytics.product_prices import product_day_window


def fit_sales_response(daily_prices: DataFrame) -> DataFrame:
    """Fit a linear regression of ln(1 + daily units sold) on the discount fraction per category.

    Each pair of consecutive observations of a product is an example, unless `quantity_sold`
    decreased. The fit needs only sums, which Spark partially aggregates before the shuffle. The
    slope and intercept are null for categories with fewer than two distinct discount rates.
    """
    sales_deltas = daily_prices.select(
        "category",
        "discount_rate",
        (col("quantity_sold") - lag("quantity_sold").over(product_day_window())).alias(
            "units"
        ),
        datediff("dt", lag("dt").over(product_day_window())).alias("days"),
    )
    x = col("discount_rate") / 100
    y = log1p(col("units") / col("days"))
    discount_varies = F.min("discount_rate") < F.max("discount_rate")
    return (
        sales_deltas.filter("units >= 0 AND discount_rate IS NOT NULL")
        .groupBy("category")
        .agg(
            count("*").alias("examples"),
            when(discount_varies, regr_slope(y, x)).alias("slope"),
            when(discount_varies, regr_intercept(y, x)).alias("intercept"),
        )
    )
