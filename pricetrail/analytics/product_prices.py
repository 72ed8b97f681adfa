"""Per-product price history analytics.

Inputs are readings (one row per product and run) or daily prices (one row per product and day).
Window size is therefore bounded by the date range, and all steps share one shuffle by product.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from pricetrail.functions import dates
from pricetrail.functions.numbers import total
from pricetrail.operators.spells import find_state_runs


def product_day_window() -> WindowSpec:
    """Return a window over each product's daily prices, ordered by date."""
    return Window.partitionBy("product_id").orderBy("dt")


def product_run_window() -> WindowSpec:
    """Return a window over each product's readings, ordered by date and hour."""
    return Window.partitionBy("product_id").orderBy("dt", "hour")


def build_price_profiles(daily_prices: DataFrame) -> DataFrame:
    """Summarize each product's date range, price range, median, change count and volatility."""
    with_old_price = daily_prices.withColumn(
        "old_price", lag("price").over(product_day_window())
    )
    log_return = log(col("price") / col("old_price"))
    return with_old_price.groupBy("product_id").agg(
        count("*").alias("priced_days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        min_by("price", "dt").alias("first_price"),
        max_by("price", "dt").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.median("price").alias("median_price"),
        max_by("dt", struct(-col("price"), "dt")).alias("lowest_on"),
        count_if(col("price") != col("old_price")).alias("price_changes"),
        sqrt(avg(log_return * log_return)).alias("volatility"),
    )


def forward_fill_prices(
    daily_prices: DataFrame, end_date: Column, max_age_days: int = 7
) -> DataFrame:
    """Forward-fill missing daily prices for up to `max_age_days`, but not past `end_date`."""
    gap_days = datediff(lead("dt").over(product_day_window()), "dt") - 1
    fill_days = least(lit(max_age_days), col("until_next"), datediff(end_date, "dt"))
    return (
        daily_prices.withColumn("until_next", gap_days)
        .withColumn("reach", fill_days)
        .withColumn("age_days", explode(sequence(lit(0), "reach")))
        .selectExpr(
            "product_id",
            "date_add(dt, age_days) AS day",
            "price",
            "dt AS observed_dt",
            "age_days",
        )
        .withColumnRenamed("day", "dt")
    )


def find_price_outliers(
    readings: DataFrame, factor: int = 5, min_readings: int = 5
) -> DataFrame:
    """Find positive prices at least `factor` times higher or lower than the product's median."""
    product_window = Window.partitionBy("product_id")
    price = col("price").cast("double")
    median = col("median_price")
    direction = when(price >= factor * median, "high").when(
        factor * price <= median, "low"
    )
    return (
        readings.filter("price > 0")
        .select(
            "product_id",
            "dt",
            "hour",
            "price",
            F.median("price").over(product_window).alias("median_price"),
            count("*").over(product_window).alias("priced"),
        )
        .withColumn("direction", direction)
        .filter((col("priced") >= min_readings) & col("direction").isNotNull())
        .drop("priced")
    )


def find_promotion_episodes(
    daily_prices: DataFrame, min_discount_rate: int = 20
) -> DataFrame:
    """Find runs of discounted days, with the maximum discount and the prices before and after."""
    flagged = daily_prices.withColumns(
        {
            "promoted": (col("discount_rate") >= min_discount_rate).eqNullSafe(True),
            "before": lag("price").over(product_day_window()),
            "after": lead("price").over(product_day_window()),
        }
    )
    agg_exprs = {
        "max_discount_rate": F.max("discount_rate"),
        "min_price": F.min("price"),
        "price_before": min_by("before", "dt"),
        "price_after": max_by("after", "dt"),
    }
    episodes = find_state_runs(
        flagged, "product_id", "dt", "dt", "promoted", agg_exprs
    ).filter("promoted")
    return episodes.selectExpr(
        "product_id",
        "first_time AS start_dt",
        "last_time AS end_dt",
        "length AS observed_days",
        *agg_exprs,
    )


def find_inflated_discounts(
    daily_prices: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Find discounts where the list price rose but the price is not below its lookback minimum."""
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("dt"))
        .rangeBetween(-lookback_days, -1)
    )
    with_prior_prices = daily_prices.select(
        "product_id",
        "dt",
        "seller_id",
        "price",
        "list_price",
        last("list_price").over(lookback_window).alias("prior_list_price"),
        F.min("price").over(lookback_window).alias("prior_low"),
    )
    return with_prior_prices.filter(
        "prior_list_price > 0 AND list_price > greatest(prior_list_price, price)"
        " AND price >= prior_low"
    )


def find_stockout_periods(readings: DataFrame) -> DataFrame:
    """Find runs of out-of-stock readings, using the next positive price as the restock time.

    Readings with neither a positive price nor a confirmed stockout are ignored.
    """
    valid_readings = readings.filter(
        "price > 0 OR (price = 0 AND inventory_status != 'available')"
    )
    flagged = valid_readings.withColumn("out", col("price") == 0)
    return (
        find_state_runs(
            flagged, "product_id", ["dt", "hour"], dates.at_hour("dt", "hour"), "out"
        )
        .filter("out")
        .select(
            "product_id",
            col("first_time").alias("started_at"),
            col("last_time").alias("last_out_at"),
            col("next_time").alias("restocked_at"),
            col("length").alias("readings"),
            dates.count_boundaries_between("hour", "first_time", "next_time").alias(
                "hours_out"
            ),
        )
    )


def estimate_weekly_sales(readings: DataFrame) -> DataFrame:
    """Estimate weekly units and revenue per product from deltas of cumulative `quantity_sold`."""
    sold_delta = col("quantity_sold") - lag("quantity_sold").over(product_run_window())
    with_deltas = readings.filter("quantity_sold IS NOT NULL").withColumn(
        "rise", sold_delta
    )
    units = greatest("rise", lit(0))
    return (
        with_deltas.filter("rise IS NOT NULL")
        .groupBy("product_id", dates.first_day("week", "dt").alias("week_start"))
        .agg(
            count("*").alias("step_count"),
            count_if(col("rise") < 0).alias("counter_resets"),
            F.sum(units).alias("units"),
            total(when(col("price") > 0, units * col("price"))).alias("revenue"),
        )
    )
