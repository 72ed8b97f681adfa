"""Price analytics by category, seller and brand.

These keys can be heavily skewed, so groups are only reduced with partial aggregates, partial top-k
and bucketed medians. No single task has to process all the rows of a group.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    exp,
    expr,
    inline,
    lag,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from pricetrail.analytics.product_prices import product_day_window, product_run_window
from pricetrail.functions import dates
from pricetrail.functions.numbers import divide_toward_zero
from pricetrail.operators.joins import join_null_safe
from pricetrail.operators.medians import exact_median
from pricetrail.operators.partitioning import partition_by
from pricetrail.operators.picks import first_per_key, top_per_key
from pricetrail.operators.spines import period_number, period_spine
from pricetrail.sources.scratch import materialize
from pricetrail.warehouse.dimensions import CALENDAR_START, date_dimension
from pricetrail.warehouse.facts import price_changes, with_dimension_keys


def compute_weekly_trend(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute weekly price statistics by each product's point-in-time category."""
    priced = readings.filter("price > 0").select(
        "product_id", "dt", "price", "discount_rate"
    )
    week_start = dates.first_day("week", "dt").alias("week_start")
    price_counts = materialize(
        with_dimension_keys(priced, history, "category_id")
        .groupBy("category_id", week_start, "product_id", "price")
        .agg(
            count("*").alias("readings"),
            count("discount_rate").alias("rates"),
            F.sum("discount_rate").alias("rate_sum"),
        )
    )
    group_keys = ["category_id", "week_start"]
    weekly_stats = price_counts.groupBy(*group_keys).agg(
        F.sum("readings").alias("readings"),
        count_distinct("product_id").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        expr("sum(double(price) * readings) / sum(readings)").alias("avg_price"),
        try_divide(F.sum("rate_sum"), F.sum("rates")).alias("avg_discount_rate"),
    )
    medians = exact_median(
        price_counts, group_keys, "price", "median_price", weight="readings"
    )
    return join_null_safe(weekly_stats, medians, group_keys).select(
        *weekly_stats.columns[:-1], "median_price", "avg_discount_rate"
    )


def compute_price_change_rates(readings: DataFrame) -> DataFrame:
    """Compute price change counts and rates between consecutive readings, per day and category."""
    with_old_price = readings.withColumn(
        "old_price", lag("price").over(product_run_window())
    )
    daily_counts = with_old_price.groupBy("dt", "category").agg(
        count("*").alias("readings"),
        expr("count(price, old_price)").alias("compared"),
        expr("count_if(price > old_price)").alias("rises"),
        expr("count_if(price < old_price)").alias("drops"),
    )
    return daily_counts.withColumn(
        "change_rate", expr("try_divide(rises + drops, compared)")
    )


def count_price_changes_by_weekday(
    readings: DataFrame, history: DataFrame
) -> DataFrame:
    """Count price increases, drops and days with a change, per category and ISO weekday (`dow`)."""
    prices = readings.select("product_id", "dt", "hour", "price")
    changes = with_dimension_keys(price_changes(prices), history, "category_id")
    daily_counts = changes.groupBy("category_id", "date_key").agg(
        expr("count_if(price > old_price)").alias("rises"),
        expr("count_if(price < old_price)").alias("drops"),
    )
    # Safe to broadcast: the date dimension covers a fixed 16 years regardless of data volume.
    with_dates = daily_counts.join(
        broadcast(date_dimension(readings.sparkSession)), "date_key"
    )
    return with_dates.groupBy("category_id", "dow").agg(
        count("*").alias("days"),
        F.sum("rises").alias("rises"),
        F.sum("drops").alias("drops"),
    )


def get_top_price_drops(daily_prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest relative price drops per day and category."""
    price_drop = col("old_price") - col("price")
    basis_points = divide_toward_zero(
        price_drop.cast("decimal(19,0)") * 10_000, col("old_price")
    )
    drops = (
        daily_prices.withColumn("old_price", lag("price").over(product_day_window()))
        .filter("price < old_price")
        .withColumn("drop_basis_points", basis_points.cast("int"))
    )
    order_by = [desc("drop_basis_points"), price_drop.desc(), "product_id"]
    ranked = top_per_key(drops, ["dt", "category"], order_by, top_n, "drop_rank")
    detail_cols = ["product_id", "name", "old_price", "price", "drop_basis_points"]
    return ranked.select("dt", "category", "drop_rank", *detail_cols)


def get_category_daily_prices(listings: DataFrame) -> DataFrame:
    """Return the log of the last positive price per category, product and day, as `log_price`.

    Silver has one row per category, product and run, so partitioning by category and product avoids
    skew. Repartitioning first lets the price index windows and aggregations share one shuffle.
    """
    priced = listings.filter(
        f"product_id IS NOT NULL AND price > 0 AND dt >= '{CALENDAR_START}'"
    )
    return (
        partition_by(priced, ["category", "product_id"])
        .selectExpr(
            "category", "product_id", "date(dt) AS dt", "int(hour) AS hour", "price"
        )
        .groupBy("category", "product_id", "dt")
        .agg(log(max_by("price", "hour")).alias("log_price"))
    )


def compute_chained_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index for each category.

    Each link is the geometric mean of the price ratios of products priced on two consecutive
    observed days, so products entering or leaving the category do not affect the index.
    """
    product_window = Window.partitionBy("category", "product_id").orderBy("dt")
    log_ratios = get_category_daily_prices(listings).select(
        "category",
        "dt",
        lag("dt").over(product_window).alias("since"),
        (col("log_price") - lag("log_price").over(product_window)).alias("log_ratio"),
    )
    cohorts = log_ratios.groupBy("category", "dt", "since").agg(
        count("*").alias("products"), avg("log_ratio").alias("log_link")
    )
    daily_links = first_per_key(cohorts, ["category", "dt"], [desc_nulls_last("since")])
    category_window = Window.partitionBy("category").orderBy("dt")
    is_consecutive = col("since") == col("previous_dt")
    log_link = when(is_consecutive, col("log_link"))
    return daily_links.withColumn(
        "previous_dt", lag("dt").over(category_window)
    ).select(
        "category",
        "dt",
        when(is_consecutive, col("products")).otherwise(0).alias("matched"),
        exp(log_link).alias("link"),
        (100 * exp(F.sum(log_link.otherwise(0)).over(category_window))).alias(
            "price_index"
        ),
    )


def build_seller_scorecards(readings: DataFrame) -> DataFrame:
    """Build monthly seller metrics: product count, median price, flag rates and weighted rating."""
    group_keys = ["seller_id", "month"]
    flags = {
        "discounted": "discount_rate > 0",
        "available": "inventory_status = 'available'",
        "authentic": "is_authentic",
    }
    epoch_hour = unix_date("dt") * 24 + col("hour")
    price_counts = materialize(
        readings.withColumns({"month": dates.format_month("dt"), "time": epoch_hour})
        .groupBy(
            *group_keys, "product_id", expr("IF(price > 0, price, NULL)").alias("price")
        )
        .agg(
            count("*").alias("readings"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in flags.items()
            ),
            F.max("time").alias("time"),
            max_by("rating_average", "time").alias("rating"),
            max_by("review_count", "time").alias("reviews"),
        )
    )
    product_stats = price_counts.groupBy(*group_keys, "product_id").agg(
        *(F.sum(name).alias(name) for name in ["readings", *flags]),
        max_by("rating", "time").alias("rating"),
        max_by("reviews", "time").alias("reviews"),
    )
    weight = expr("IF(rating IS NOT NULL AND reviews > 0, reviews, NULL)")
    ratios = {
        **{f"{name}_share": F.sum(name) / F.sum("readings") for name in flags},
        "weighted_rating": F.sum(col("rating") * weight) / F.sum(weight),
    }
    seller_stats = product_stats.groupBy(*group_keys).agg(
        F.sum("readings").alias("readings"),
        count("*").alias("products"),
        *(ratio.alias(name) for name, ratio in ratios.items()),
    )
    medians = exact_median(
        price_counts, group_keys, "price", "median_price", weight="readings"
    )
    scorecards = join_null_safe(seller_stats, medians, group_keys, "left")
    return scorecards.select(
        *group_keys, "readings", "products", "median_price", *ratios
    )


def compute_brand_price_positions(listings: DataFrame) -> DataFrame:
    """Compare each brand's median price with the category median, using latest product prices.

    Most listings have no brand id, so brands are grouped by trimmed, lowercased name.
    """
    priced = listings.filter("product_id IS NOT NULL AND price > 0")
    latest = first_per_key(
        priced, ["category", "product_id"], [desc("dt"), desc("hour")]
    )
    prices = materialize(
        latest.selectExpr(
            "category",
            "nullif(lower(trim(brand_name)), '') AS brand",
            "seller_id",
            "price",
        )
    )
    group_keys = ["category", "brand"]
    stats = prices.groupBy(*group_keys).agg(
        count("*").alias("products"), count_distinct("seller_id").alias("sellers")
    )
    return (
        join_null_safe(
            stats, exact_median(prices, group_keys, "price", "median_price"), group_keys
        )
        .join(exact_median(prices, "category", "price", "category_median"), "category")
        .withColumn("relative_price", col("median_price") / col("category_median"))
        .drop("category_median")
    )


def count_listings_per_period(
    listings: DataFrame, grains: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Count listings per grain for every period starting in [start, end), including empty ones."""
    spine = reduce(
        DataFrame.unionByName,
        (
            period_spine(listings.sparkSession, grain, start, end).withColumn(
                "grain", lit(grain)
            )
            for grain in grains
        ),
    )
    run_counts = listings.groupBy("dt", "hour").count()
    ts = dates.at_hour("dt", "hour")
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_number(grain, start, ts).alias("period_no"),
        )
        for grain in grains
    ]
    period_counts = (
        run_counts.select("count", inline(array(*periods)))
        .groupBy("grain", "period_no")
        .agg(F.sum("count").alias("listings"))
    )
    return spine.join(period_counts, ["grain", "period_no"], "left").selectExpr(
        "grain",
        "int(period_no) AS period_no",
        "period_start",
        "coalesce(listings, 0) AS listings",
    )
