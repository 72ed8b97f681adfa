"""Diagnostic audits that explain gaps in the data without failing the run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode,
    sequence,
    when,
)

from pricetrail.functions.numbers import total
from pricetrail.history.products import with_previous_version
from pricetrail.operators.joins import join_valid_version
from pricetrail.warehouse.dimensions import CALENDAR_START, in_calendar


def audit_history_integrity(history_df: DataFrame) -> DataFrame:
    """Count versions, gaps and overlaps per product, and flag whether its history is valid."""
    count_conditions = {
        "open_versions": "valid_to IS NULL",
        "same_day_versions": "date(valid_from) = date(valid_to)",
        "gap_count": "previous.valid_to < valid_from",
        "overlap_count": "previous IS NOT NULL AND (previous.valid_to > valid_from) IS NOT FALSE",
    }
    product_stats_df = (
        with_previous_version(history_df, ["valid_to"])
        .groupBy("product_id")
        .agg(
            count("*").alias("versions"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    is_valid = "product_id IS NOT NULL AND open_versions = 1 AND gap_count = 0 AND overlap_count = 0"
    return product_stats_df.withColumn("sound", expr(is_valid))


def audit_fact_coverage(listings_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count daily listings and readings, and the readings excluded from the price fact by reason."""
    day = col("dt").cast("date").alias("dt")
    # Encode each day's hours as a bitmask to avoid a distinct count.
    hour_bitmask = bit_or(expr("shiftleft(1, int(hour))"))
    product_days_df = listings_df.groupBy("product_id", day).agg(
        count("*").alias("listings"), bit_count(hour_bitmask).alias("readings")
    )
    joined_df = join_valid_version(
        product_days_df, history_df, "product_id", "dt", "scd_id", "left"
    )
    coverage_df = joined_df.groupBy(*product_days_df.columns).agg(
        count("scd_id").alias("versions")
    )
    coverage_status = (
        when(isnull("product_id"), "no_product_id")
        .when(~in_calendar("dt"), "outside_calendar")
        .when(col("versions") == 0, "no_version")
        .otherwise("in_fact")
    )
    return coverage_df.groupBy("dt").agg(
        F.sum("listings").alias("listings"),
        F.sum("readings").alias("readings"),
        *(
            total(when(coverage_status == status, col("readings"))).alias(status)
            for status in ("no_product_id", "outside_calendar", "no_version", "in_fact")
        ),
    )


def audit_zero_prices(listings_df: DataFrame) -> DataFrame:
    """Count valid prices, stock-outs and suspected crawl errors per day and category.

    A price of 0 means out of stock, unless the listing is marked available, which suggests an error.
    """
    is_priced = col("price") > 0
    grouped = listings_df.groupBy(col("dt").cast("date").alias("dt"), "category")
    return grouped.agg(
        count_if(is_priced).alias("priced"),
        expr("count_if(price = 0 AND inventory_status != 'available')").alias(
            "out_of_stock"
        ),
        expr("count_if(price = 0 AND inventory_status = 'available')").alias("suspect"),
        expr(
            "count_if(price IS NULL OR price < 0 OR (price = 0 AND inventory_status IS NULL))"
        ).alias("unclear"),
        avg(when(is_priced, col("price"))).alias("avg_price"),
    )


def build_crawl_calendar(listings_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Build a date spine per expected category, with crawl counts and the last crawl date.

    Dates before `CALENDAR_START` come from clock errors and are excluded from the date range.
    """
    grouped_by_run = listings_df.filter(col("dt") >= str(CALENDAR_START)).groupBy(
        "dt", "hour", "category"
    )
    daily_crawls_df = (
        grouped_by_run.count()
        .groupBy(col("dt").cast("date").alias("dt"), "category")
        .agg(count("*").alias("runs"), F.sum("count").alias("listings"))
    )
    date_range = daily_crawls_df.agg(sequence(F.min("dt"), F.max("dt"))).scalar()
    spine_df = (
        categories_df.select("category")
        .distinct()
        .withColumn("days", date_range)
        .select("category", posexplode("days").alias("offset", "dt"))
    )
    running_window = Window.partitionBy("category").orderBy("dt")
    return (
        spine_df.join(daily_crawls_df, ["dt", "category"], "left")
        .fillna(0, ["runs", "listings"])
        .select(
            "dt",
            "category",
            (col("offset") + 1).alias("day_number"),
            "runs",
            "listings",
            (col("listings") == 0).alias("missed"),
            F.max(when(col("listings") > 0, col("dt")))
            .over(running_window)
            .alias("last_crawled"),
        )
    )
