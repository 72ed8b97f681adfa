"""Approximate distinct counts and quantiles that shuffle only mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from pricetrail.functions import dates
from pricetrail.functions.numbers import total

# 2^14 HyperLogLog registers give a standard error of 0.8 %.
_REGISTER_BITS = 14

# Bounds a quantile's rank error to 0.1 % of the group size.
_QUANTILE_ACCURACY = 1_000

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def estimate_distinct_counts(listings: DataFrame) -> DataFrame:
    """Count listings and estimate distinct products and sellers per category and month.

    A null grouping column marks a total. Totals are merged from the finest-grained sketches,
    which avoids expanding the input rows for each grouping set.
    """
    sketches = (
        listings.filter("product_id IS NOT NULL")
        .groupBy("category", dates.format_month("dt").alias("month"))
        .agg(
            count("*").alias("listings"),
            hll_sketch_agg("product_id", _REGISTER_BITS).alias("products"),
            hll_sketch_agg("seller_id", _REGISTER_BITS).alias("sellers"),
        )
    )
    agg_exprs = [
        total("listings").alias("listings"),
        *(
            hll_sketch_estimate(hll_union_agg(c)).alias(c)
            for c in ("products", "sellers")
        ),
    ]
    group_columns = ("category", "month")
    grouped = sketches.groupingSets(
        [group_columns, ("category",), ("month",)], *group_columns
    )
    return grouped.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def estimate_weekly_price_quantiles(listings: DataFrame) -> DataFrame:
    """Count positive prices and estimate their quantiles per category and week."""
    estimates = percentile_approx("price", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        listings.filter("price > 0")
        .groupBy("category", dates.first_day("week", "dt").alias("week_start"))
        .agg(
            count("*").alias("listings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
