"""Price impact of announced sale events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    max_by,
    min_by,
    sequence,
    when,
)

# Number of days before and after a sale to search for a comparison price.
COMPARISON_DAYS = 7


def compute_sale_impact(daily_prices: DataFrame, sale_calendar: DataFrame) -> DataFrame:
    """Count products whose price dropped, increased or recovered, per sale and category.

    A product's lowest sale price is compared with its last pre-sale and first post-sale price.
    Sales are exploded to one row per day, which allows an equi-join and lets the prices keep their
    partitioning by product. Overlapping sales are evaluated independently.
    """
    day, price, start, end = map(col, ("dt", "price", "first_day", "last_day"))
    date_range = sequence(
        date_sub(start, COMPARISON_DAYS), date_add(end, COMPARISON_DAYS)
    )
    sale_days = sale_calendar.filter("first_day <= last_day").withColumn(
        "dt", explode(date_range)
    )
    pre_sale_day = when(day < start, day)
    post_sale_day = when(day > end, day)
    product_prices = (
        daily_prices.join(sale_days, "dt")
        .groupBy("product_id", "sale_id")
        .agg(
            max_by("category", pre_sale_day).alias("category"),
            max_by(price, pre_sale_day).alias("before"),
            F.min(when(day.between(start, end), price)).alias("during"),
            min_by(price, post_sale_day).alias("after"),
        )
        .dropna(subset=["before", "during"])
    )
    return product_prices.groupBy("sale_id", "category").agg(
        count("*").alias("products"),
        expr("count_if(during < before)").alias("cheaper"),
        expr("count_if(during > before)").alias("dearer"),
        expr("avg(IF(during < before, (before - during) / before, NULL))").alias(
            "avg_cut"
        ),
        expr("count_if(during < before AND after >= before)").alias("restored"),
    )
