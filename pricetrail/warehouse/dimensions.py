"""The five dimensions of the star schema."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    isnull,
    month,
    weekday,
    weekofyear,
    when,
)

from pricetrail.concurrency import run_together
from pricetrail.functions import dates
from pricetrail.functions.keys import surrogate_key
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.operators.picks import first_per_key
from pricetrail.operators.spines import period_spine

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2035, 12, 31)

# Dimensions of the form <entity>_key, <entity>_id, <entity>_name.
LOOKUPS = ("brand", "seller", "category")


def in_calendar(date_col: str) -> Column:
    """Check whether a date is in the date dimension. It has no gaps, so no join is needed."""
    return col(date_col).between(CALENDAR_START, CALENDAR_END)


def date_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per day with its key, date (ngay), ISO week (tuan), month (thang), weekday."""
    start = datetime.combine(CALENDAR_START, time.min)
    end = datetime.combine(CALENDAR_END + timedelta(days=1), time.min)
    day = col("period_start").cast("date")
    return period_spine(spark, "day", start, end).select(
        dates.date_key(day).alias("date_key"),
        day.alias("ngay"),
        weekofyear(day).alias("tuan"),
        month(day).alias("thang"),
        (weekday(day) + 1).alias("dow"),
    )


def extract_name_observations(
    staged: DataFrame, entities: Sequence[str] = LOOKUPS
) -> DataFrame:
    """Unpivot brand, seller or category columns into `entity`, `id`, `name`, `crawled_at` rows."""
    stack_args = ", ".join(
        f"'{entity}', {entity}_id, {entity}_name" for entity in entities
    )
    stack_expr = f"stack({len(entities)}, {stack_args}) AS (entity, id, name)"
    return staged.selectExpr(stack_expr, "crawled_at").filter("id IS NOT NULL")


def get_latest_names(observations: DataFrame) -> DataFrame:
    """Return the latest name observation for each entity and id.

    Null timestamps rank as latest, and ties are broken by ascending name. A hash aggregate
    deduplicates the observations first, which avoids sorting the listings and prevents skew from
    sellers with a large share of them.
    """
    last_seen = when(count("crawled_at") == count("*"), F.max("crawled_at"))
    names = observations.groupBy("entity", "id", "name").agg(
        last_seen.alias("crawled_at")
    )
    order = [desc_nulls_first("crawled_at"), asc_nulls_last("name")]
    return first_per_key(names, ["entity", "id"], order)


def as_lookup(names: DataFrame, entity: str) -> DataFrame:
    """Build one entity's dimension from the output of `get_latest_names`."""
    return names.filter(col("entity") == entity).select(
        surrogate_key("id").alias(f"{entity}_key"),
        col("id").alias(f"{entity}_id"),
        col("name").alias(f"{entity}_name"),
    )


def lookup_dimension(staged: DataFrame, entity: str) -> DataFrame:
    """Build one row per brand, seller or category id, with its surrogate key and latest name."""
    return as_lookup(
        get_latest_names(extract_name_observations(staged, [entity])), entity
    )


def lookup_keys(staged: DataFrame, entity: str) -> DataFrame:
    """Return the surrogate keys and ids of `lookup_dimension`, reading only the id column."""
    ids = staged.select(f"{entity}_id").dropna().distinct()
    return ids.withColumn(f"{entity}_key", surrogate_key(f"{entity}_id"))


def product_dimension(history: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Build one row per product version, left-joined to `lookups` (keyed by entity).

    The seller and brand dimensions grow with the shop, so Spark decides whether to broadcast them
    based on their size.
    """
    skew_checks = [partial(crowded_keys, history, f"{entity}_id") for entity in LOOKUPS]
    joined = history
    for entity, skewed_keys in zip(
        LOOKUPS, run_together(history.sparkSession, skew_checks)
    ):
        keys = lookups[entity].select(f"{entity}_id", f"{entity}_key")
        joined = join_lookup(joined, keys, f"{entity}_id", skewed_keys, "left")
    return joined.select(
        surrogate_key("scd_id").alias("product_key"),
        "product_id",
        "name",
        "brand_key",
        "seller_key",
        "category_key",
        "url_key",
        "url",
        "is_authentic",
        "thumbnail_url",
        col("valid_from").cast("date"),
        col("valid_to").cast("date"),
        isnull("valid_to").alias("is_current"),
    )
