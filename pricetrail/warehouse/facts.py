"""The two price fact tables. Each row references the product version valid on its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag

from pricetrail.functions.dates import date_key
from pricetrail.functions.keys import surrogate_key
from pricetrail.operators.joins import join_valid_version
from pricetrail.warehouse.dimensions import in_calendar
from pricetrail.warehouse.staging import MEASURES

GRAIN = ("date_key", "hour", "product_key")

_PRICE_CHANGED = "price != old_price"


def with_dimension_keys(
    readings: DataFrame, history: DataFrame, *attributes: str
) -> DataFrame:
    """Add date and product keys, dropping readings with no matching date or product version.

    `attributes` lists additional columns to select from the product version.
    """
    versions = history.withColumn("product_key", surrogate_key("scd_id"))
    dated = readings.filter(in_calendar("dt")).withColumn("date_key", date_key("dt"))
    return join_valid_version(
        dated, versions, "product_id", "dt", ["product_key", *attributes]
    )


def with_old_price(readings: DataFrame) -> DataFrame:
    """Add `old_price` from each product's previous reading, dropping null product ids.

    The window holds one row per crawl run, and the downstream version join reuses its partitioning.
    """
    product_window = Window.partitionBy("product_id").orderBy("dt", "hour")
    valid_readings = readings.filter("product_id IS NOT NULL")
    return valid_readings.withColumn("old_price", lag("price").over(product_window))


def price_changes(readings: DataFrame) -> DataFrame:
    """Return the readings whose price differs from `old_price`.

    A null price on either side does not count as a change, and the lag does not skip nulls.
    """
    return with_old_price(readings).filter(_PRICE_CHANGED)


def fact_rows(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Build the shared input for both fact tables: readings with dimension keys and `old_price`."""
    return with_dimension_keys(with_old_price(readings), history)


def as_daily_fact(keyed_readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the daily fact columns, with one row per observed price."""
    return keyed_readings.select(*GRAIN, *MEASURES, *extra_columns)


def as_change_fact(keyed_readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per price change, with the old (price_cu) and new (price_moi) prices.

    The grain matches the daily fact table, so each change can be joined to its reading.
    """
    return keyed_readings.filter(_PRICE_CHANGED).select(
        *GRAIN,
        col("crawled_at").alias("changed_at"),
        col("old_price").alias("price_cu"),
        col("price").alias("price_moi"),
        *extra_columns,
    )


def daily_price_fact(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Build only the daily price fact table."""
    return as_daily_fact(with_dimension_keys(readings, history))


def price_change_fact(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Build only the price change fact table."""
    return as_change_fact(fact_rows(readings, history))
