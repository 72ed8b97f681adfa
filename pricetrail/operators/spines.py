"""Gap-free number series and date spines."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.functions import dates
from pricetrail.functions.numbers import floor_divide

_NUMBERS_PER_TASK = 1_000_000


def number_series(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with a `number` column from 1 to `count`, inclusive."""
    if count < 1:
        raise ValueError("a series needs at least one element")
    return spark.range(1, count + 1, numPartitions=1 + count // _NUMBERS_PER_TASK).toDF(
        "number"
    )


def period_spine(
    spark: SparkSession, grain: str, start: datetime, end: datetime
) -> DataFrame:
    """Return `period_no` (1-based) and `period_start` for each period starting before `end`.

    Periods are whole units counted from `start`, so weeks may not align with calendar weeks.
    """
    dates.validate_unit(grain)
    if end <= start:
        raise ValueError(f"no {grain} begins from {start} and before {end}")
    if grain in dates.MONTHS_PER_UNIT:
        max_offset = (
            (end.year - start.year) * 12 + end.month - start.month
        ) // dates.MONTHS_PER_UNIT[grain]
    else:
        max_offset = (end - start) // timedelta(
            microseconds=dates.MICROSECONDS_PER_UNIT[grain]
        )
    periods = number_series(spark, max_offset + 1).select(
        col("number").alias("period_no"),
        dates.add(grain, col("number") - 1, dates.timestamp_ntz_literal(start)).alias(
            "period_start"
        ),
    )
    return periods.filter(col("period_start") < dates.timestamp_ntz_literal(end))


def period_number(grain: str, start: datetime, timestamp: Column) -> Column:
    """Return the number of the period containing `timestamp`, for equi-joining to a spine."""
    dates.validate_unit(grain)
    origin = dates.timestamp_ntz_literal(start)
    if grain in dates.MONTHS_PER_UNIT:
        months = dates.count_boundaries_between("month", origin, timestamp)
        whole_months = months - (dates.add("month", months, origin) > timestamp).cast(
            "int"
        )
        return floor_divide(whole_months, dates.MONTHS_PER_UNIT[grain]) + 1
    elapsed_micros = dates.epoch_microseconds(timestamp) - dates.epoch_microseconds(
        origin
    )
    return floor_divide(elapsed_micros, dates.MICROSECONDS_PER_UNIT[grain]) + 1
