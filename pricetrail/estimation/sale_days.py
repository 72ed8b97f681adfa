"""Point-in-time identification of shop-wide sale days, without look-ahead bias."""

from collections.abc import Collection
from datetime import date, timedelta
from itertools import count
from statistics import median, median_high

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

# Minimum margin by which a day's mean discount must exceed the running median to count as a sale.
SALE_DISCOUNT_MARGIN = 0.04


def is_sale_day(date_column: str, sale_days: Collection[date]) -> Column:
    """Check whether the value of `date_column` is in `sale_days`."""
    return col(date_column).isin(sorted(sale_days))


def get_announced_sale_days(
    calendar: DataFrame, as_of: date, end_date: date
) -> set[date]:
    """Return the sale days through `end_date` that were announced on or before `as_of`."""
    announced = calendar.filter(col("announced_on") <= as_of)
    clipped = announced.withColumn("last_day", least("last_day", lit(end_date)))
    days = clipped.filter("first_day <= last_day").select(
        explode(sequence("first_day", "last_day"))
    )
    return {day for (day,) in days.distinct().collect()}


def detect_sale_days(day_prices: DataFrame) -> set[date]:
    """Return the days whose shop-wide mean discount is well above the running median."""
    mean_discount = expr("avg(IF(list_price > price, 1 - price / list_price, 0))")
    daily_means = sorted(day_prices.groupBy("dt").agg(mean_discount).collect())
    discounts = [mean for _, mean in daily_means]
    return {
        day
        for num_days, (day, mean) in enumerate(daily_means, start=1)
        if mean >= median(discounts[:num_days]) + SALE_DISCOUNT_MARGIN
    }


def predict_continuing_sale_days(
    sale_days: Collection[date], cutoff: date
) -> set[date]:
    """Predict the remaining days of each sale from its observed start date.

    The typical duration is estimated from sales that ended before the training `cutoff`.
    """
    durations = {
        start: next(
            days for days in count() if start + timedelta(days) not in sale_days
        )
        for start in sale_days
        if start - timedelta(1) not in sale_days
    }
    past_durations = [
        days for start, days in durations.items() if start + timedelta(days) < cutoff
    ]
    median_duration = median_high(past_durations or [1])
    return {
        start + timedelta(days)
        for start in durations
        for days in range(1, median_duration)
    }
