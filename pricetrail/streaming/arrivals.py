"""Track the lag between crawl time and feed arrival, aggregated by arrival hour.

A redelivered update keeps its original arrival time, so it is deduplicated against that day's
stored updates no matter how late its file arrives. Late updates are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from pricetrail.functions import dates
from pricetrail.sources.lake import Lake
from pricetrail.streaming.batches import append_new_records, follow

ARRIVALS = "feed_arrivals"
ARRIVAL_HOURS = "feed_arrival_hours"


def track_lag(lake: Lake, batch: DataFrame) -> None:
    """Append a micro-batch's new updates and their partial hourly lag aggregates."""
    arrivals = batch.select(
        "update_id",
        col("received_at").cast("date").alias("arrival_day"),
        dates.truncate("hour", "received_at").alias("hour_start"),
        dates.count_boundaries_between("second", "crawled_at", "received_at").alias(
            "lag"
        ),
    )
    arrivals_table = lake.table(ARRIVALS, partition_by="arrival_day")
    days = arrivals_table.partitions_of(arrivals)
    append_new_records(arrivals_table, arrivals.distinct(), "update_id", days)
    follow(
        lake.table(ARRIVAL_HOURS), arrivals_table, days, _partial_lag_aggregates
    ).consolidate(fold=_merge_lag_aggregates)


def read_hourly_lag(lake: Lake) -> DataFrame:
    """Return the update count and the mean and maximum lag in seconds for each arrival hour."""
    mean_lag = try_divide("lag_seconds", "timed").alias("mean_lag_seconds")
    hourly_df = _merge_lag_aggregates(lake.table(ARRIVAL_HOURS).read())
    return hourly_df.select("hour_start", "updates", mean_lag, "max_lag_seconds")


def _partial_lag_aggregates(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("hour_start").agg(
        count("*").alias("updates"),
        count("lag").alias("timed"),
        F.sum("lag").alias("lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def _merge_lag_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("updates", "timed", "lag_seconds"))
    max_lag = F.max("max_lag_seconds").alias("max_lag_seconds")
    return partial_aggregates.groupBy("hour_start").agg(*sums, max_lag)
