"""Source freshness checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pricetrail.functions import dates
from pricetrail.functions.columns import ColumnOrName


@dataclass(frozen=True)
class FreshnessSource:
    """A table or query result with its UTC load timestamp and freshness thresholds."""

    name: str
    rows: DataFrame
    loaded_at: ColumnOrName
    where: str | None = None
    warn_after: timedelta = timedelta(days=7)
    error_after: timedelta = timedelta(days=14)


def evaluate_freshness(
    sources: Sequence[FreshnessSource], checked_at: datetime
) -> DataFrame:
    """Return each source's latest load time, its age and a status of 'pass', 'warn' or 'error'.

    A source that has never been loaded gets the status 'error'.
    """
    return reduce(
        DataFrame.unionByName,
        (_evaluate_source(source, checked_at) for source in sources),
    )


def _evaluate_source(source: FreshnessSource, checked_at: datetime) -> DataFrame:
    df = source.rows.filter(source.where) if source.where else source.rows
    latest_df = df.agg(
        F.max(dates.to_wall_clock_time(source.loaded_at)).alias("max_loaded_at")
    )
    age = dates.count_boundaries_between(
        "second", "max_loaded_at", dates.timestamp_ntz_literal(checked_at)
    )
    freshness_df = latest_df.select(
        lit(source.name).alias("source_name"), "*", age.alias("age_seconds")
    )
    return freshness_df.withColumn(
        "status",
        when(col("age_seconds") <= source.warn_after.total_seconds(), "pass")
        .when(col("age_seconds") <= source.error_after.total_seconds(), "warn")
        .otherwise("error"),
    )
