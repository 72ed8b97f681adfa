"""Quality gate between Bronze and Silver that rejects runs the shop throttled or blocked."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    when,
)

from pricetrail.errors import QualityGateError
from pricetrail.sources.lake import Lake
from pricetrail.sources.layers import read_bronze

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityGateThresholds:
    """Minimum row count and maximum number of empty categories for a run to pass."""

    min_rows: int = 5000
    max_empty_categories: int = 3


def evaluate_runs(
    lines: DataFrame,
    categories: DataFrame,
    thresholds: QualityGateThresholds = QualityGateThresholds(),
) -> DataFrame:
    """Return one quality gate result per run. Lines are counted, not parsed.

    Empty categories are found by comparing against the expected categories, because a category
    that returned no rows has no partition.
    """
    expected = categories.select("category", lit(True).alias("expected")).distinct()
    runs = (
        lines.groupBy("dt", "hour", "category")
        .count()
        .join(expected, "category", "left")
        .groupBy("dt", "hour")
        .agg(
            F.sum("count").alias("total_rows"),
            collect_set(when(col("expected"), col("category"))).alias("filled"),
        )
    )
    all_categories = categories.agg(collect_set("category")).scalar()
    empty_categories = col("empty")
    return (
        runs.withColumn("empty", sort_array(array_except(all_categories, "filled")))
        .select(
            "dt",
            "hour",
            "total_rows",
            size(empty_categories).cast("bigint").alias("empty_categories"),
            array_join(empty_categories, ",").alias("empty_names"),
            (col("total_rows") >= thresholds.min_rows).alias("enough_rows"),
            (size(empty_categories) <= thresholds.max_empty_categories).alias(
                "few_empty"
            ),
        )
        .withColumn("passed", col("enough_rows") & col("few_empty"))
    )


def require_complete_run(
    lake: Lake,
    day: str,
    hour: str,
    categories: DataFrame,
    thresholds: QualityGateThresholds = QualityGateThresholds(),
) -> Row:
    """Return one run's gate result, or raise `QualityGateError` with the reasons if it fails."""
    lines = read_bronze(lake.spark, lake.bronze, day).filter(col("hour") == hour)
    result = evaluate_runs(lines, categories, thresholds).first()
    if result is None:
        raise QualityGateError(f"Bronze has no lines for {day}, hour {hour}")
    summary = (
        f"run {day}, hour {hour}: {result.total_rows} lines (at least {thresholds.min_rows} needed), "
        f"{result.empty_categories} empty categories (at most {thresholds.max_empty_categories} "
        f"allowed): {result.empty_names or 'none'}"
    )
    if not result.passed:
        raise QualityGateError(summary)
    log.info(summary)
    return result
