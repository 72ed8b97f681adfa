"""Migrate Silver rows with an incorrect `dt` to the partition of their local crawl date.

Only the source and target partitions of those rows are rewritten. Because a migration can drop
rows, it never deletes files: replaced partitions are backed up for comparison or manual rollback.

    <lake>/migrations/<id>/corrected   new partitions, staged until they are moved into Silver
    <lake>/migrations/<id>/replaced    backup of the original partitions
"""

import json
import logging
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, rank

from pricetrail.functions import dates
from pricetrail.functions.numbers import total
from pricetrail.sources import files, layers
from pricetrail.sources.folders import scan_partitions
from pricetrail.sources.lake import Lake
from pricetrail.sources.schemas import PARTITION_COLUMNS, SILVER, STRING, extend_schema
from pricetrail.sources.scratch import briefly_materialized

log = logging.getLogger(__name__)

_MOVE_KEY = [*PARTITION_COLUMNS, "true_dt"]


@dataclass(frozen=True)
class RelabelReport:
    """Counts of rows moved to another date and rows dropped in favor of a later crawl."""

    moved: int
    dropped: int


def plan_moves(listings_df: DataFrame) -> DataFrame:
    """Return the row count (`rows`) and a `kept` flag for each source partition and `true_dt`.

    When several source dates map to one target partition, the most recently crawled one is kept.
    Null timestamps rank last, and ties go to the later `dt`. Rows are pre-aggregated by crawl
    time, so the size of the plan is on the order of the partition count.
    """
    crawl_counts_df = listings_df.groupBy(*PARTITION_COLUMNS, "crawled_at").count()
    target_window = Window.partitionBy("true_dt", "hour", "category")
    return (
        crawl_counts_df.withColumn("true_dt", _actual_crawl_date())
        .groupBy(*_MOVE_KEY)
        .agg(
            F.max(dates.parse_utc_timestamp("crawled_at")).alias("latest"),
            F.sum("count").alias("rows"),
        )
        .withColumn(
            "kept", rank().over(target_window.orderBy(desc("latest"), desc("dt"))) == 1
        )
    )


def migrate_silver(lake: Lake) -> RelabelReport:
    """Correct the date partition of all Silver rows, resuming any interrupted migration first."""
    for migration_id in files.list_names(lake.spark, lake.migrations):
        _swap_partitions(lake, f"{lake.migrations}/{migration_id}")

    with briefly_materialized(
        plan_moves(layers.read_silver(lake.spark, lake.silver))
    ) as moves_df:
        moved_rows = expr("IF(kept AND dt != true_dt, rows, 0)")
        report = RelabelReport(
            *moves_df.agg(total(moved_rows), total(expr("IF(kept, 0, rows)"))).first()
        )
        if affected_partitions := _find_affected_partitions(lake, moves_df):
            migration_dir = f"{lake.migrations}/{uuid4().hex}"
            corrected_df = _build_relabeled_rows(lake, affected_partitions, moves_df)
            layers.write_silver(corrected_df, f"{migration_dir}/corrected", "old_dt")
            files.create_text(
                lake.spark,
                f"{migration_dir}/affected.json",
                json.dumps(affected_partitions),
            )
            _swap_partitions(lake, migration_dir)
    log.info("%s", report)
    return report


def read_migrated(lake: Lake) -> DataFrame:
    """Read Silver with `old_dt`, each row's `dt` before its partition was last migrated."""
    day_partitions = layers.list_day_partitions(lake.spark, lake.silver)
    listings_df = scan_partitions(
        lake.spark, lake.silver, day_partitions, extend_schema(SILVER, old_dt=STRING)
    )
    return listings_df.withColumn("old_dt", coalesce("old_dt", "dt"))


def _actual_crawl_date() -> Column:
    crawl_date = dates.utc_to_shop_time(dates.parse_utc_timestamp("crawled_at")).cast(
        "date"
    )
    return coalesce(crawl_date.cast("string"), "dt")


def _find_affected_partitions(lake: Lake, moves_df: DataFrame) -> list[str]:
    misdated_df = moves_df.filter("dt != true_dt")
    affected_df = misdated_df.selectExpr(
        "explode(array(dt, true_dt))", "hour", "category"
    )
    affected_keys = {
        (f"dt={day}/hour={hour}", f"category={name}")
        for day, hour, name in affected_df.collect()
    }
    return [
        f"{hour_dir}/{name}"
        for hour_dir in sorted({hour_dir for hour_dir, _ in affected_keys})
        for name in files.list_names(lake.spark, f"{lake.silver}/{hour_dir}")
        if (hour_dir, unquote(name)) in affected_keys
    ]


def _build_relabeled_rows(
    lake: Lake, affected_partitions: list[str], moves_df: DataFrame
) -> DataFrame:
    paths = [f"{lake.silver}/{partition}" for partition in affected_partitions]
    listings_df = scan_partitions(lake.spark, lake.silver, paths, SILVER)
    retained_df = listings_df.withColumn("true_dt", _actual_crawl_date()).join(
        moves_df.filter("kept"), _MOVE_KEY, "left_semi"
    )
    return layers.by_folder(
        retained_df.withColumns({"old_dt": col("dt"), "dt": col("true_dt")})
    )


def _swap_partitions(lake: Lake, migration_dir: str) -> None:
    """Back up the affected partitions, then move the corrected ones into Silver. Idempotent."""
    spark = lake.spark
    markers = files.list_names(lake.spark, migration_dir)
    if "affected.json" not in markers or "done" in markers:
        return
    if "set_aside" not in markers:
        for partition in json.loads(
            files.read_text(spark, f"{migration_dir}/affected.json")
        ):
            if files.exists(spark, f"{lake.silver}/{partition}"):
                files.move(
                    spark,
                    f"{lake.silver}/{partition}",
                    f"{migration_dir}/replaced/{partition}",
                )
        files.create_text(spark, f"{migration_dir}/set_aside", "")

    staged_partitions = [""]
    for column in PARTITION_COLUMNS:
        staged_partitions = [
            f"{parent}/{name}"
            for parent in staged_partitions
            for name in files.list_names(
                spark, f"{migration_dir}/corrected{parent}", f"{column}=*"
            )
        ]
    for partition in staged_partitions:
        files.move(
            spark, f"{migration_dir}/corrected{partition}", f"{lake.silver}{partition}"
        )
    files.create_text(spark, f"{migration_dir}/done", "")
