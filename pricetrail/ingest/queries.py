"""Ingestion jobs that run on exported tables. Any writes go to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from pricetrail.ingest import (
    bronze_audits,
    compaction,
    crawls,
    gate,
    landing,
    relabel,
    silver,
)
from pricetrail.operators.partitioning import ensure_min_parallelism
from pricetrail.sources import layers
from pricetrail.sources.exports import (
    read_lines,
    read_listings,
    read_table,
    restore_bronze,
    restore_silver,
)
from pricetrail.sources.lake import Lake


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the fetched pages in Bronze and return a preview of the written listings."""
    lake = Lake.scratch(spark)
    responses = read_table(spark, tables_dir, "listing_pages")
    landing.land_pages(
        lake, responses, read_table(spark, tables_dir, "crawl_categories")
    )
    return landing.preview_landed_listings(layers.read_bronze(spark, lake.bronze))


def crawl_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report where and why each category's crawl stopped."""
    responses = read_table(spark, tables_dir, "listing_pages")
    return crawls.audit_crawls(
        responses, read_table(spark, tables_dir, "crawl_categories")
    )


def bronze_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each crawl run's Bronze data is complete enough to promote to Silver."""
    lake = Lake.scratch(spark)
    restore_bronze(lake, tables_dir)
    lines = layers.read_bronze(spark, lake.bronze)
    return gate.evaluate_runs(lines, read_table(spark, tables_dir, "crawl_categories"))


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver from all Bronze files: apply the schema, drop corrupt lines and deduplicate."""
    lake = Lake.scratch(spark)
    restore_bronze(lake, tables_dir)
    silver.build_silver(lake)
    return layers.read_silver(spark, lake.silver)


def silver_folder_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the existing Silver layer after new runs and reruns overwrite their partitions."""
    lake = Lake.scratch(spark)
    restore_bronze(lake, tables_dir)
    restore_silver(lake, tables_dir)
    silver.build_silver(lake)
    return layers.read_silver(spark, lake.silver).select(
        "product_id",
        "dt",
        "hour",
        "category",
        "name",
        "price",
        "list_price",
        "page",
        "crawled_at",
    )


def silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact every month of Silver into large files per category and read back the result."""
    lake = Lake.scratch(spark)
    restore_silver(lake, tables_dir)
    compaction.compact_month(lake)
    return compaction.read_compacted(lake)


def silver_compaction_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the compaction plan, assuming one source file per run and category."""
    return compaction.build_compaction_plan(
        read_listings(spark, tables_dir), concat("dt", "hour")
    )


def silver_date_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return Silver with `dt` corrected to the local crawl date and the original in `old_dt`."""
    lake = Lake.scratch(spark)
    restore_silver(lake, tables_dir)
    relabel.migrate_silver(lake)
    corrected = relabel.read_migrated(lake)
    return corrected.select(
        "product_id", "dt", "hour", "category", "old_dt", "crawled_at", "price"
    )


def bronze_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count corrupt, duplicate and retained Bronze lines, and quarantine the corrupt ones."""
    corrupt_lines = Lake.scratch(spark).rejects("corrupt_lines")
    return bronze_audits.audit_parsing(
        _read_lines_for_parsing(spark, tables_dir), corrupt_lines
    )


def bronze_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in Bronze for each day."""
    return bronze_audits.profile_json_fields(_read_lines_for_parsing(spark, tables_dir))


def bronze_reparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reparse the raw lines to recover seller type, flash-deal flag, badges and leaf category."""
    return bronze_audits.recover_dropped_fields(
        _read_lines_for_parsing(spark, tables_dir), "line_id"
    )


def _read_lines_for_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_lines(spark, tables_dir), "line_id")
