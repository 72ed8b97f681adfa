"""Catalog queries over exported tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.catalog import details, ranges
from pricetrail.operators.partitioning import ensure_min_parallelism
from pricetrail.sources.exports import read_listings, read_table, restore_csv
from pricetrail.sources.lake import Lake
from pricetrail.sources.seeds import load_csv_files

# Columns of the manually maintained seller CSV files, with the types downstream consumers rely on.
SELLER_TYPES = {
    "seller_id": "bigint",
    "seller_name": "string",
    "postal_code": "string",
    "joined_on": "date",
    "commission_rate": "double",
    "is_official": "boolean",
}


def listing_detail_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich readings with brand ids and seller names from detail pages as of crawl time."""
    return details.enrich_readings(
        read_listings(spark, tables_dir), _read_details(spark, tables_dir)
    )


def detail_fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the products whose detail page should be fetched next, with the reason."""
    history = read_table(spark, tables_dir, "product_history")
    listings = read_listings(spark, tables_dir)
    return details.get_fetch_backlog(
        listings, history, _read_details(spark, tables_dir)
    )


def specification_safe_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten specifications and cast their text to typed values where possible."""
    return details.parse_specifications(
        ensure_min_parallelism(_read_details(spark, tables_dir), "fetch_id")
    )


def detail_array_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract category paths, perk lists and price pairs from detail pages."""
    return details.build_array_fields(_read_details(spark, tables_dir))


def fetch_calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the local hour, week, month, quarter and year of each detail fetch."""
    return details.derive_reporting_periods(_read_details(spark, tables_dir))


def version_age_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the age of each product version at each detail fetch, in ten calendar units."""
    history = read_table(spark, tables_dir, "product_history")
    return details.compute_version_ages(history, _read_details(spark, tables_dir))


def product_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive labels, tokens and hashes from each product version's text columns."""
    return ranges.derive_text_fields(read_table(spark, tables_dir, "product_history"))


def seller_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each seller's assortment in one row."""
    return ranges.summarize_seller_assortments(read_listings(spark, tables_dir))


def catalog_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute product turnover per category between consecutive crawl days."""
    return ranges.compute_catalog_turnover(read_listings(spark, tables_dir))


def relisted_product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ids of relisted products so their price histories can be joined."""
    return ranges.group_relisted_products(read_listings(spark, tables_dir))


def seller_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the seller CSV files with the `SELLER_TYPES` schema, quarantining invalid rows."""
    lake = Lake.scratch(spark)
    csv_dir = f"{lake.root}/seller_files"
    restore_csv(
        read_table(spark, tables_dir, "seller_csv_lines"),
        ",".join(SELLER_TYPES),
        csv_dir,
    )
    load_csv_files(lake, "sellers", csv_dir, SELLER_TYPES)
    return lake.table("sellers").read()


def _read_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_details")
