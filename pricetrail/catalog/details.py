"""Transforms for product detail pages, which provide attributes missing from listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, size, trim, when

from pricetrail.functions import arrays, dates
from pricetrail.functions.casts import safe_cast
from pricetrail.operators.joins import join_in_tiles
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.operators.sequences import join_as_of
from pricetrail.warehouse.staging import READING_KEY, product_readings


def enrich_readings(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich readings with brand, seller and list price from the latest page as of crawl time."""
    readings = product_readings(listings).select(
        *READING_KEY, dates.parse_utc_timestamp("crawled_at").alias("read_at")
    )
    pages = details.selectExpr(
        "product_id",
        "fetched_at",
        "fetch_id",
        "brand.id AS brand_id",
        "brand.name AS brand_name",
        "current_seller.name AS seller_name",
        "list_price AS detail_list_price",
    )
    # Readings per product are bounded by the date range; fetches are unbounded and may be skewed.
    skewed_keys = crowded_keys(details, "product_id")
    enriched = join_as_of(
        readings, pages, "product_id", "read_at", "fetched_at", "fetch_id", skewed_keys
    )
    return enriched.drop("read_at", "fetched_at")


def get_fetch_backlog(
    listings: DataFrame, history: DataFrame, details: DataFrame
) -> DataFrame:
    """Return listed products whose detail page is 'never_fetched' or 'outdated'.

    A page is outdated if any version other than the product's first starts after the last fetch.
    """
    listed_ids = (
        listings.filter("product_id IS NOT NULL").select("product_id").distinct()
    )
    last_fetches = details.groupBy("product_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    changed_at = when(count("*") > 1, F.max("valid_from"))
    last_changes = history.groupBy("product_id").agg(changed_at.alias("changed_at"))
    stale_fetches = last_fetches.join(last_changes, "product_id").filter(
        "changed_at > fetched_at"
    )
    never_fetched = listed_ids.subtract(last_fetches.select("product_id"))
    outdated = listed_ids.intersect(stale_fetches.select("product_id"))
    return never_fetched.withColumn("reason", lit("never_fetched")).unionByName(
        outdated.withColumn("reason", lit("outdated"))
    )


def parse_specifications(details: DataFrame) -> DataFrame:
    """Explode specifications to one row per attribute and safely cast the value to each type."""
    groups = details.select("fetch_id", posexplode("specifications.attributes"))
    attributes = groups.select(
        "fetch_id",
        (col("pos") + 1).alias("group_no"),
        posexplode("col").alias("at", "pair"),
    )
    value = trim("pair.value")
    return attributes.select(
        "fetch_id",
        "group_no",
        (col("at") + 1).alias("attribute_no"),
        "pair.code",
        col("pair.value").alias("raw_value"),
        safe_cast(value, "bigint").alias("as_integer"),
        safe_cast(value, "double").alias("as_number"),
        safe_cast(value, "date").alias("as_date"),
        safe_cast(value, "boolean").alias("as_boolean"),
    )


def build_array_fields(details: DataFrame) -> DataFrame:
    """Build the full category path, perks and [price, list_price] arrays for each fetch."""
    category_path = arrays.append("breadcrumbs.name", "categories.name")
    return details.select(
        "fetch_id",
        category_path.alias("category_path"),
        size(category_path).alias("depth"),
        arrays.concat("benefits.text", "warranty_info.value").alias("perks"),
        arrays.construct("price", "list_price", element_type="bigint").alias(
            "price_pair"
        ),
    )


def derive_reporting_periods(details: DataFrame) -> DataFrame:
    """Derive period boundaries and two offset timestamps per fetch, in the shop's local time."""
    local_time = col("local_time")
    period_bounds = [
        bound_fn(unit, local_time).alias(f"{unit}_{suffix}")
        for unit in ("week", "month", "quarter")
        for suffix, bound_fn in (("start", dates.first_day), ("end", dates.last_day))
    ]
    return details.select(
        "fetch_id", dates.utc_to_shop_time("fetched_at").alias("local_time")
    ).select(
        "*",
        dates.truncate("hour", local_time).alias("hour_start"),
        *period_bounds,
        dates.last_day("year", local_time).alias("year_end"),
        dates.add("month", 2, local_time).alias("plus_two_months"),
        dates.add("hour", -36, local_time).alias("minus_36_hours"),
    )


def compute_version_ages(history: DataFrame, details: DataFrame) -> DataFrame:
    """Count the calendar boundaries, per time unit, between each version and fetch of a product."""
    age_cols = [
        dates.count_boundaries_between(unit, "valid_from", "fetched_at").alias(
            f"{unit}s"
        )
        for unit in dates.UNITS
    ]
    id_cols = ("scd_id", "fetch_id")
    return join_in_tiles(history, details, "product_id", id_cols).select(
        *id_cols, *age_cols
    )
