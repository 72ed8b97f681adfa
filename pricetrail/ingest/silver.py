"""Parse Bronze into typed Silver listings, deduplicated by product within each partition."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from pricetrail.errors import NoDataError
from pricetrail.functions.numbers import total
from pricetrail.functions.strict_json import with_json_object
from pricetrail.operators.picks import deduplicate_by_key
from pricetrail.sources import layers
from pricetrail.sources.lake import Lake
from pricetrail.sources.schemas import PARTITION_COLUMNS, LISTING, SILVER

log = logging.getLogger(__name__)

SHOP_URL = "https://shop.example/"

# Badge code the shop uses to mark a product as authentic.
AUTHENTIC_BADGE = "authentic_brand"

# SQL expressions for Silver columns that are not copied from a listing field of the same name.
_DERIVED_COLUMNS = {
    "product_id": "listing.id",
    "url": "concat(shop_url, listing.url_key, '-p', string(listing.id), '.html')",
    # The listing service sends a list price of 0 when the original price applies.
    "list_price": "coalesce(nullif(listing.list_price, 0), listing.original_price, 0)",
    "quantity_sold": "listing.quantity_sold.value",
    # These two fields are only available on the product detail page.
    "brand_id": "bigint(NULL)",
    "seller_name": "string(NULL)",
    "category_id": "listing._category_id",
    "primary_category_name": "listing.visible_impression_info.amplitude.primary_category_name",
    "is_authentic": f"array_contains(listing.badges_new.code, '{AUTHENTIC_BADGE}') IS TRUE",
    "badge_count": "coalesce(array_size(listing.badges_new), 0)",
    "page": "listing._page",
    "crawled_at": "listing._crawled_at",
    **{column: column for column in PARTITION_COLUMNS},
}


@dataclass(frozen=True)
class SilverReport:
    """Row counts for a Bronze-to-Silver run."""

    bronze_rows: int = 0
    corrupt_rows: int = 0
    silver_rows: int = 0

    @property
    def duplicates_removed(self) -> int:
        """Number of valid rows dropped as duplicates of the same product and partition."""
        return self.bronze_rows - self.corrupt_rows - self.silver_rows


def parse_listings(bronze_df: DataFrame, shop_url: str = SHOP_URL) -> DataFrame:
    """Parse lines into Silver columns. `corrupt` rows have only partition values and defaults."""
    parsed_df = with_json_object(bronze_df, "listing", "line", LISTING)
    columns = [
        f"{_DERIVED_COLUMNS.get(name, f'listing.{name}')} AS {name}"
        for name in SILVER.names
    ]
    return parsed_df.withColumn("shop_url", lit(shop_url)).selectExpr(
        *columns, "listing IS NULL AS corrupt"
    )


def write_silver_partitions(
    bronze_df: DataFrame, silver_path: str, shop_url: str = SHOP_URL
) -> SilverReport:
    """Overwrite the Silver partitions that have at least one valid listing in the input.

    Rows are deduplicated by product and partition, keeping the lowest page. The input is read
    once: corrupt lines are carried through as one count row per partition, and all metrics are
    observed in the write stage, where task retries cannot double-count.
    """
    dedup_key = [*PARTITION_COLUMNS, "corrupt", "product_id"]
    deduplicated_df = deduplicate_by_key(
        parse_listings(bronze_df, shop_url), dedup_key, "page", copies="lines"
    )
    observation = Observation()
    observed_df = layers.by_folder(deduplicated_df).observe(
        observation,
        total("lines").alias("bronze_rows"),
        total(when(col("corrupt"), col("lines"))).alias("corrupt_rows"),
        count_if(~col("corrupt")).alias("silver_rows"),
    )
    layers.write_silver(observed_df.filter("NOT corrupt"), silver_path)
    report = SilverReport(**observation.get)
    log.info("%s, %d duplicates removed", report, report.duplicates_removed)
    return report


def build_silver(lake: Lake, day: str = "*", shop_url: str = SHOP_URL) -> SilverReport:
    """Build Silver from one or all Bronze days. Empty input raises `NoDataError` before writing."""
    bronze_df = layers.read_bronze(lake.spark, lake.bronze, day)
    if bronze_df.isEmpty():
        raise NoDataError(f"Bronze has no lines for day {day}")
    return write_silver_partitions(
        layers.repartition_large_files(bronze_df), lake.silver, shop_url
    )
