"""Staging models: typed raw listings and the deduplicated readings used by facts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from pricetrail.functions.casts import strict_cast
from pricetrail.operators.picks import first_per_key, first_per_period

# Columns cast in staging. Casting crawled_at drops its UTC offset without applying it.
STAGED_TYPES = {
    "quantity_sold": "int",
    "crawled_at": "timestamp_ntz",
    "dt": "date",
    "hour": "int",
}
STAGED_NAMES = {"primary_category_name": "category_name", "category": "category_slug"}

READING_KEY = ("product_id", "dt", "hour")

# Measures recorded by each crawl, as opposed to descriptive product attributes.
MEASURES = (
    "price",
    "list_price",
    "discount",
    "discount_rate",
    "rating_average",
    "review_count",
    "quantity_sold",
    "inventory_status",
    "badge_count",
    "page",
)


def staged_listings(raw: DataFrame) -> DataFrame:
    """Cast and rename raw listing columns to the warehouse schema, failing on invalid casts."""
    typed = raw.withColumns(
        {name: strict_cast(name, dtype) for name, dtype in STAGED_TYPES.items()}
    )
    return typed.withColumnsRenamed(STAGED_NAMES)


def price_readings(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per product and crawl run, keeping the lowest `category_slug`."""
    deduplicated = first_per_key(staged, READING_KEY, ["category_slug"])
    return deduplicated.select(*READING_KEY, *MEASURES, "crawled_at")


def readings_by_product(staged: DataFrame) -> DataFrame:
    """Return price readings with a non-null product id, partitioned by product for fact builds."""
    valid_listings = staged.filter("product_id IS NOT NULL")
    deduplicated = first_per_period(
        valid_listings, "product_id", ["dt", "hour"], ["category_slug"]
    )
    return deduplicated.select(*READING_KEY, *MEASURES, "crawled_at")


def publish_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Register both staging models as temporary views and return them keyed by name."""
    staged = staged_listings(raw)
    views = {"stg_listings": staged, "stg_price_readings": price_readings(staged)}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def product_readings(listings: DataFrame) -> DataFrame:
    """Deduplicate Silver to one row per non-null product id and crawl run.

    `dt` is cast to a date and `hour` to an integer. Each product has at most 24 rows per day,
    however many categories list it, so downstream per-product windows are bounded by the date
    range and need no additional shuffle.
    """
    valid_listings = _filter_known_products(listings)
    return first_per_period(valid_listings, "product_id", ["dt", "hour"], ["category"])


def day_prices(listings: DataFrame) -> DataFrame:
    """Return the last listing with a positive price for each non-null product id and day."""
    priced = _filter_known_products(listings).filter("price > 0")
    return first_per_period(priced, "product_id", "dt", [desc("hour"), "category"])


def _filter_known_products(listings: DataFrame) -> DataFrame:
    valid_listings = listings.filter("product_id IS NOT NULL")
    return valid_listings.withColumns(
        {"dt": col("dt").cast("date"), "hour": col("hour").cast("int")}
    )
