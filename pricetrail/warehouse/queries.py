"""Queries that build each warehouse model from exported tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources.exports import read_listings, read_table, restore_silver
from pricetrail.sources.lake import Lake
from pricetrail.warehouse import dimensions, facts, raw, staging
from pricetrail.warehouse.publication import publish_catalog
from pricetrail.warehouse.star import build_star, store_dimension, store_fact

# A typical dashboard query that uses only the published catalog names.
_DASHBOARD_PRICES = """
SELECT ngay, hour, product_key, tuan, thang, dow, product_id, name, brand_name, seller_name,
       category_name, price, coalesce(day_changes, 0) AS day_changes
FROM {gold}.fact_price_daily
JOIN {gold}.dim_date USING (date_key)
LEFT JOIN (SELECT date_key, product_key, count(*) AS day_changes
           FROM {gold}.fact_price_change GROUP BY ALL) USING (date_key, product_key)
JOIN (SELECT * FROM {gold}.dim_product
      LEFT JOIN {gold}.dim_brand USING (brand_key)
      LEFT JOIN {gold}.dim_seller USING (seller_key)
      LEFT JOIN {gold}.dim_category USING (category_key)) USING (product_key)
"""


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all Silver partitions into the raw table and return a daily reconciliation report."""
    lake = Lake.scratch(spark)
    restore_silver(lake, tables_dir)
    loaded = raw.load_raw_listings(lake).read()
    return raw.reconcile_by_day(read_listings(spark, tables_dir), loaded)


def stg_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the staging view of all listings, with warehouse types and column names."""
    return staging.publish_views(read_listings(spark, tables_dir))["stg_listings"]


def stg_price_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the staging view with one price reading per product and crawl run."""
    return staging.publish_views(read_listings(spark, tables_dir))["stg_price_readings"]


def dim_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the brand dimension, with a stable surrogate key and the latest name per brand id."""
    return _stored_lookup(spark, tables_dir, "brand")


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the seller dimension, with a stable surrogate key and the latest name per seller id."""
    return _stored_lookup(spark, tables_dir, "seller")


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dimension of crawled categories, each named after a leaf from its latest run."""
    return _stored_lookup(spark, tables_dir, "category")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension, with brand, seller and category foreign keys."""
    staged = staging.staged_listings(read_listings(spark, tables_dir))
    lookups = {
        entity: dimensions.lookup_keys(staged, entity) for entity in dimensions.LOOKUPS
    }
    model = dimensions.product_dimension(
        read_table(spark, tables_dir, "product_history"), lookups
    )
    return store_dimension(Lake.scratch(spark), "dim_product", model)


def fact_price_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table of observed prices, keyed to the product version valid on each date."""
    model = facts.daily_price_fact(*_readings_and_history(spark, tables_dir))
    return store_fact(Lake.scratch(spark), "fact_price_daily", model)


def fact_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table of price changes between each product's consecutive readings."""
    model = facts.price_change_fact(*_readings_and_history(spark, tables_dir))
    return store_fact(Lake.scratch(spark), "fact_price_change", model).drop("hour")


def gold_catalog_publish(
    spark: SparkSession,
    tables_dir: str,
    gold: str = "gold",
    staging_schema: str = "staging",
) -> DataFrame:
    """Publish the star schema to the catalog and query all prices through the published views.

    Existing views with the same names in either schema are redefined to point to the new tables.
    """
    lake = Lake.scratch(spark)
    listings = raw.raw_table(lake).overwrite(read_listings(spark, tables_dir)).read()
    history = read_table(spark, tables_dir, "product_history")
    build_star(lake, staging.staged_listings(listings), history)
    publish_catalog(lake, gold, staging_schema)
    return spark.sql(_DASHBOARD_PRICES.format(gold=f"`{gold}`"))


def _stored_lookup(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    staged = staging.staged_listings(read_listings(spark, tables_dir))
    model = dimensions.lookup_dimension(staged, entity)
    return store_dimension(Lake.scratch(spark), f"dim_{entity}", model)


def _readings_and_history(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged = staging.staged_listings(read_listings(spark, tables_dir))
    return staging.readings_by_product(staged), read_table(
        spark, tables_dir, "product_history"
    )
