"""Seller assortments, category turnover and relisted product detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    desc_nulls_last,
    expr,
    instr,
    isnull,
    lag,
    length,
    lit,
    replace,
    struct,
    when,
)

from pricetrail.functions import text
from pricetrail.functions.keys import hash_text
from pricetrail.functions.numbers import total
from pricetrail.operators.components import find_components_with_sizes
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.lists import list_distinct, list_agg_top_n
from pricetrail.operators.partitioning import crowded_keys, partition_by
from pricetrail.sources.scratch import materialize

MAX_BEST_SELLERS = 5


def derive_text_fields(history: DataFrame) -> DataFrame:
    """Derive a display label and name, slug and SKU fields for each product version."""
    return history.select(
        "scd_id",
        concat("brand_name", lit(" / "), "name").alias("label"),
        length("name").alias("name_length"),
        hash_text("name").alias("name_hash"),
        replace("url_key", lit("-"), lit(" ")).alias("slug_words"),
        instr("url_key", "-").alias("dash_position"),
        text.piece("url_key", "-", 2).alias("second_token"),
        text.piece("url_key", "-", -1).alias("last_token"),
        text.right("sku", 4).alias("sku_tail"),
        text.right("sku", -4).alias("sku_rest"),
        col("is_authentic").cast("string").alias("authentic_text"),
    )


def summarize_seller_assortments(listings: DataFrame) -> DataFrame:
    """Return each seller's product count, categories, best sellers and one of its brands."""
    valid_listings = listings.dropna(subset=["seller_id", "product_id"])
    product_sales = valid_listings.groupBy("seller_id", "product_id").agg(
        F.max("quantity_sold").alias("sold")
    )
    sales_order = [desc_nulls_last("sold"), "product_id"]
    top_products = list_agg_top_n(
        product_sales,
        "seller_id",
        "product_id",
        sales_order,
        MAX_BEST_SELLERS,
        "|",
        "top_products",
    )
    seller_attributes = valid_listings.groupBy("seller_id").agg(
        list_distinct("category", ", ").alias("category_list"),
        F.min("brand_name").alias("any_brand"),
        bool_or("is_authentic").alias("any_authentic"),
    )
    product_counts = product_sales.groupBy("seller_id").agg(
        count("*").alias("products")
    )
    return (
        product_counts.join(top_products, "seller_id")
        .join(seller_attributes, "seller_id")
        .select(
            *product_counts.columns,
            "category_list",
            "top_products",
            "any_brand",
            "any_authentic"
        )
    )


def compute_catalog_turnover(listings: DataFrame) -> DataFrame:
    """Count entering, retained, departed and returning products per category and crawl day.

    To avoid comparing product sets, each observation is tagged with the date the product was last
    seen in the category, and the metrics are derived from counts by that date. Both windows hold
    one row per day.
    """
    valid_listings = listings.filter("product_id IS NOT NULL").withColumn(
        "dt", col("dt").cast("date")
    )
    last_seen = lag("dt").over(
        Window.partitionBy("category", "product_id").orderBy("dt")
    )
    observations = partition_by(valid_listings, ["category", "product_id"]).withColumn(
        "last_seen", last_seen
    )
    daily_counts = (
        observations.filter("last_seen IS DISTINCT FROM dt")
        .groupBy("category", "dt", "last_seen")
        .count()
        .groupBy("category", "dt")
        .agg(
            F.sum("count").alias("size"),
            total(when(isnull("last_seen"), col("count"))).alias("debuts"),
            F.max(struct("last_seen", "count")).alias("latest"),
        )
    )
    category_day_window = Window.partitionBy("category").orderBy("dt")
    return (
        daily_counts.withColumn("previous_dt", lag("dt").over(category_day_window))
        .withColumn("previous_size", lag("size", default=0).over(category_day_window))
        .withColumn(
            "retained", expr("IF(latest.last_seen = previous_dt, latest.count, 0)")
        )
        .selectExpr(
            "category",
            "dt",
            "previous_dt",
            "size - retained AS entered",
            "retained",
            "previous_size - retained AS departed",
            "size - retained - debuts AS came_back",
        )
    )


def group_relisted_products(listings: DataFrame) -> DataFrame:
    """Group products into connected components by shared SKU or thumbnail URL.

    Returns each product with its group's minimum product id and size. Products that share a value
    are linked only to the minimum id among them, so the edge count stays linear rather than
    quadratic even when millions share a placeholder.
    """
    valid_listings = listings.filter("product_id IS NOT NULL")
    identifiers = materialize(
        valid_listings.select("product_id", "sku", "thumbnail_url").distinct()
    )
    match_keys = identifiers.selectExpr(
        "product_id", "stack(2, 0, sku, 1, thumbnail_url) AS (kind, mark)"
    )
    match_keys = match_keys.filter("mark != ''")
    join_columns = ["kind", "mark"]
    shared_keys = (
        match_keys.groupBy(*join_columns)
        .agg(F.min("product_id").alias("anchor"), F.max("product_id").alias("highest"))
        .filter("anchor != highest")
    )
    edges = join_lookup(
        match_keys, shared_keys, join_columns, crowded_keys(match_keys, join_columns)
    )
    components = find_components_with_sizes(edges.select("product_id", "anchor"))
    products = identifiers.select("product_id").distinct()
    return products.join(
        components, col("product_id") == col("node"), "left"
    ).selectExpr(
        "product_id",
        "coalesce(root, product_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
