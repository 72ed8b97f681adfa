"""Histories of crawled measures: rankings, feed prices and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricetrail.functions.dates import at_hour, truncate
from pricetrail.operators.catch_up import RUN_AT
from pricetrail.operators.picks import first_per_key
from pricetrail.operators.snapshots import SnapshotSpec
from pricetrail.operators.spells import find_state_runs
from pricetrail.warehouse.staging import product_readings

RANKING_SNAPSHOT = SnapshotSpec(
    key=("product_id", "category"), check_columns=("seller_id", "page")
)

PRICE_SNAPSHOT = SnapshotSpec(
    key="product_id", strategy="timestamp", updated_at="crawled_at"
)


def get_rankings_by_run(listings: DataFrame) -> DataFrame:
    """Return each product's seller and listing page per category and crawl run."""
    run_at = at_hour("dt", "hour").alias(RUN_AT)
    return listings.select("product_id", "category", "seller_id", "page", run_at)


def get_latest_prices_by_received_day(feed: DataFrame) -> DataFrame:
    """Return the latest timestamped update per product and received date."""
    valid_updates = feed.dropna(subset=["product_id", "crawled_at"])
    daily_updates = valid_updates.withColumn(RUN_AT, truncate("day", "received_at"))
    latest_first = [desc("crawled_at"), desc("update_id")]
    return first_per_key(daily_updates, ["product_id", RUN_AT], latest_first).select(
        "product_id", "price", "list_price", "inventory_status", "crawled_at", RUN_AT
    )


def build_rating_intervals(listings: DataFrame) -> DataFrame:
    """Build contiguous validity intervals of unchanged rating and review count per product."""
    run_columns = ["dt", "hour"]
    rating_columns = ["rating_average", "review_count"]
    return find_state_runs(
        product_readings(listings),
        "product_id",
        run_columns,
        at_hour(*run_columns),
        rating_columns,
    ).selectExpr(
        "product_id",
        "first_time AS valid_from",
        "next_time AS valid_to",
        *rating_columns,
        "length AS readings",
    )
