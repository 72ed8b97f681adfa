"""Prepare and load price feed batches for the stored price table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.operators.incremental import run_model
from pricetrail.operators.picks import first_per_key
from pricetrail.sources.table import Table
from pricetrail.warehouse.staging import READING_KEY

PRICE_COLUMNS = (*READING_KEY, "price", "list_price", "inventory_status", "crawled_at")


def get_latest_updates(feed: DataFrame) -> DataFrame:
    """Return the latest update per product and crawl run, dropping the feed's metadata columns.

    Updates are ranked by `crawled_at` descending with nulls last, then by highest `update_id`.
    """
    newest_first = [desc_nulls_last("crawled_at"), desc("update_id")]
    return first_per_key(feed, READING_KEY, newest_first).drop(
        "update_id", "received_at"
    )


def refresh_updates(table: Table, feed: DataFrame, full_refresh: bool = False) -> None:
    """Append updates crawled after the table's watermark, or rebuild the table if it has none.

    Incremental runs are cheap: the watermark is committed with the data and pushed down to the feed
    scan. The trade-off is that late-arriving updates and those with a null `crawled_at` are missed
    until a full refresh.
    """
    watermark = None if full_refresh else _get_crawl_watermark(table)
    filtered_feed = (
        feed.filter(col("crawled_at") > timestamp_ntz_literal(watermark))
        if watermark
        else feed
    )
    updates = filtered_feed.select("update_id", "product_id", "price", "crawled_at")
    new_watermark = updates.agg(F.max("crawled_at")).first()[0] or watermark
    metadata = {
        "mark": new_watermark and new_watermark.isoformat(),
        "marked_version": table.version + 1,
    }
    run_model(
        table,
        lambda _incremental: updates.distinct(),
        full_refresh=not watermark,
        notes=metadata,
    )


def _get_crawl_watermark(table: Table) -> datetime | None:
    """Return the watermark, scanning the table only if another job wrote since the last run."""
    if table.notes.get("marked_version") == table.version:
        return table.notes["mark"] and datetime.fromisoformat(table.notes["mark"])
    return table.read().agg(F.max("crawled_at")).first()[0] if table.exists else None
