"""Tables maintained incrementally from the price feed. Each handler processes one micro-batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions import dates
from pricetrail.operators.picks import first_per_key
from pricetrail.sources.lake import Lake
from pricetrail.streaming import batches
from pricetrail.streaming.batches import ADDED_IN, append_new_records, follow
from pricetrail.warehouse.staging import READING_KEY

CURRENT_PRICES = "current_prices"
READINGS = "feed_readings"
UPDATES = "feed_updates"
WINDOWS = "feed_windows"
SET_ASIDE = "late_or_untimed_updates"

LATE_AFTER_HOURS = 24
WINDOW_HOURS = 6

UPDATE_ORDER = ("crawled_at", "update_id")


def start_feed_stream(
    lake: Lake,
    name: str,
    feed: DataFrame,
    batch_handler: Callable[[Lake, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run a batch handler on a streaming feed. Reusing a `name` resumes from its checkpoint."""
    return batches.start(
        feed, partial(batch_handler, lake), lake.stream_checkpoint(name), every
    )


def newest_per_product(updates: DataFrame) -> DataFrame:
    """Return the latest update per product by crawl time, treating null timestamps as oldest."""
    return first_per_key(
        updates, "product_id", [desc_nulls_last(c) for c in UPDATE_ORDER]
    )


def with_crawl_day(updates: DataFrame) -> DataFrame:
    """Add `crawl_day`, the partition column of the event-time tables."""
    return updates.withColumn("crawl_day", col("crawled_at").cast("date"))


def upsert_current_prices(lake: Lake, batch: DataFrame) -> None:
    """Upsert the latest update per product. An older, late-arriving update never overwrites it.

    Each batch appends only its own latest rows. These are compacted into the "settled" tier once
    they exceed a quarter of its row count, so the amortized cost is linear in the batch size.
    """
    table = lake.table(CURRENT_PRICES, partition_by="tier")
    updates = batch.filter("product_id IS NOT NULL").select(
        "product_id",
        "update_id",
        "price",
        "list_price",
        "inventory_status",
        "crawled_at",
    )
    settled_count = table.notes.get("settled_rows") or (
        table.read().count() if table.exists else 0
    )
    tier = lit("recent" if settled_count else "settled")
    latest_updates = newest_per_product(updates).withColumn("tier", tier)
    table.append(latest_updates, {"settled_rows": settled_count}).consolidate(
        fold=newest_per_product
    )
    if settled_count and 4 * table.read({"recent"}).count() > settled_count:
        table.overwrite(
            newest_per_product(table.read()).withColumn("tier", lit("settled"))
        )


def read_current_prices(lake: Lake) -> DataFrame:
    """Return the latest stored update for each product."""
    return newest_per_product(lake.table(CURRENT_PRICES).read().drop("tier"))


def append_first_readings(lake: Lake, batch: DataFrame) -> None:
    """Append one reading per product and crawl run, dropping duplicates however late they arrive."""
    readings = first_per_key(batch, READING_KEY, ["update_id"]).select(
        *READING_KEY, "update_id", "price", "list_price", "crawled_at"
    )
    table = lake.table(READINGS, partition_by="dt")
    append_new_records(table, readings, READING_KEY, table.partitions_hit_by(batch))


def read_first_readings(lake: Lake) -> DataFrame:
    """Return all deduplicated readings written so far."""
    return lake.table(READINGS).read().drop(ADDED_IN)


def monitor_feed(lake: Lake, batch: DataFrame) -> None:
    """Update volume and quality metrics per event-time window.

    Updates that are late or have no timestamp are quarantined. Updates are deduplicated and stored
    by crawl day, and only newly inserted rows are counted, so duplicate deliveries and replayed
    batches are never double-counted.
    """
    is_late = col("received_at") > dates.add("hour", LATE_AFTER_HOURS, "crawled_at")
    batch = with_crawl_day(batch).withColumn("late", is_late)
    update_log = lake.table(UPDATES, partition_by="crawl_day")
    days = update_log.partitions_of(batch)
    append_new_records(
        update_log,
        first_per_key(batch, "update_id", ["received_at"]),
        "update_id",
        days,
    )

    quarantine = lake.rejects(SET_ASIDE, partition_by="crawl_day")
    follow(
        quarantine, update_log, days, lambda added: added.filter("late IS NOT FALSE")
    ).consolidate()
    follow(lake.table(WINDOWS), update_log, days, _window_counts).consolidate(
        fold=_merge_window_counts
    )


def read_windows(lake: Lake) -> DataFrame:
    """Return the metrics for every window with at least one update."""
    return _merge_window_counts(lake.table(WINDOWS).read())


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(c).alias(c)
        for c in ("updates", "late_updates", "unpriced", "flash_deals")
    )
    return counts.groupBy("window_start").agg(
        *sums, F.max("max_price").alias("max_price")
    )


def _window_counts(updates: DataFrame) -> DataFrame:
    hour = F.hour("crawled_at")
    window_start = dates.at_hour("crawl_day", hour - hour % WINDOW_HOURS)
    on_time = ~col("late")
    timestamped_updates = updates.filter("crawled_at IS NOT NULL")
    return timestamped_updates.groupBy(window_start.alias("window_start")).agg(
        count_if(on_time).alias("updates"),
        count_if("late").alias("late_updates"),
        count_if(on_time & expr("price IS NULL OR price <= 0")).alias("unpriced"),
        count_if(on_time & col("is_flash_deal")).alias("flash_deals"),
        F.max(when(on_time, col("price"))).alias("max_price"),
    )
