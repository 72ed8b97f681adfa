"""Price change detection for a feed whose late updates may add, alter or retract earlier changes.

The price log and the transitions table are both partitioned by crawl day. The log is append-only.
A transition is an update whose price differs from the previous one, including a product's first
update and changes to or from a null price. The last transition before a day therefore gives the
product's opening price for that day, so older log partitions never need to be reread.

Transitions are never updated in place. A batch appends insertions with weight 1 and retractions
with weight -1; a transition is active while its weights sum to 1. A late update therefore writes
only to its own day's partition and to that of the next update.

A duplicate log entry sorts next to the original and has the same price, so duplicate deliveries
and replayed batches produce no transitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.operators.sequences import with_previous
from pricetrail.sources.lake import Lake
from pricetrail.sources.table import Table
from pricetrail.streaming.batches import union_with_stored
from pricetrail.streaming.feed import UPDATE_ORDER, newest_per_product, with_crawl_day

PRICE_LOG = "feed_price_log"
PRICE_TRANSITIONS = "feed_price_turns"
COMPACTED_TRANSITIONS = "feed_settled_turns"

# Number of recent daily partitions left uncompacted, since they may still receive late updates.
COMPACTION_LAG_DAYS = 7


def maintain_price_changes(lake: Lake, batch: DataFrame) -> None:
    """Append a batch to the log and recompute its products' transitions from its earliest day."""
    valid_rows = batch.dropna(subset=["product_id", "crawled_at"])
    updates = with_crawl_day(
        valid_rows.select("update_id", "product_id", "crawled_at", "price")
    )
    price_log = lake.table(PRICE_LOG, partition_by="crawl_day")
    start_day = min(price_log.partitions_of(updates), default=None)
    price_log.append(updates.distinct()).consolidate()

    days = {day for day in price_log.partitions if start_day and day >= start_day}
    recent = price_log.read(days)
    skewed_keys = crowded_keys(recent, "product_id")

    def detect_transitions(df: DataFrame) -> DataFrame:
        lagged = with_previous(df, "product_id", UPDATE_ORDER, "price", skewed_keys)
        changed = lagged.filter(
            "previous IS NULL OR previous.price IS DISTINCT FROM price"
        )
        return changed.selectExpr(
            *recent.columns, "previous.price AS old_price", "1L AS weight"
        )

    def filter_affected(df: DataFrame) -> DataFrame:
        products = updates.select("product_id").distinct()
        return join_lookup(df, products, "product_id", skewed_keys, "left_semi")

    transitions = lake.table(PRICE_TRANSITIONS, partition_by="crawl_day")
    compacted = lake.table(COMPACTED_TRANSITIONS)
    if not transitions.exists:
        transitions.overwrite(detect_transitions(recent))
    elif days:
        compaction_cutoff = compacted.notes.get("before", "")
        is_before_cutoff = start_day < compaction_cutoff
        earlier = (
            _read_partitions_before(start_day, transitions)
            if is_before_cutoff
            else _compact_transitions(start_day, transitions, compacted)
        )
        opening_prices = _get_latest_transitions(filter_affected(earlier)).select(
            *recent.columns
        )
        recomputed = detect_transitions(
            filter_affected(recent).unionByName(opening_prices)
        ).filter(col("crawl_day") >= start_day)
        _append_corrections(
            transitions, filter_affected(transitions.read(days)), recomputed
        )
        if is_before_cutoff:
            recomputed = _get_latest_transitions(
                filter_affected(_read_partitions_before(compaction_cutoff, transitions))
            )
            _append_corrections(
                compacted, filter_affected(compacted.read()), recomputed
            )


def read_price_changes(lake: Lake) -> DataFrame:
    """Return the transitions from one non-null price (price_cu) to another (price_moi)."""
    changes = _net_transitions(lake.table(PRICE_TRANSITIONS).read()).filter(
        "price != old_price"
    )
    return changes.selectExpr(
        "update_id",
        "product_id",
        "crawled_at AS changed_at",
        "old_price AS price_cu",
        "price AS price_moi",
    )


def _net_transitions(turns: DataFrame) -> DataFrame:
    """Sum the weights of each distinct transition and drop those that net to zero."""
    grouped = turns.groupBy(*turns.drop("weight").columns)
    return grouped.agg(F.sum("weight").alias("weight")).filter("weight != 0")


def _append_corrections(table: Table, stored: DataFrame, recomputed: DataFrame) -> None:
    """Append the insertions and retractions needed to make `stored` match `recomputed`."""
    retractions = stored.withColumn("weight", -col("weight"))
    table.append(_net_transitions(recomputed.unionByName(retractions))).consolidate(
        fold=_net_transitions
    )


def _get_latest_transitions(turns: DataFrame) -> DataFrame:
    return newest_per_product(_net_transitions(turns))


def _read_partitions_before(day: str, turns: Table) -> DataFrame:
    return turns.read(partition for partition in turns.partitions if partition < day)


def _compact_transitions(day: str, turns: Table, compacted: Table) -> DataFrame:
    """Compact old transitions and return those before `day`, including each product's latest.

    Old transitions are reduced to one per product in `compacted`, so batch cost does not grow with
    the history. Only updates older than the compaction cutoff need the original transitions.
    """
    cutoff = compacted.notes.get("before", "")
    days = sorted(
        partition for partition in turns.partitions if cutoff <= partition < day
    )
    older_days = days[:-COMPACTION_LAG_DAYS]
    recent_days = days[-COMPACTION_LAG_DAYS:]
    if older_days:
        latest = _get_latest_transitions(
            union_with_stored(turns.read(older_days), compacted, compacted.partitions)
        )
        compacted.overwrite(latest, {"before": recent_days[0]})
    return union_with_stored(turns.read(recent_days), compacted, compacted.partitions)
