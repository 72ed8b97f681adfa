"""Helpers for processing streams in micro-batches.

The price tables accept arbitrarily late data, so a watermark on crawl time cannot bound a state
store. State is kept in the tables instead. Each batch appends only new rows, which are merged on
read and periodically compacted by the stream. Every handler is idempotent, because Spark may
replay a batch after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.columns import Names, as_names
from pricetrail.operators.joins import join_null_safe
from pricetrail.sources.schemas import PRICE_FEED
from pricetrail.sources.table import Partition, Table

FILES_PER_BATCH = 1_000

# By default, Spark skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

# Column holding the table version in which a row was appended.
ADDED_IN = "added_in"


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the price feed as a stream of Parquet files from a directory or glob."""
    options = {**NO_FILE_AGE_LIMIT, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(PRICE_FEED).options(**options).parquet(path)


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `handler`.

    The query triggers at `interval` (such as '1 minute') or, without one, processes all available
    data and stops. Batches are not cached, since rereading their files is just as cheap.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, _batch_id: handler(batch))
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def union_with_stored(
    df: DataFrame, table: Table, partitions: set[Partition]
) -> DataFrame:
    """Union `df` with the given partitions of a table, which may not exist yet."""
    return (
        df.unionByName(table.read(partitions)) if partitions & table.partitions else df
    )


def append_new_records(
    table: Table, df: DataFrame, key: Names, partitions: set[Partition]
) -> None:
    """Append the rows whose key is not already in the table.

    Keys must be unique and belong to `partitions`. Each row gets an `ADDED_IN` column, which
    `follow` uses to update downstream tables incrementally.
    """
    if partitions & table.partitions:
        # Semi-join first so that Spark can broadcast a small batch and avoid shuffling stored keys.
        stored_keys, batch_keys = (
            side.select(*as_names(key)) for side in (table.read(partitions), df)
        )
        df = join_null_safe(
            df,
            join_null_safe(stored_keys, batch_keys, key, "left_semi"),
            key,
            "left_anti",
        )
    table.append(df.withColumn(ADDED_IN, lit(table.version + 1))).consolidate()


def follow(
    target: Table,
    source: Table,
    partitions: set[Partition],
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Transform the source rows added since the last processed version and append them to `target`.

    The source version is committed with the target's rows, so each row is processed exactly once,
    even if a batch fails between the two tables' commits. `partitions` are the batch's partitions.
    """
    new_df = source.read(partitions).filter(
        col(ADDED_IN) > target.notes.get("followed", 0)
    )
    return target.append(transform(new_df.drop(ADDED_IN)), {"followed": source.version})
