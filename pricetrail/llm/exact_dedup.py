"""Exact deduplication using an extendible hash index on shared storage.

The index is bulk-loaded and follows Fagin et al., "Extendible Hashing" (1979):

    <index>/entries     distinct texts per batch, with their hash keys and document ids
    <index>/directory   hash key prefix -> bucket
    <index>/buckets     one file per bucket: each entry and the chain head with the same text

Each batch is deduplicated before the shuffle to limit skew: even a text that makes up a third of
the corpus is sent to its bucket's task only once per batch, without its list of ids. Hash keys only
co-locate entries; equality is determined by comparing the texts byte for byte.

Edge cases: a null text equals the empty string. A null id ranks below all other ids, so `keep_id`
is null only if every id in the group is null. Rows sharing an id are treated as separate rows, and
exactly one row per group is kept. Empty input returns an empty result. Extra columns may have any
name.
"""

import hashlib
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricetrail.llm.arrays import to_list_array, slice_batches, runs
from pricetrail.llm.text import null_to_empty, row_without_text, row_tiebreaker
from pricetrail.llm.workers import Batches, map_batches
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys, get_fixed_partition_count
from pricetrail.sources.scratch import create_scratch_dir

# The directory is broadcast, so it is capped at 2^20 slots. A bucket that still exceeds capacity
# at that depth is allowed to overflow, since its task streams it.
MAX_DEPTH = 20

_SLICE_BYTES = 16 << 20
_CHAIN_FIELDS = "head_entry long, keep_id long, text_sha256 string"


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index that later applications can reopen from `folder`."""

    spark: SparkSession
    folder: str

    def part(self, name: str) -> DataFrame:
        """Read one of the index tables: `entries`, `directory` or `buckets`."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def copy_groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per indexed row."""
        buckets_df = self.part("buckets")
        group_sizes_df = buckets_df.groupBy("head_entry").agg(
            F.sum("copies").alias("group_size")
        )
        with_sizes_df = join_lookup(
            buckets_df,
            group_sizes_df,
            "head_entry",
            crowded_keys(buckets_df, "head_entry"),
        )
        with_ids_df = with_sizes_df.join(
            self.part("entries").select("entry_id", "doc_ids"), "entry_id"
        )
        is_canonical = (col("entry_id") == col("head_entry")) & (col("rank") == 0)
        return with_ids_df.select(
            "*", posexplode("doc_ids").alias("rank", "member")
        ).select(
            col("member").alias("doc_id"),
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            "text_sha256",
        )

    def kept_rows(self) -> DataFrame:
        """Return each text's canonical row unchanged. Requires an index built with `whole_rows`."""
        heads_df = self.part("buckets").filter("entry_id = head_entry")
        restored_row = col("row").withField("text", col("text"))
        return heads_df.select(restored_row.alias("row")).select("row.*")


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id`."""
    return build_index(docs_df, whole_rows=True).kept_rows()


def build_index(
    docs_df: DataFrame,
    index_path: str | None = None,
    whole_rows: bool = False,
    bucket_bytes: int = 128 << 20,
    key_bits: int = 63,
) -> HashIndex:
    """Index the `text` of each `doc_id` at a new `index_path`, or in shared scratch space.

    With `whole_rows`, the buckets also store each entry's full row, so the deduplicated corpus can
    be read without a second shuffle. Reducing `key_bits` only lengthens the collision chains.
    """
    spark = docs_df.sparkSession
    index = HashIndex(spark, index_path or create_scratch_dir(spark, "hash-index"))
    _build_index_entries(docs_df, whole_rows, key_bits).write.parquet(
        f"{index.folder}/entries", compression="zstd"
    )
    entries_df = index.part("entries").drop("doc_ids")

    local_depths = _fit_directory(entries_df, bucket_bytes, key_bits)
    slots = np.arange(len(local_depths))
    bucket_ids = assign_bucket_ids(local_depths)
    directory = pa.table(
        {"slot": slots, "local_depth": local_depths, "bucket": bucket_ids}
    )
    spark.createDataFrame(directory).coalesce(1).write.parquet(
        f"{index.folder}/directory"
    )

    partitioned_df = (
        entries_df.withColumn("slot", _slot(key_bits, _global_depth(local_depths)))
        .join(broadcast(index.part("directory").select("slot", "bucket")), "slot")
        .drop("slot")
        .repartitionById(int(bucket_ids[-1]) + 1, "bucket")
        .sortWithinPartitions("key", desc_nulls_last("doc_id"), "tie", "entry_id")
    )
    passthrough_schema = partitioned_df.drop(
        "tie", *([] if whole_rows else ["text"])
    ).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_CHAIN_FIELDS)])
    buckets_df = map_batches(
        partitioned_df,
        lambda batches: _scan_hash_chains(batches, passthrough_schema.names),
        schema,
    )
    buckets_df.write.parquet(f"{index.folder}/buckets", compression="zstd")
    return index


def grow_directory(slot_loads: np.ndarray, capacity: float) -> np.ndarray:
    """Compute each slot's local depth from the per-slot loads at the maximum directory depth.

    A bucket that exceeds capacity splits on its next hash bit, doubling the directory. The other
    buckets are unchanged and are referenced by twice as many slots.
    """
    local_depths = np.zeros(1, dtype=np.int32)
    while len(local_depths) < len(slot_loads):
        over_capacity = slot_loads.reshape(len(local_depths), -1).sum(axis=1) > capacity
        if not over_capacity.any():
            break
        local_depths = np.repeat(local_depths + over_capacity, 2)
    return local_depths


def assign_bucket_ids(local_depths: np.ndarray) -> np.ndarray:
    """Assign each slot a bucket id in key order, so each bucket covers a contiguous key range."""
    slots_per_bucket = 1 << (_global_depth(local_depths) - local_depths)
    is_bucket_start = np.arange(len(local_depths)) % slots_per_bucket == 0
    return np.cumsum(is_bucket_start, dtype=np.int32) - 1


def _global_depth(directory: np.ndarray) -> int:
    return len(directory).bit_length() - 1


def _slot(key_bits: int, depth: int) -> Column:
    return shiftright("key", key_bits - depth)


def _fit_directory(
    entries_df: DataFrame, bucket_bytes: int, key_bits: int
) -> np.ndarray:
    """Compute local depths that keep buckets small enough for every task to get one."""
    total_bytes = entries_df.agg(F.sum("bytes")).first()[0] or 1
    capacity = min(
        bucket_bytes,
        1.5 * total_bytes / get_fixed_partition_count(entries_df.sparkSession),
    )
    depth = min(math.ceil(math.log2(total_bytes / capacity)) + 2, key_bits, MAX_DEPTH)
    bytes_per_slot = (
        entries_df.groupBy(_slot(key_bits, depth)).agg(F.sum("bytes")).toArrow()
    )
    slot_loads = np.zeros(1 << depth, dtype=np.int64)
    slot_loads[bytes_per_slot[0].to_numpy()] = bytes_per_slot[1].to_numpy()
    return grow_directory(slot_loads, capacity)


def _build_index_entries(
    docs_df: DataFrame, whole_rows: bool, key_bits: int
) -> DataFrame:
    hashed_df = docs_df.select(
        monotonically_increasing_id().alias("entry_id"),
        shiftrightunsigned(xxhash64(null_to_empty("text")), 64 - key_bits).alias("key"),
        octet_length(null_to_empty("text")).alias("bytes"),
        col("doc_id").cast("long").alias("doc_id"),
        (row_tiebreaker(row_without_text()) if whole_rows else lit(0)).alias("tie"),
        col("text").alias("text"),
        *([row_without_text().alias("row")] if whole_rows else []),
    )
    schema = StructType(
        [*hashed_df.schema, *StructType.fromDDL("copies long, doc_ids array<long>")]
    )
    return map_batches(hashed_df, _deduplicate_within_batches, schema)


def _deduplicate_within_batches(batches: Batches) -> Batches:
    """Keep the top-ranked row per text in each batch, with all its group's ids in rank order."""
    sort_keys = [("text", "ascending"), ("doc_id", "descending"), ("tie", "ascending")]
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        text_codes = batch["text"].fill_null("").dictionary_encode().indices
        sort_table = pa.table(
            {"text": text_codes, "doc_id": batch["doc_id"], "tie": batch["tie"]}
        )
        order = pc.sort_indices(sort_table, sort_keys).to_numpy()
        starts, group_sizes = runs(text_codes.to_numpy()[order])
        entries = batch.take(order[starts]).append_column(
            "copies", pa.array(group_sizes)
        )
        yield entries.append_column(
            "doc_ids", to_list_array(batch["doc_id"].take(order), group_sizes)
        )


class _ChainHead(NamedTuple):
    """The canonical entry for a text, which is the first in sort order."""

    entry_id: int
    doc_id: int | None
    sha256: str


def _scan_hash_chains(batches: Batches, passthrough_columns: list[str]) -> Batches:
    """Match a bucket's entries to chain heads, buffering only the current key's distinct texts."""
    chain_key, chain = None, []
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
        entries = zip(
            *(batch[name].to_pylist() for name in ("key", "entry_id", "doc_id")), texts
        )
        heads = []
        for key, entry_id, doc_id, text in entries:
            if key != chain_key:
                chain_key, chain = key, []
            head = next((head for head_text, head in chain if head_text == text), None)
            if head is None:
                head = _ChainHead(entry_id, doc_id, hashlib.sha256(text).hexdigest())
                chain.append((text, head))
            heads.append(head)
        entry_ids, doc_ids, digests = zip(*heads)
        yield (
            batch.select(passthrough_columns)
            .append_column("head_entry", pa.array(entry_ids, pa.int64()))
            .append_column("keep_id", pa.array(doc_ids, pa.int64()))
            .append_column("text_sha256", pa.array(digests, pa.string()))
        )
