"""Adaptive prefix filtering: rank each distinct text's shingles and choose its prefix length.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012): two sets that must overlap
in `a` shingles share `m` of them within their first `size - a + m`. A longer prefix scans more
posting list entries, but requires more matches and so leaves fewer candidates to verify.

Shingles are ranked by ascending document frequency over all distinct texts. Texts are shuffled
once, into blocks. Per-block counts are summed by hash range, and only the totals of shingles that
occur in multiple texts are sent back. Unique shingles can never match, so they are counted and
dropped; for most texts they fill the whole prefix, and only the set size is retained.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from pricetrail.llm.arrays import (
    to_list_array,
    flatten_lists,
    slice_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    runs,
)
from pricetrail.llm.shingles import build_shingle_sets
from pricetrail.llm.workers import Batches, map_batches
from pricetrail.operators.partitioning import get_fixed_partition_count

MAX_MATCHES = 8

RANKED_SETS_SCHEMA = (
    "digest binary, set_id long, size long, copies long, first_id long, matches long, "
    "probe_length long, index_length long, peers long, commonness double, "
    "prefix array<long>, rest array<long>"
)

_COUNTS_SCHEMA = "block int, range int, marks array<int>, counts array<int>"
_BYTES_PER_ROW = 64
_MAX_COUNT = np.iinfo(np.int32).max
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle `width` in words and the minimum Jaccard similarity (`percent`) for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold is 1 to 100 percent"
            )

    def spare_as_larger(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a set's shingles may be missing from any matching set."""
        return sizes * (100 - self.percent) // 100

    def spare_as_smaller(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a set's shingles may be missing from a match at least as large."""
        return sizes * (100 - self.percent) // (100 + self.percent)


def build_ranked_sets(
    docs: DataFrame, similarity: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Build one `RANKED_SETS_SCHEMA` row per distinct text from `doc_id`, `digest` and `text`.

    - `copies` and `first_id`: the number of rows with this text, and their minimum id.
    - `prefix` and `rest`: its shared shingles, rarest first; empty if no match is possible.
    - `probe_length` and `matches`: the probe prefix length and the overlap it requires.
    - `index_length`: a probe requiring m matches must find them in the first
      `index_length + m - 1` shingles.
    - `peers`: the document frequency of the last shingle in its minimum prefix.
    - `commonness`: the prefix's mean log frequency, highest for the original among near-duplicates.
    """
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    # Partition by id rather than by hash to spread blocks and ranges evenly across tasks.
    n_partitions = min(n_blocks, get_fixed_partition_count(spark))
    blocks = (
        map_batches(
            docs,
            _deduplicate_texts,
            "digest binary, text string, copies long, first_id long",
        )
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)).cast("int"))
        .repartitionById(n_partitions, "block")
        .groupBy("block", "digest")
        .agg(
            F.min("text").alias("text"),
            F.sum("copies").alias("copies"),
            F.min("first_id").alias("first_id"),
        )
    )
    shared_counts = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda block: _count_block(block, similarity, n_blocks), _COUNTS_SCHEMA
        )
        .repartitionById(n_partitions, "range")
        .groupBy("range")
        .applyInArrow(_sum_range_counts, _COUNTS_SCHEMA)
        .repartitionById(n_partitions, "block")
    )
    return (
        blocks.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(
            lambda block, totals: _rank_block(block, totals, similarity, n_blocks),
            RANKED_SETS_SCHEMA,
        )
    )


def choose_match_counts(
    posting_counts: np.ndarray, sizes: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Return the required match count with the lowest cost for each set, capped at `most`.

    `posting_counts[set, m - 1]` counts other texts' entries in the posting lists of the prefix for
    m matches. Every entry must be scanned. A candidate accounts for m entries, and its
    verification cost is the set's size.
    """
    match_counts = np.arange(1, posting_counts.shape[1] + 1)
    candidate_counts = np.minimum.accumulate(posting_counts // match_counts, axis=1)
    costs = posting_counts + candidate_counts * sizes[:, None].astype(np.float64)
    return np.where(match_counts <= most[:, None], costs, np.inf).argmin(axis=1) + 1


def _deduplicate_texts(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", 16 << 20):
        table = pa.table(batch).append_column(
            "row", pa.array(np.arange(batch.num_rows))
        )
        groups = table.group_by("digest", use_threads=False).aggregate(
            [("row", "min"), ("row", "count"), ("doc_id", "min")]
        )
        deduplicated = {
            "digest": groups["digest"],
            "text": table["text"].take(groups["row_min"]),
            "copies": groups["row_count"],
            "first_id": groups["doc_id_min"],
        }
        yield from pa.table(deduplicated).to_batches()


def _frequency_keys(shingles: np.ndarray, n_ranges: int) -> np.ndarray:
    """Pack each shingle's hash range (high 32 bits) and fingerprint (low 32 bits) into one key.

    Shingles with colliding keys are counted together. This can only overestimate a frequency, and
    does so equally for every text, so it halves the shuffle size without changing the result.
    """
    range_ids = (shingles >> _HALF_BITS) * np.uint64(n_ranges) >> _HALF_BITS
    return range_ids << _HALF_BITS | shingles.astype(np.uint32)


def _count_block(
    block: pa.Table, similarity: SimilaritySettings, n_ranges: int
) -> pa.Table:
    shingles, _ = build_shingle_sets(block["text"].combine_chunks(), similarity.width)
    keys = np.sort(_frequency_keys(shingles, n_ranges))
    starts, counts = runs(keys)
    keys = keys[starts]
    range_starts, lengths = runs(keys >> _HALF_BITS)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(lengths)),
            "range": (keys[range_starts] >> _HALF_BITS).astype(np.int32),
            "marks": to_list_array(keys.astype(np.uint32).view(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int32), lengths),
        }
    )


def _sum_range_counts(counted: pa.Table) -> pa.Table:
    """Replace per-block counts with totals, keeping only fingerprints shared by multiple texts."""
    (fingerprints, lengths), (counts, _) = flatten_lists(
        counted["marks"]
    ), flatten_lists(counted["counts"])
    order = np.argsort(fingerprints)
    starts, run_lengths = runs(fingerprints[order])
    totals = np.empty(len(fingerprints), dtype=np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), run_lengths
    )
    is_shared = totals > 1
    lengths = np.bincount(
        lengths_to_parent_indices(lengths)[is_shared], minlength=len(lengths)
    )
    return pa.table(
        {
            "block": counted["block"],
            "range": counted["range"],
            "marks": to_list_array(fingerprints[is_shared], lengths),
            "counts": to_list_array(
                np.minimum(totals[is_shared], _MAX_COUNT).astype(np.int32), lengths
            ),
        }
    ).filter(lengths > 0)


def _lookup_frequencies(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    (fingerprints, lengths), (counts, _) = flatten_lists(
        totals["marks"]
    ), flatten_lists(totals["counts"])
    range_ids = np.repeat(totals["range"].to_numpy(), lengths).astype(np.uint64)
    shared_keys = pa.array(range_ids << _HALF_BITS | fingerprints.view(np.uint32))
    indices = pc.index_in(pa.array(keys), shared_keys).fill_null(len(counts))
    return np.append(counts, 1)[indices.to_numpy()]


def _rank_block(
    block: pa.Table, totals: pa.Table, similarity: SimilaritySettings, n_ranges: int
) -> pa.Table:
    block = block.sort_by("digest")
    shingles, sizes = build_shingle_sets(
        block["text"].combine_chunks(), similarity.width
    )
    frequencies = _lookup_frequencies(_frequency_keys(shingles, n_ranges), totals)
    set_indices = lengths_to_parent_indices(sizes)
    unshared_counts = np.bincount(set_indices[frequencies == 1], minlength=len(sizes))
    min_prefix_lengths = similarity.spare_as_larger(sizes) + 1 - unshared_counts
    can_match = (min_prefix_lengths > 0) & (sizes > 0)

    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_indices = np.flatnonzero(can_match[set_indices] & (frequencies > 1))
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], set_indices[shared_indices]))
    ]
    shingles = shingles[shared_indices].view(np.int64)
    frequencies = frequencies[shared_indices]
    set_indices = set_indices[shared_indices]
    lengths = (sizes - unshared_counts) * can_match
    min_prefix_lengths = min_prefix_lengths * can_match
    starts = lengths_to_offsets(lengths)[:-1]

    posting_offsets = lengths_to_offsets(frequencies - 1)
    length_options = np.minimum(
        min_prefix_lengths[:, None] + np.arange(MAX_MATCHES), lengths[:, None]
    )
    posting_counts = (
        posting_offsets[starts[:, None] + length_options]
        - posting_offsets[starts, None]
    )
    match_counts = choose_match_counts(
        posting_counts, sizes, lengths - min_prefix_lengths + 1
    )

    positions = np.arange(len(shingles)) - starts[set_indices]
    in_min_prefix = positions < min_prefix_lengths[set_indices]
    log_frequencies = np.log(frequencies[in_min_prefix])
    mean_log_frequency = np.bincount(
        set_indices[in_min_prefix], log_frequencies, len(sizes)
    ) / (unshared_counts + min_prefix_lengths + 1)
    prefix_lengths = length_options[:, -1]
    in_prefix = positions < prefix_lengths[set_indices]
    return pa.table(
        {
            "digest": block["digest"],
            "set_id": (block["block"].to_numpy().astype(np.int64) << 31)
            + np.arange(len(sizes)),
            "size": sizes,
            "copies": block["copies"],
            "first_id": block["first_id"],
            "matches": match_counts,
            "probe_length": min_prefix_lengths + match_counts - 1,
            "index_length": similarity.spare_as_smaller(sizes) + 1 - unshared_counts,
            "peers": np.append(0, frequencies)[starts + min_prefix_lengths] * can_match,
            "commonness": mean_log_frequency,
            "prefix": to_list_array(shingles[in_prefix], prefix_lengths),
            "rest": to_list_array(shingles[~in_prefix], lengths - prefix_lengths),
        }
    )
