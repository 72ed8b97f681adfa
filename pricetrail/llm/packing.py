"""Pack documents into training sequences with balanced compute cost.

With attention masked per piece, a piece of n tokens costs `linear * n + quadratic * n^2`. Pieces
are assigned longest first, each to the lowest-cost sequence with enough free space. Only the minimum
number of sequences is allocated, so a piece that does not fit in any of them is split to fill the
one with the most free space.

Each task packs its own partition in pools of bounded size, without a shuffle. A pool of millions of
tokens needs less than one sequence of padding. Output is deterministic for the same input files and
splits, so failed tasks can be retried safely.

Edge cases: a null or empty text yields only the separator id. Every row is packed, including those
with null or duplicate ids; `row_id` distinguishes them. A long text fills whole sequences and its
remainder is packed like a short text. Ties go to the earlier piece and sequence. Empty input yields
an empty result. Other columns are ignored, regardless of their names.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from pricetrail.llm.arrays import slice_batches, lengths_to_offsets
from pricetrail.llm.text import sanitize_utf8
from pricetrail.llm.tokens import BatchTokenizer
from pricetrail.llm.workers import Batches, map_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

ID_TYPE = np.dtype("<u4")

PIECES_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, cost double, ids binary"
)

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_PIECES_PER_BATCH = 2_000


@dataclass(frozen=True)
class PackSettings:
    """Settings for sequence packing.

    The default costs model a transformer layer of width 1024, normalized by per-token linear cost.
    """

    capacity: int = 1024
    separator_id: int = 0
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 1024)
    pool_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1:
            raise ValueError("sequences and pools need a positive size")

    def cost(self, token_count: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece from its token count."""
        return token_count * (self.linear_cost + self.quadratic_cost * token_count)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackSettings = PackSettings(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (see `PIECES_SCHEMA`).

    Rows are ordered by `sequence_id` and `offset`. Each document is encoded as its token ids followed
    by the separator; `start` is the piece's token offset within the document. `ids` holds
    little-endian unsigned 32-bit integers. The tokenizer file is read on the driver, by default from
    the directory in `TOKENIZER_DIR`.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text("utf-8")
    )
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        monotonically_increasing_id().alias("row_id"),
        sanitize_utf8("text").alias("text"),
    )
    return map_batches(
        rows,
        lambda batches: _pack_batches(batches, tokenizer_broadcast.value, settings),
        PIECES_SCHEMA,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that readers can verify each piece's token ids."""
    placement_cols = ["doc_tokens", "sequence_id", "offset"]
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_cols, "row_id", "cost", "ids"
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Aggregate pieces by `sequence_id` into `ids`, `piece_lengths` (for attention masks) and `cost`.

    Each sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * ID_TYPE.itemsize,
        lit(np.array(padding_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        "cost",
    )


def pack_balanced(doc_lengths: np.ndarray, settings: PackSettings) -> np.ndarray:
    """Bin-pack concatenated documents into cost-balanced sequences.

    Return one row per piece: (start in the concatenated tokens, length, sequence index, offset).
    """
    capacity = settings.capacity
    doc_offsets = lengths_to_offsets(doc_lengths).tolist()
    piece_heap = [
        (-min(capacity, doc_end - piece_start), piece_start)
        for doc_start, doc_end in zip(doc_offsets, doc_offsets[1:])
        for piece_start in range(doc_start, doc_end, capacity)
    ]
    heapify(piece_heap)
    # Piece lengths never increase, so a sequence that fits the current piece fits any later one.
    cost_heap = [
        (0.0, seq_idx, capacity) for seq_idx in range(-(-doc_offsets[-1] // capacity))
    ]
    free_space_heap, placements = [], []
    while piece_heap:
        neg_length, piece_start = heappop(piece_heap)
        length = -neg_length
        while free_space_heap and -free_space_heap[0][0] >= length:
            neg_free_space, cost, seq_idx = heappop(free_space_heap)
            heappush(cost_heap, (cost, seq_idx, -neg_free_space))
        if cost_heap:
            cost, seq_idx, free_space = heappop(cost_heap)
        else:
            neg_free_space, cost, seq_idx = heappop(free_space_heap)
            free_space = -neg_free_space
            heappush(piece_heap, (free_space - length, piece_start + free_space))
            length = free_space
        placements.append((piece_start, length, seq_idx, capacity - free_space))
        if length < free_space:
            heappush(
                free_space_heap,
                (length - free_space, cost + settings.cost(length), seq_idx),
            )
    return np.array(sorted(placements), dtype=np.int64).reshape(-1, 4)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> BatchTokenizer:
    # Each task has one core; the tokenizer would otherwise start a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchTokenizer(tokenizer_json)


def _pack_batches(
    batches: Batches, tokenizer_json: str, settings: PackSettings
) -> Batches:
    next_sequence_id = None
    for pool in slice_batches(batches, "text", settings.pool_bytes):
        if next_sequence_id is None:
            next_sequence_id = pool["row_id"][0].as_py() >> _ROW_BITS << _ROW_BITS
        pieces = _pack_pool(
            pool, _tokenizer(tokenizer_json), next_sequence_id, settings
        )
        sequence_ids = pieces["sequence_id"].to_numpy()
        sort_indices = np.lexsort((pieces["offset"].to_numpy(), sequence_ids))
        for start in range(0, len(sort_indices), _PIECES_PER_BATCH):
            yield pieces.take(sort_indices[start : start + _PIECES_PER_BATCH])
        next_sequence_id = sequence_ids.max() + 1


def _pack_pool(
    pool: pa.RecordBatch,
    tokenizer: BatchTokenizer,
    first_sequence_id: int,
    settings: PackSettings,
) -> pa.RecordBatch:
    token_ids, token_counts = tokenizer.encode(pool["text"])
    token_ids = np.insert(
        token_ids, np.cumsum(token_counts), settings.separator_id
    ).astype(ID_TYPE, copy=False)
    doc_lengths = token_counts.astype(np.int64) + 1
    doc_offsets = lengths_to_offsets(doc_lengths)
    piece_starts, lengths, seq_indices, offsets = pack_balanced(doc_lengths, settings).T
    doc_indices = np.searchsorted(doc_offsets, piece_starts, side="right") - 1
    byte_offsets = (np.append(piece_starts, len(token_ids)) * ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "row_id": pool["row_id"].take(doc_indices),
            "start": piece_starts - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": seq_indices + first_sequence_id,
            "offset": offsets,
            "cost": settings.cost(lengths.astype(np.float64)),
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_starts), buffers),
        }
    )
