"""Vectorized operations on flattened ragged arrays, avoiding per-word Python loops in tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list array."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly by a text column's size, exceeding `max_bytes` by at most one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        split_points = np.linspace(
            0, byte_offsets[-1], byte_offsets[-1] // max_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            [*np.searchsorted(byte_offsets, split_points), batch.num_rows]
        ):
            if start < end:
                yield batch.slice(start, end - start)
