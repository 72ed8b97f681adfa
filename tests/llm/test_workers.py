"""Test that Python workers receive the library code and size-limited batches."""

import sys

import pyarrow as pa
import pytest

from pricetrail.llm.arrays import slice_batches
from pricetrail.llm.workers import map_batches


def test_workers_receive_library_and_size_limited_batches(spark):
    def describe_batches(batches):
        for batch in batches:
            has_library = any(
                path.endswith("pricetrail-workers.zip") for path in sys.path
            )
            yield pa.record_batch({"rows": [batch.num_rows], "shipped": [has_library]})

    large_rows_df = spark.range(30, numPartitions=1).selectExpr(
        "repeat(string(id % 9), 1048576) text"
    )
    batch_stats = map_batches(
        large_rows_df, describe_batches, "rows long, shipped boolean"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 30
    assert all(batch.shipped and batch.rows <= 9 for batch in batch_stats)


@pytest.mark.parametrize(
    "texts, rows_per_slice",
    [
        ([], []),
        ([None, ""], [2]),
        (["abcd"] * 6, [2, 2, 2]),
        (["a", "b" * 99, "c", None], [2, 2]),
    ],
)
def test_slices_batches_evenly_without_dropping_rows(texts, rows_per_slice):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        part.num_rows for part in slice_batches([batch], "text", 10)
    ] == rows_per_slice
