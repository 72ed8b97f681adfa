"""Tests for the extendible hash index against a group-by-text reference implementation."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm.exact_dedup import (
    HashIndex,
    assign_bucket_ids,
    build_index,
    drop_exact_duplicates,
    grow_directory,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_df, with_clashing_columns
from tests.support import row_multiset, session_settings, values


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("key_bits", [63, 2], ids=["wide keys", "colliding keys"])
def test_groups_byte_identical_texts_across_batches_and_partitions(spark, key_bits):
    rng = random.Random(1)
    rows = [
        (doc_id, f"text {rng.randrange(90)}") for doc_id in range(10, 500)
    ] + EDGE_CASE_DOCUMENTS
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        groups = build_index(
            create_df(spark, rows).repartition(5), key_bits=key_bits
        ).copy_groups()
        assert row_multiset(groups) == row_multiset(reference_exact_dedup(rows))


def test_directory_doubling_splits_only_overflowing_buckets():
    local_depths = grow_directory(np.array([1, 1, 1, 1, 2, 2, 9, 9]), capacity=5)
    assert local_depths.tolist() == [1, 1, 1, 1, 2, 2, 3, 3]
    assert assign_bucket_ids(local_depths).tolist() == [0, 0, 0, 0, 1, 1, 2, 3]
    assert grow_directory(np.array([1, 1, 1, 1]), capacity=5).tolist() == [0]


def test_stored_index_has_one_key_range_per_file_and_preaggregates_hot_key(
    spark, tmp_path
):
    docs = spark.range(9_000, numPartitions=4).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    build_index(docs, str(tmp_path / "index"), bucket_bytes=1_000)
    index = HashIndex(spark, str(tmp_path / "index"))
    by_file = index.part("buckets").groupBy("_metadata.file_name")
    ranges = sorted(
        row[1:] for row in by_file.agg(F.min("key"), F.max("key")).collect()
    )
    assert (
        len(ranges) == index.part("directory").select("bucket").distinct().count() > 16
    )
    assert all(
        prev_max < next_min for (_, prev_max), (next_min, _) in zip(ranges, ranges[1:])
    )
    assert index.part("entries").filter("text = 'hot'").count() == 4
    hot_group = (
        index.copy_groups()
        .filter("group_size > 1 AND kept")
        .select("doc_id", "group_size")
    )
    assert row_multiset(hot_group) == row_multiset([(8_997, 3_000)])


def test_keeps_one_unchanged_row_per_text_despite_column_name_collisions(spark):
    docs = with_clashing_columns(create_df(spark, EDGE_CASE_DOCUMENTS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id") == [None, -9, 2, 3, 4, 5, 6, 6, 7, 2**62]
    assert all(row in docs.collect() for row in deduplicated.collect())


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, None, lang) for lang in ("en", None, "de", "fr")]
    schema = "doc_id int, text string, lang string"
    first, second = (
        row_multiset(drop_exact_duplicates(create_df(spark, r, schema)))
        for r in (rows, rows[::-1])
    )
    assert first == second and first.total() == 1 and first <= row_multiset(rows)


def test_empty_corpus_has_no_duplicate_groups(spark):
    assert build_index(create_df(spark, [])).copy_groups().isEmpty()
    assert drop_exact_duplicates(create_df(spark, [])).columns == ["doc_id", "text"]
