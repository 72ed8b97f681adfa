"""Tests for source mixing: hand-computed targets and the resampling that meets them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit

from pricetrail.llm.mixing import (
    MixSettings,
    compute_mix_counts,
    mix_sources,
    assign_round_robin_weights,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_df, with_clashing_columns
from tests.support import row_multiset, session_settings

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def collect_target_counts(
    spark, word_counts: dict, weights: list[tuple], settings=MixSettings()
) -> dict:
    rows = [
        (n, "w " * size, source) for n, (source, size) in enumerate(word_counts.items())
    ]
    counts = compute_mix_counts(
        create_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA),
        create_df(spark, weights, WEIGHTS_SCHEMA),
        settings,
    )
    return {row.source: row.target for row in counts.collect()}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Equal shares would be 25. Redistributing a's excess raises the rest to 32.3, so b is capped too.
    word_counts = {"a": 1, "b": 10, "c": 49, None: 40}
    assert collect_target_counts(
        spark, word_counts, [(source, 1.0) for source in word_counts]
    ) == pytest.approx({"a": 3, "b": 30, "c": 33.5, None: 33.5})


def test_target_is_zero_for_sources_without_positive_weight_or_words(spark):
    word_counts = {
        "wordless": 0,
        "unweighed": 30,
        "negative": 30,
        "null": 20,
        "twice": 10,
        "once": 10,
    }
    weights = [("wordless", 5.0), ("negative", -1.0), ("null", None), ("absent", 9.0)]
    weights += [("twice", 1.0), ("twice", 3.0), ("once", 1.0)]
    zero_targets = dict.fromkeys(word_counts, 0.0)
    assert collect_target_counts(spark, word_counts, weights) == {
        **zero_targets,
        "twice": 30,
        "once": 30,
    }
    assert collect_target_counts(spark, word_counts, weights, MixSettings(0.2)) == {
        **zero_targets,
        "twice": 15,
        "once": 5,
    }


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    sorted_sources = [
        "",
        "B",
        "a",
        *(f"s{n:03}" for n in range(200)),
        "\uff5a",
        "\U0001fad6",
        None,
    ]
    docs = create_df(
        spark,
        [(1, "", source) for source in sorted_sources[::-1] * 2],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(assign_round_robin_weights(docs, (1, 2, 3)).collect())
    assert weights == {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}


def test_sampling_approximates_targets_and_is_independent_of_partitioning(spark):
    source_expr = (
        "CASE WHEN id < 6000 THEN 'hot' WHEN id < 9000 THEN 'mid' END AS source"
    )
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 9)) text", source_expr
    )
    weights = assign_round_robin_weights(docs, (1, 2, 3))
    counts = compute_mix_counts(docs, weights)
    per_source = counts.groupBy("source", "target").agg(
        F.sum("taken"), collect_set("copies")
    )
    copies_by_source = {}
    for source, target, sampled_words, copy_counts in per_source.collect():
        copies_by_source[source] = sorted(copy_counts)
        assert sampled_words == pytest.approx(target, rel=0.05)
    assert copies_by_source == {"hot": [0, 1], "mid": [1, 2], None: [3]}

    mixed = row_multiset(mix_sources(docs.repartition(7), weights).select("doc_id"))
    assert mixed == +Counter({(row.doc_id,): row.copies for row in counts.collect()})
    assert mixed != row_multiset(
        mix_sources(docs, weights, MixSettings(seed=1)).select("doc_id")
    )


def test_more_trials_reduce_sampling_error_for_small_sources(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 97)) AS text",
        "string(id % 30) AS source",
    )

    def mean_relative_error(trials: int) -> float:
        counts = compute_mix_counts(
            docs, assign_round_robin_weights(docs, (1, 3)), MixSettings(trials=trials)
        )
        per_source = counts.groupBy("source", "target").agg(
            F.sum("taken").alias("taken")
        )
        return per_source.selectExpr("avg(abs(taken / target - 1))").first()[0]

    assert mean_relative_error(16) < min(0.03, mean_relative_error(1) / 4)


@pytest.mark.parametrize("null_type", ["string", "void"])
def test_upsampling_preserves_edge_case_rows(spark, null_type):
    null_source_docs = create_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "source", lit(None).cast(null_type)
    )
    docs = with_clashing_columns(null_source_docs)
    mixed = mix_sources(
        docs, assign_round_robin_weights(docs, [1]), MixSettings(budget=2)
    )
    assert mixed.dtypes == docs.dtypes
    assert row_multiset(mixed.drop("tags")) == row_multiset(
        docs.union(docs).drop("tags")
    )
    assert mix_sources(
        docs.limit(0), assign_round_robin_weights(docs.limit(0), [1])
    ).isEmpty()
