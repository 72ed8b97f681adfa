"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm import jaccard_join
from pricetrail.llm.jaccard_join import (
    PartitionSizing,
    drop_near_duplicates,
    cluster_documents,
)
from pricetrail.llm.prefixes import (
    SimilaritySettings,
    choose_match_counts,
    build_ranked_sets,
)
from pricetrail.llm.shingles import build_shingle_sets
from pricetrail.operators.partitioning import ROWS_PER_KEY_SETTING
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import row_multiset, session_settings, values

SMALL_TASK_SIZING = PartitionSizing(
    block_bytes=20_000, tile_sets=12, tile_shingles=1_500, crowd=5
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_join(rows, similarity: SimilaritySettings):
    sets = [shingles(text, similarity.width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            rows[member][0] for member in components[i] if rows[member][0] is not None
        ]
        yield doc_id, len(sets[i]), min(ids, default=None), link_counts[i]


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate near-threshold clusters and edit chains, boilerplate and small-vocabulary texts."""
    rng = random.Random(seed)
    texts = []
    boilerplate = generate_text(seed, 60)
    for cluster, length in enumerate((6, 12, 30, 80, 150, 300)):
        original = edited = generate_text(100 * seed + cluster, length)
        for variant in range(35):
            texts.append(
                apply_random_edits(
                    original, rng.random(), rng.randint(0, 1 + length // 30)
                )
            )
            if variant < 10 and length > 12:
                texts.append(
                    edited := apply_random_edits(edited, rng.random(), 1 + length // 60)
                )
    texts += [
        f"{boilerplate} {generate_text(rng.random(), rng.randint(0, 25))}"
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 40))) for _ in range(90)]
    return list(zip(rng.sample(range(100, 9_000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, sizing",
    [
        (SimilaritySettings(4, 85), PartitionSizing()),
        (SimilaritySettings(5, 80), SMALL_TASK_SIZING),
        (SimilaritySettings(2, 50), SMALL_TASK_SIZING),
        (SimilaritySettings(1, 100), SMALL_TASK_SIZING),
    ],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(spark, similarity, sizing):
    rows = generate_near_duplicate_corpus(similarity.percent) + EDGE_CASE_DOCUMENTS[:-2]
    with session_settings(spark, {ROWS_PER_KEY_SETTING: "20"}):
        clustered = cluster_documents(
            create_df(spark, rows).repartition(3), similarity, sizing
        )
        assert row_multiset(clustered) == row_multiset(
            brute_force_jaccard_join(rows, similarity)
        )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 20).split()
    rows = [(count, " ".join(words[:count])) for count in (20, 17, 14)]
    clustered = cluster_documents(create_df(spark, rows), SimilaritySettings(1, 85))
    assert row_multiset(clustered) == row_multiset(
        [(20, 20, 17, 1), (17, 17, 17, 1), (14, 14, 14, 0)]
    )


def test_keeps_one_unchanged_row_per_component(spark):
    corpus = generate_near_duplicate_corpus(3)
    duplicate_id_rows = [
        (6, generate_text(2, 80) + " more"),
        (None, generate_text(3, 80) + " more"),
    ]
    docs = with_clashing_columns(
        create_df(spark, corpus + EDGE_CASE_DOCUMENTS + duplicate_id_rows)
    )
    deduplicated = drop_near_duplicates(docs, sizing=SMALL_TASK_SIZING)
    component_ids = sorted(
        {
            component
            for _, _, component, _ in brute_force_jaccard_join(
                corpus, SimilaritySettings()
            )
        }
    )
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id") == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        6,
        7,
        *component_ids,
    ]


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    def spy(tile_assignments, *args):
        assignment_counts.append(tile_assignments.count())
        return join_tiles(tile_assignments, *args)

    assignment_counts = []
    join_tiles = jaccard_join._join_tiles
    monkeypatch.setattr(jaccard_join, "_join_tiles", spy)
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 90)} ' || id AS text"
    )
    summary = cluster_documents(docs).groupBy("component_id", "n_links").count()
    assert (row_multiset(summary), assignment_counts) == (
        row_multiset([(0, 4_999, 5_000)]),
        [0],
    )


def test_counting_and_ranking_reuse_one_text_shuffle(spark, capsys):
    docs = spark.range(50).selectExpr(
        "id doc_id", "binary(string(id)) digest", "string(id) text"
    )
    sets = build_ranked_sets(docs, SimilaritySettings(), block_bytes=100)
    assert len(sets.collect()) == 50
    sets.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (final_plan.count("MapInArrow"), final_plan.count("- Exchange")) == (1, 3)


def test_extends_prefix_until_posting_list_cost_exceeds_savings():
    entries = np.array(
        [[40, 41, 42, 43], [40, 41, 9_000, 9_001], [1, 2, 3, 4], [40, 41, 42, 43]]
    )
    match_counts = choose_match_counts(
        entries, sizes=np.full(4, 100), most=np.array([4, 4, 4, 3])
    )
    assert match_counts.tolist() == [4, 2, 1, 3]


@pytest.mark.parametrize("width", [1, 4])
def test_hashing_preserves_shingle_intersection_sizes(width):
    texts = [
        text
        for _, text in generate_near_duplicate_corpus(5)[::7] + EDGE_CASE_DOCUMENTS[:-2]
    ]
    hashes, sizes = build_shingle_sets(pa.array(texts), width)
    hashed_sets = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    raw_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]], ids=str)
def test_handles_corpus_without_similar_pairs(spark, rows):
    assert row_multiset(cluster_documents(create_df(spark, rows))) == row_multiset(
        brute_force_jaccard_join(rows, SimilaritySettings())
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="1 to 100 percent"):
        SimilaritySettings(percent=0)
