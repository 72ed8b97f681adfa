"""Test block-max search against brute force and toxicity scores against held-out labels.

The insults are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm.block_max import BlockMaxIndex
from pricetrail.llm.terms import ANY_WORD, count_terms
from pricetrail.llm.toxicity import KnnSettings, fit_sigmoid, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Zorblat!", "zorblats", "(quuxhead)", "WYXXY"]


def random_vectors(seed: int, count: int, n_terms: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    term_mask = rng.random((count, n_terms)) < 1 / np.arange(3, n_terms + 3)
    vectors = term_mask * rng.integers(1, 4, (count, n_terms))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def test_search_finds_exact_neighbors_while_pruning_blocks(monkeypatch):
    examples = random_vectors(1, 3_000, 60)
    terms = examples.nonzero()[1]
    lengths = np.count_nonzero(examples, axis=1)
    index = BlockMaxIndex(terms, examples[examples > 0], lengths, 60, block_size=8)
    scored_blocks, score = [], index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: scored_blocks.extend(args[2]) or score(*args)
    )
    for query in random_vectors(2, 200, 60):
        query_terms = np.flatnonzero(query)
        neighbors, cosines = index.nearest(query_terms, query[query_terms], 7)
        exact_cosines = sum(
            (examples[:, term] * query[term] for term in query_terms),
            np.zeros(len(examples)),
        )
        top_k = [
            i
            for i in np.argsort(-exact_cosines, kind="stable")[:7]
            if exact_cosines[i] > 0
        ]
        assert (neighbors.tolist(), cosines.tolist()) == (
            top_k,
            exact_cosines[top_k].tolist(),
        )
    assert len(scored_blocks) < 0.3 * 200 * 3_000 / 8


def test_terms_are_lowercase_words_and_prefixes():
    vocabulary, terms, counts = count_terms(
        pa.array(["", "TEAPOT, tea-Éé!\ntea", " ?! "])
    )
    assert terms.value_lengths().to_pylist() == [0, 6, 0]
    term_strings = vocabulary.take(terms.flatten()).to_pylist()
    assert dict(zip(term_strings, counts.flatten().to_pylist())) == Counter(
        ["teapot", "teapo", "teap", "tea", "tea", "éé", *[ANY_WORD] * 4]
    )


def test_fit_sigmoid_recovers_known_coefficients():
    votes = np.linspace(0, 1, 11)
    total = np.full(11, 1e6)
    coefficients = fit_sigmoid(votes, total / (1 + np.exp(4 - 7 * votes)), total)
    assert coefficients == pytest.approx([-4, 7], abs=0.01)


@pytest.fixture(scope="module")
def labelled():
    """Return documents, every fifth one toxic, and training labels for the first 400."""
    rng = random.Random(3)
    common_words = generate_text(3, 300).split()
    rows = []
    for doc_id in range(100, 700):
        words = rng.choices(common_words, k=rng.randint(20, 200))
        for insult in rng.sample(INSULTS, 2) if doc_id % 5 == 0 else ():
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:400]]


def test_scores_held_out_and_edge_case_rows_by_text_only(spark, labelled):
    rows, labels = labelled
    # Many near-duplicates of one toxic text must not cause its benign words to score as toxic.
    toxic_text = f"{generate_text(9, 200)} wyxxy"
    near_duplicates = [
        (1_000 + n, apply_random_edits(toxic_text, n, 1)) for n in range(80)
    ]
    labels = [
        *labels,
        *((doc_id, 1) for doc_id, _ in near_duplicates),
        (None, 1),
        (101, None),
        (100, 0),
    ]
    extra_rows = [
        (-1, f"{LONG_TEXT} zorblatting"),
        (-2, generate_text(9, 200)),
        (-3, rows[0][1]),
    ]
    docs = with_clashing_columns(
        create_df(spark, rows + near_duplicates + extra_rows + EDGE_CASE_DOCUMENTS)
    )
    scored_df = score_toxicity(
        docs, with_clashing_columns(create_df(spark, labels, LABELS_SCHEMA), "toxic")
    )
    results = scored_df.collect()
    by_id = {row.doc_id: row for row in results}

    assert len(results) == docs.count() and all(0 < row.score < 1 for row in results)
    assert all(
        (by_id[doc_id].score > 0.5) == (doc_id % 5 == 0) for doc_id in range(500, 700)
    )
    assert by_id[-1].score > 0.5 > by_id[-2].score
    assert by_id[-3].score == by_id[100].score
    assert (by_id[1].evidence, by_id[1].score) == ([], by_id[2].score)
    assert all(
        neighbor.toxic and 0 < neighbor.cosine < 1.001
        for neighbor in by_id[500].evidence
    )


@pytest.mark.parametrize(
    "settings", [KnnSettings(most_examples=9), KnnSettings(most_postings=9)]
)
def test_settings_limit_number_of_training_examples(spark, labelled, settings):
    rows, labels = labelled
    scored_df = score_toxicity(
        create_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA), settings
    )
    neighbor_count = scored_df.selectExpr("explode(evidence.doc_id)").distinct().count()
    assert 0 < neighbor_count <= 9 and scored_df.count() == len(rows)


def test_handles_empty_labels_or_documents(spark):
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    assert values(
        score_toxicity(create_df(spark, [(1, "tea")]), empty_labels), "score"
    ) == [0.0]
    assert score_toxicity(
        create_df(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
