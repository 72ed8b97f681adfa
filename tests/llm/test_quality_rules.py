"""Test text metrics, quality rule thresholds and rule ordering in the cascade."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, raise_error, repeat, sha2, split

from pricetrail.llm import quality_rules
from pricetrail.llm.quality_rules import Rule, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import row_multiset, values


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x A b c y a\nb\tc": (11, 11, 0, 0, 6),
        "é\u00a0\U0001fad6 <#>\x0b|": (3, 7, 4, 0, 0),
        "x\n \n\n \nx\nx \nx\r\nx": (5, 5, 0, 2, 5),
        "ab c d a bc d": (6, 8, 0, 0, 0),
    }
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_df = evaluate_quality(
        create_df(spark, enumerate(expected)), rules=[], report=metrics
    )
    assert [row[1:-2] for row in result_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_repeated_ngram_detection_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "hash", lambda first, *_: length(first) % 2 - 1)
    docs = create_df(spark, [(1, "a b c dd e f a b c")])
    assert evaluate_quality(docs, [], ["n_repeat_words"]).first().n_repeat_words == 6


def test_each_rule_rejects_just_past_its_threshold(spark):
    def build_boundary_pair(make_text) -> tuple[str, str]:
        return make_text(0), make_text(1)

    cases = {
        "too_short": build_boundary_pair(lambda delta: generate_text(1, 50 - delta)),
        "repeated_phrases": build_boundary_pair(
            lambda delta: f"{generate_text(1, 20)} {generate_text(2, 40 - delta)} {generate_text(1, 20)}"
        ),
        "repeated_lines": build_boundary_pair(
            lambda delta: generate_text(1, 60) + "\nmenu" * (3 + delta)
        ),
        "many_symbols": build_boundary_pair(
            lambda delta: generate_text(1, 60) + "#" * (6 + delta)
        ),
        "few_letters": build_boundary_pair(
            lambda delta: " ".join(
                [generate_text(1, 70), *map(str, range(1000, 1030 + delta))]
            )
        ),
        "odd_word_length": build_boundary_pair(
            lambda delta: generate_text(1, 50) + "z" * (200 + delta)
        ),
    }
    texts = [text for pair in cases.values() for text in pair]
    results = (
        evaluate_quality(create_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in results] == [
        verdict for name in cases for verdict in ((True, None), (False, name))
    ]


def test_orders_rules_by_marginal_selectivity_per_cost():
    broad, redundant, expensive, noop = (
        Rule(name, None) for name in ("wide", "twin", "dear", "idle")
    )
    outcomes = {("wide", "twin"): 40, ("wide",): 10, ("dear",): 25, (): 25}
    plan = quality_rules.order_rules(
        {noop: 0.5, expensive: 9.0, redundant: 1.0, broad: 1.0},
        {frozenset(names): count for names, count in outcomes.items()},
    )
    assert [(step.rule.name, step.selectivity) for step in plan] == [
        ("wide", 0.5),
        ("dear", 0.5),
        ("idle", 0.0),
        ("twin", 0.0),
    ]


def test_orders_equally_selective_rules_by_measured_cost(spark):
    expensive = Rule(
        "dear", lambda metrics: length(sha2(repeat(metrics["text"], 5_000), 512)) > 0
    )
    cheap = Rule("cheap", lambda metrics: metrics["n_words"] > 0)
    docs = create_df(spark, [(n, generate_text(n, 60)) for n in range(200)])
    assert [
        step.rule for step in quality_rules.plan_cascade(docs, [expensive, cheap])
    ] == [cheap, expensive]


def test_cascade_short_circuits_after_first_rejection(spark):
    failing = Rule(
        "failing", lambda metrics: raise_error(metrics["text"]).cast("boolean")
    )
    text = col("text")
    verdict = quality_rules.first_failed_rule(
        [quality_rules.TOO_SHORT, failing],
        quality_rules.build_text_metrics(text, split(text, " ")),
    )
    assert (
        create_df(spark, [(1, "short")]).repartition(1).select(verdict).first()[0]
        == "too_short"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        create_df(spark, [(1, generate_text(1, 60))]).select(verdict).collect()


def test_preserves_passing_rows_regardless_of_ids_and_columns(spark):
    docs = with_clashing_columns(create_df(spark, EDGE_CASE_DOCUMENTS))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == [None, None, 6, 6, 6, 7, 2**62]
    assert row_multiset(
        evaluate_quality(docs).filter("kept").select("doc_id")
    ) == row_multiset(filtered_df.select("doc_id"))
    assert drop_low_quality(create_df(spark, [])).isEmpty()
