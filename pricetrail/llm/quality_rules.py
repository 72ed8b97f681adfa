"""Quality rules as a short-circuit cascade, using only native Spark expressions.

Each rule's cost and selectivity are measured on a sample. The rules then run in a single `CASE`,
in descending order of rejections per second, and evaluation stops at the first rule that rejects a
document. The order affects performance and which rule is reported, never which rows are kept.

Edge cases: a null or empty text has no words and is rejected as too short. Each row is evaluated
on its text alone, so null and duplicate ids have no effect. The cost per text is O(n log n) in its
word count. An empty input gives an empty result. Other columns may have any name.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from pricetrail.functions.columns import evaluate_once
from pricetrail.llm.text import WORD_PATTERN, let, null_to_empty, words

TextMetrics = Mapping[str, Column]

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Timings below this floor are indistinguishable, so such rules are ordered by selectivity alone.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate on text metrics (see `build_text_metrics`); null means pass."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    rule: Rule
    seconds: float
    selectivity: float


TOO_SHORT = Rule("too_short", lambda metrics: metrics["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    lambda metrics: 2 * metrics["n_repeat_words"] > metrics["n_words"],
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        lambda metrics: 2 * metrics["n_dup_lines"] > metrics["n_lines"],
    ),
    Rule(
        "many_symbols", lambda metrics: 10 * metrics["n_symbols"] > metrics["n_words"]
    ),
    Rule(
        "few_letters",
        lambda metrics: 10 * metrics["n_letter_words"] < 7 * metrics["n_words"],
    ),
    Rule(
        "odd_word_length",
        lambda metrics: ~try_divide(metrics["word_chars"], metrics["n_words"]).between(
            3, 10
        ),
    ),
)


def build_text_metrics(text: Column, text_words: Column) -> TextMetrics:
    """Build the metric expressions available to rules. Each is evaluated only when needed."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(text_words),
        "word_chars": length(concat_ws("", text_words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_letter_words": regexp_count(text, lit(r"\p{L}\S*")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(text_words),
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    return {"text": text, "words": text_words, **long_counts}


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows whose `text` passes every rule, with their columns unchanged."""
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules)]
    failed_rule = first_failed_rule(cascade, _row_metrics())
    return _with_words(docs).filter(failed_rule.isNull()).select("row.*")


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the metrics named in `report`, `kept` and `failed_rule` for each row.

    Reported metrics are computed exactly once for every row.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules)]
    metric_exprs = _row_metrics()
    metrics_df = _with_words(docs).withColumns(
        {name: metric_exprs[name] for name in report}
    )
    metrics = {**metric_exprs, **{name: col(name) for name in report}}
    return metrics_df.withColumn(
        "failed_rule", first_failed_rule(cascade, metrics)
    ).select("row.doc_id", *report, isnull("failed_rule").alias("kept"), "failed_rule")


def first_failed_rule(cascade: Sequence[Rule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null. Later rules are not evaluated."""
    failed_rule = when(lit(False), lit(None).cast("string"))
    for rule in cascade:
        failed_rule = failed_rule.when(rule.rejects(metrics), rule.name)
    return failed_rule


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> list[RuleEstimate]:
    """Choose the rule execution order from a uniform sample of about `sample_rows` texts."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = _with_words(docs.select("text").sample(fraction, 0).repartition(4)).cache()
    conditions = [rule.rejects(_row_metrics()) for rule in rules]
    try:
        failed_rules = array(
            *(when(condition, rule.name) for rule, condition in zip(rules, conditions))
        )
        failure_counts = sample.groupBy(array_compact(failed_rules)).count().collect()
        scan_seconds = _time_condition(sample, size("words") > length("row.text"))
        seconds = [
            max(_time_condition(sample, condition) - scan_seconds, _MIN_SECONDS)
            for condition in conditions
        ]
    finally:
        sample.unpersist()
    return order_rules(
        dict(zip(rules, seconds)), {frozenset(names): n for names, n in failure_counts}
    )


def order_rules(
    seconds_by_rule: Mapping[Rule, float], failure_counts: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per second on the remaining texts.

    `failure_counts` counts texts by the set of rules they fail, so a rule gets no credit for
    texts that an earlier rule has already rejected.
    """
    plan, remaining_rules = [], dict(seconds_by_rule)
    while remaining_rules:
        n_remaining = max(sum(failure_counts.values()), 1)
        estimates = [
            RuleEstimate(
                rule,
                cost,
                sum(n for names, n in failure_counts.items() if rule.name in names)
                / n_remaining,
            )
            for rule, cost in remaining_rules.items()
        ]
        best = max(
            estimates,
            key=lambda estimate: (
                estimate.selectivity / estimate.seconds,
                -estimate.seconds,
            ),
        )
        plan.append(best)
        del remaining_rules[best.rule]
        failure_counts = {
            names: n
            for names, n in failure_counts.items()
            if best.rule.name not in names
        }
    return plan


def _time_condition(sample: DataFrame, condition: Column) -> float:
    count_df = sample.agg(count_if(condition))
    start_time = time.perf_counter()
    count_df.first()
    return time.perf_counter() - start_time


def _with_words(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `row` struct and add `words`, split once as nearly every rule needs it."""
    return docs.select(
        struct("*").alias("row"), evaluate_once(words("text")).alias("words")
    )


def _row_metrics() -> TextMetrics:
    return build_text_metrics(null_to_empty("row.text"), col("words"))


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram's hash and position are packed into one long, which is cheap to sort and yields a
    few candidate duplicates. Only those are then sorted by their words to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(text_words, start + offset) for offset in range(WINDOW_WORDS)]

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(text_words) - WINDOW_WORDS)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _repeated(packed_keys, lambda key: shiftright(key, 32))
    duplicates = _repeated(
        transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = transform(
        duplicates, lambda ngram: sequence(ngram.start, ngram.start + WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(text_words) > WINDOW_WORDS, count).otherwise(0)


def _repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items that have a duplicate key. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
