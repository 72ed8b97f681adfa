"""Mix sources to target weights by upsampling and downsampling, using only Spark expressions.

Sizes are pre-aggregated per source before the shuffle, and each source gets a sampling rate. Each
document is emitted floor(rate) times, plus once more if a hash of its id and text falls below the
rate's fractional part. Sources with few documents or highly skewed document sizes can end up far
from their target, so several seeds are tried and each source uses the one with the smallest error.

Results are deterministic regardless of partitioning. The rates are materialized before the join, so
Spark broadcasts them if they are small and otherwise splits a hot source's partition.

Edge cases: a null text has size 0. A null source is treated as a separate source. A source with no
positive weight or no words gets a target and rate of 0. If a source has multiple weights, the
largest is used. Rows with the same id (including null) and text get the same random draw. Empty
input yields an empty result. Other columns may have any name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pricetrail.llm.text import word_count
from pricetrail.operators.joins import join_null_safe
from pricetrail.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    `budget` is the output size as a multiple of the corpus word count, and `max_rate` caps each
    source's sampling rate. `trials` is the number of seeds to try; with 1, each document's draw is
    independent of the others.
    """

    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0
    trials: int = 16

    def __post_init__(self) -> None:
        if self.budget <= 0 or self.max_rate <= 0 or self.trials <= 0:
            raise ValueError(
                "the budget, the largest rate and the trials must be positive"
            )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample documents to the target weights, emitting each row unchanged once per sampled copy.

    `weights` has a `weight` per `source`.
    """
    rows = docs.select(
        _source_as_string(), _sampling_hash(settings), struct("*").alias("row")
    )
    sampled = _with_copy_counts(
        rows, _compute_doc_sizes(docs, settings), weights, settings
    ).filter("copies > 0")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_mix_counts(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many copies of each row `mix_sources` emits, in a single pass over the texts.

    Columns: `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `rate`, `copies`.
    """
    doc_sizes = _compute_doc_sizes(docs, settings)
    sampled_size = (col("copies") * col("size")).alias("taken")
    return _with_copy_counts(doc_sizes, doc_sizes, weights, settings).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "rate",
        "copies",
    )


def compute_sampling_rates(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute `source_size`, `target` and `rate` per `source` from each document's `size`."""
    # Cast weights to decimal so that their sum does not depend on aggregation order.
    source_weights = weights.groupBy(_source_as_string()).agg(
        F.max("weight").cast("decimal(28, 12)").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes_with_weights = join_null_safe(source_sizes, source_weights, "source", "left")
    sources = materialize(
        sizes_with_weights.withColumn("weight", greatest("weight", lit(0)))
    )

    max_size = col("source_size") * float(settings.max_rate)
    target = least(
        col("weight") * _words_per_weight(sources, max_size, settings), max_size
    )
    rate = when(col("source_size") > 0, target / col("source_size")).otherwise(0.0)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted in code-point order with nulls last.

    Sources are numbered within range partitions, so the single-partition window only processes one
    count per partition.
    """
    sorted_sources = (
        docs.select(_source_as_string()).distinct().orderBy(asc_nulls_last("source"))
    )
    numbered = materialize(
        sorted_sources.withColumn("serial", monotonically_increasing_id())
    )
    with_partition_id = numbered.withColumn("range", shiftright("serial", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        with_partition_id.groupBy("range")
        .count()
        .select("range", offset.alias("before"))
    )
    weight_idx = (col("before") + col("serial") % (1 << _ROW_BITS)) % len(weights)
    weight = get(lit([float(w) for w in weights]), weight_idx.cast("int"))
    return with_partition_id.join(partition_offsets, "range").select(
        "source", weight.alias("weight")
    )


def _words_per_weight(
    sources: DataFrame, max_size: Column, settings: MixSettings
) -> float:
    """Compute the number of words per unit of weight by water-filling.

    Allocate the budget by weight, redistributing the excess from capped sources until no further
    source reaches its cap.
    """
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= max_size
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return words_per_weight
        remaining = settings.budget * total_size - settings.max_rate * capped_size
        words_per_weight = max(words_per_weight, remaining / float(uncapped_weight))
        prev_capped_count = capped_count


def _source_as_string() -> Column:
    """Cast `source` to string. Untyped nulls would match nothing, even in a null-safe join."""
    return col("source").cast("string").alias("source")


def _sampling_hash(settings: MixSettings) -> Column:
    return xxhash64(lit(settings.seed), "doc_id", "text").alias("lot")


def _compute_doc_sizes(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = word_count("text").alias("size")
    return materialize(
        docs.select("doc_id", _source_as_string(), size, _sampling_hash(settings))
    )


def _sample_copy_count(trial: Column) -> Column:
    """Round `rate` stochastically, rounding up with probability equal to its fractional part."""
    uniform_draw = shiftrightunsigned(xxhash64("lot", trial), 11) / 2.0**53
    return floor("rate") + (uniform_draw < col("rate") % 1).cast("long")


def _with_copy_counts(
    rows: DataFrame, doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    def score_trial(trial: Column) -> Column:
        abs_error = F.abs(
            F.sum(_sample_copy_count(trial) * col("size")) - col("target")
        )
        return struct(abs_error.alias("miss"), trial.alias("trial"))

    rates = compute_sampling_rates(doc_sizes, weights, settings)
    best_trial = array_min(
        array(*(score_trial(lit(trial)) for trial in range(settings.trials)))
    )
    by_source = join_null_safe(doc_sizes, rates, "source").groupBy(*rates.columns)
    rates_with_trial = materialize(by_source.agg(best_trial["trial"].alias("trial")))
    return join_null_safe(rows, rates_with_trial, "source").withColumn(
        "copies", _sample_copy_count(col("trial"))
    )
