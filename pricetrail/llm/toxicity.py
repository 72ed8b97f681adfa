"""Toxicity scoring with k-nearest neighbors (kNN) over TF-IDF cosine similarity.

Toxic content is often a few words in a long text, so neighbors over the full vocabulary would only
share a topic. Features are therefore limited to terms associated with the toxic label by a
likelihood-ratio test, as in Yang and Pedersen, "A Comparative Study on Feature Selection in Text
Categorization" (1997). An extra `ANY_WORD` feature counts all words, so cosine similarity can
distinguish one incidental match from many. There is no built-in word list. Document frequencies
are computed over the whole corpus.

The training examples are a bounded sample (see `KnnSettings`). Duplicates and near-duplicates are
removed, since all of their words would otherwise look significant. The index is broadcast and the
search is exact, so the corpus is never shuffled. Votes are weighted by inverse distance and
calibrated to probabilities by Platt scaling (Platt, 1999) on leave-one-out votes. A score depends
only on the text.

Edge cases: a text that is null, empty or has no words has no neighbors and is scored as a vote of
0. Labels with a null id or value are ignored, and conflicting labels resolve to toxic. With no
examples, every score is 0. Rows with null or duplicate ids are scored normally. Ties between
neighbors are broken deterministically. Empty input returns an empty result. Extra columns are
ignored regardless of their names.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from pricetrail.llm.arrays import (
    to_list_array,
    flatten_lists,
    slice_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from pricetrail.llm.block_max import BlockMaxIndex
from pricetrail.llm.shingles import build_shingle_sets
from pricetrail.llm.terms import ANY_WORD, count_terms
from pricetrail.llm.text import sanitize_utf8
from pricetrail.llm.workers import Batches, map_batches
from pricetrail.sources.scratch import materialize

_VOTES_SCHEMA = (
    "vote double, evidence array<struct<doc_id: long, cosine: double, toxic: boolean>>"
)
_SLICE_BYTES = 8 << 20
_VOTE_DECIMALS = 3

# Word count cap, beyond which document length no longer dilutes the other term weights.
_LONG_TEXT = 1_000

# Added to every cosine distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.01


@dataclass(frozen=True)
class KnnSettings:
    """Model size limits, feature selection thresholds and the number of neighbors.

    Up to `most_examples` labelled rows are sampled by id hash, and as many as fit in
    `most_postings` are indexed. The defaults keep the broadcast index under 100 MB. A term needs a
    G statistic of at least `least_evidence`, which about 1 in 2,000 terms reach by chance. In large
    samples even weakly associated common words pass that test, so a term's odds ratio must also
    exceed `least_odds_ratio`. This keeps the vectors sparse.
    """

    most_examples: int = 40_000
    most_postings: int = 3_000_000
    most_terms: int = 2_000
    least_evidence: float = 12.0
    least_odds_ratio: float = 3.0
    neighbors: int = 15


@dataclass(frozen=True)
class _KnnModel:
    index: BlockMaxIndex
    idf: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbors: int


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: KnnSettings = KnnSettings()
) -> DataFrame:
    """Return each row's `doc_id`, calibrated `score`, raw `vote` and neighbors (`evidence`).

    `labels` marks a subset of `doc_id`s as `toxic` (1) or not (0).
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    examples = _examples(texts, labels, settings)
    vocabulary = _select_terms(examples, settings)
    vectors = materialize(_vectorize(texts, vocabulary))
    train_table = _collect_within_budget(
        materialize(_vectorize(examples, vocabulary)), settings
    )

    idf = _compute_idf(vectors, len(vocabulary))
    index = _build_index(train_table, idf, settings)
    doc_ids = train_table["doc_id"].to_numpy()
    toxic = train_table["toxic"].to_numpy()
    model_bc = spark.sparkContext.broadcast(
        _KnnModel(index, idf, doc_ids, toxic, settings.neighbors)
    )

    def predict_votes(df: DataFrame, passthrough_col: str) -> DataFrame:
        schema = f"{df.select(passthrough_col).schema.toDDL()}, {_VOTES_SCHEMA}"
        return map_batches(
            df,
            lambda batches: _predict_batches(batches, model_bc.value, passthrough_col),
            schema,
        )

    train_df = spark.createDataFrame(
        train_table.append_column("itself", [np.arange(train_table.num_rows)])
    )
    train_votes = predict_votes(
        train_df.repartition(spark.sparkContext.defaultParallelism), "toxic"
    )
    doc_votes = predict_votes(vectors.withColumn("itself", lit(-1)), "doc_id")
    return doc_votes.select(
        "doc_id", _fit_calibration(train_votes).alias("score"), "vote", "evidence"
    )


def compute_tfidf_vectors(
    terms: pa.Array, counts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors as flat term ids, weights and per-row lengths.

    Term 0 (`ANY_WORD`) uses the cube root of its capped count, so that document length cannot
    outweigh a toxic term.
    """
    (term_ids, lengths), (occurrences, _) = flatten_lists(terms), flatten_lists(counts)
    tf = np.where(
        term_ids == 0, np.cbrt(np.minimum(occurrences, _LONG_TEXT)), occurrences
    )
    weights = tf * idf[term_ids]
    row_indices = lengths_to_parent_indices(lengths)
    return (
        term_ids,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        lengths,
    )


def fit_sigmoid(votes: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope from the `toxic` and `total` counts per vote."""
    n_toxic = toxic.sum()
    n_clean = (total - toxic).sum()
    targets = toxic * (n_toxic + 1) / (n_toxic + 2) + (total - toxic) / (n_clean + 2)
    design = np.column_stack([np.ones(len(votes)), votes])
    # Boehning's bound on the Hessian guarantees that each step improves the likelihood.
    step = np.linalg.pinv(design.T * total @ design / 4)
    coefs = np.zeros(2)
    for _ in range(5_000):
        coefs += step @ design.T @ (targets - total / (1 + np.exp(-design @ coefs)))
    return coefs


def _examples(texts: DataFrame, labels: DataFrame, settings: KnnSettings) -> DataFrame:
    """Sample labelled texts, deduplicating by min shingle hash, max shingle hash and `doc_id`."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.most_examples)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    sample = materialize(
        labelled.withColumns(
            {"lot": xxhash64("text"), "row": monotonically_increasing_id()}
        )
    )
    signatures = map_batches(
        sample, _sign, "lot long, doc_id long, row long, low long, high long"
    )
    for dedup_key in ("low", "high", "doc_id"):
        signatures = (
            signatures.groupBy(dedup_key)
            .agg(F.min(struct("*")).alias("one"))
            .select("one.*")
        )
    return sample.join(
        broadcast(materialize(signatures.select("row"))), "row", "left_semi"
    )


def _sign(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingles, sizes = build_shingle_sets(batch["text"], width=5)
        padded, offsets = np.append(shingles.view(np.int64), 0), lengths_to_offsets(
            sizes
        )
        low, high = (
            np.where(sizes > 0, padded[idx], 0)
            for idx in (offsets[:-1], offsets[1:] - 1)
        )
        keys = batch.select(["lot", "doc_id", "row"])
        yield keys.append_column("low", pa.array(low)).append_column(
            "high", pa.array(high)
        )


def _select_terms(examples: DataFrame, settings: KnnSettings) -> pa.StringArray:
    """Return `ANY_WORD`, then the terms whose presence or repetition best indicates toxicity."""
    n_toxic, n_all = examples.agg(count_if("toxic"), count("*")).first()
    schema = "term string, uses long, toxic long, total long"
    term_counts = map_batches(
        examples.select("text", "toxic"), _count_term_labels, schema
    )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0) for n in (toxic, total - toxic)
        )

    toxic, total = F.sum("toxic"), F.sum("total")
    split_ll = log_likelihood(toxic, total) + log_likelihood(
        n_toxic - toxic, n_all - total
    )
    g_statistic = 2 * (split_ll - log_likelihood(lit(n_toxic), lit(n_all)))
    clean, n_clean = total - toxic, n_all - n_toxic
    exceeds_odds_ratio = toxic * (
        n_clean - clean
    ) > settings.least_odds_ratio * clean * (n_toxic - toxic)
    ranked_terms = (
        term_counts.filter(col("term") != ANY_WORD)
        .groupBy("term", "uses")
        .agg(when(exceeds_odds_ratio, g_statistic).alias("evidence"))
        .filter(col("evidence") >= settings.least_evidence)
        .groupBy("term")
        .agg(F.max("evidence").alias("evidence"))
        .orderBy(desc("evidence"), "term")
    )
    return pa.array(
        [ANY_WORD, *(row.term for row in ranked_terms.take(settings.most_terms))]
    )


def _count_term_labels(batches: Batches) -> Batches:
    """Count toxic and total examples per term and minimum term frequency (`uses`)."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        vocabulary, terms, counts = count_terms(batch["text"])
        (term_ids, lengths), (occurrences, _) = flatten_lists(terms), flatten_lists(
            counts
        )
        is_toxic = np.repeat(batch["toxic"].to_numpy(False), lengths)
        for min_tf in (1, 2, 3):
            meets_min_tf = occurrences >= min_tf
            toxic = np.bincount(
                term_ids[meets_min_tf & is_toxic], minlength=len(vocabulary)
            )
            total = np.bincount(term_ids[meets_min_tf], minlength=len(vocabulary))
            columns = {
                "term": vocabulary,
                "uses": np.full(len(total), min_tf),
                "toxic": toxic,
            }
            yield pa.record_batch({**columns, "total": total}).filter(total > 0)


def _vectorize(df: DataFrame, vocabulary: pa.StringArray) -> DataFrame:
    """Replace the `text` column with term ids (`terms`) and their `counts`."""

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            _, terms, counts = count_terms(batch["text"], vocabulary)
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("terms", terms).append_column(
                "counts", counts
            )

    schema = f"{df.drop('text').schema.toDDL()}, terms array<int>, counts array<int>"
    return map_batches(df, vectorize_batches, schema)


def _collect_within_budget(vectors: DataFrame, settings: KnnSettings) -> pa.Table:
    """Collect example vectors in text hash (`lot`) order, up to the postings limit."""
    sizes = vectors.select("lot", size("terms").alias("size")).toArrow().sort_by("lot")
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"]), settings.most_postings, side="right"
    )
    if cutoff < sizes.num_rows:
        vectors = vectors.filter(col("lot") < sizes["lot"][cutoff].as_py())
    return vectors.toArrow().sort_by("lot")


def _build_index(
    train_table: pa.Table, idf: np.ndarray, settings: KnnSettings
) -> BlockMaxIndex:
    """Index the first k + 1 examples per distinct vector; later ones can never be neighbors."""
    terms, weights, lengths = compute_tfidf_vectors(
        train_table["terms"], train_table["counts"], idf
    )
    seen = Counter()
    example_mask = np.zeros(len(lengths), dtype=bool)
    for i, (_, _, vector_key) in enumerate(_iter_vectors(terms, weights, lengths)):
        example_mask[i] = seen[vector_key] <= settings.neighbors
        seen[vector_key] += 1
    posting_mask = np.repeat(example_mask, lengths)
    return BlockMaxIndex(
        terms[posting_mask], weights[posting_mask], lengths * example_mask, len(idf)
    )


def _iter_vectors(
    terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        row_terms = terms[start:end]
        row_weights = weights[start:end]
        yield row_terms, row_weights, row_terms.tobytes() + row_weights.tobytes()


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(n_terms)
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + vectors.count()) / (1 + frequencies))


def _fit_calibration(train_votes: DataFrame) -> Column:
    """Fit Platt scaling on labelled votes and return a column mapping `vote` to a probability."""
    vote_bins = train_votes.groupBy(F.round("vote", _VOTE_DECIMALS))
    counts = sorted(vote_bins.agg(count_if("toxic"), count("*")).collect())
    if not counts:
        return lit(0.0)
    intercept, slope = map(float, fit_sigmoid(*np.array(counts, dtype=np.float64).T))
    return 1 / (1 + exp(-intercept - slope * col("vote")))


def _predict_batches(
    batches: Batches, model: _KnnModel, passthrough_col: str
) -> Batches:
    for batch in batches:
        neighbors, cosines = zip(*_find_neighbors(batch, model))
        lengths = np.array([len(row_neighbors) for row_neighbors in neighbors])
        neighbors, cosines, row_indices = (
            np.concatenate(neighbors),
            np.concatenate(cosines),
            lengths_to_parent_indices(lengths),
        )
        weights = 1 / (1 - cosines + _MIN_DISTANCE)
        toxic = model.toxic[neighbors]
        toxic_weight = np.bincount(row_indices, weights * toxic, len(lengths))
        votes = toxic_weight / np.where(
            lengths > 0, np.bincount(row_indices, weights, len(lengths)), 1.0
        )
        evidence = pa.StructArray.from_arrays(
            [model.doc_ids[neighbors], cosines, toxic], ["doc_id", "cosine", "toxic"]
        )
        columns = {
            passthrough_col: batch[passthrough_col],
            "vote": votes,
            "evidence": to_list_array(evidence, lengths),
        }
        yield pa.record_batch(columns)


def _find_neighbors(
    batch: pa.RecordBatch, model: _KnnModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's neighbor indices and cosine similarities, excluding index `itself`."""
    vectors = _iter_vectors(
        *compute_tfidf_vectors(batch["terms"], batch["counts"], model.idf)
    )
    cache = {}
    for (terms, weights, vector_key), self_index in zip(
        vectors, batch["itself"].to_pylist()
    ):
        if vector_key not in cache:
            cache[vector_key] = model.index.nearest(terms, weights, model.neighbors + 1)
        neighbors, cosines = cache[vector_key]
        top_k = np.flatnonzero(neighbors != self_index)[: model.neighbors]
        yield neighbors[top_k], cosines[top_k]
