"""Queries that apply the training-data operators to exported document, label and page tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from pricetrail.llm.exact_dedup import build_index
from pricetrail.llm.html_text import extract_text
from pricetrail.llm.jaccard_join import cluster_documents
from pricetrail.llm.mixing import compute_mix_counts, assign_round_robin_weights
from pricetrail.llm.packing import pack_documents, with_checksums
from pricetrail.llm.prefixes import SimilaritySettings
from pricetrail.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, evaluate_quality
from pricetrail.llm.toxicity import score_toxicity
from pricetrail.llm.url_filter import UrlTrie, classify_urls
from pricetrail.llm.warc_archive import Archive, parse_page_records
from pricetrail.sources.exports import read_table
from pricetrail.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

TOXIC_FROM_SCORE = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

# The exported pages have no fetch timestamp, but a WARC record requires a date.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and its canonical row (the largest id)."""
    return build_index(read_table(spark, tables_dir, "documents")).copy_groups()


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's connected component and edges at 85% similarity of 4-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return cluster_documents(docs, SimilaritySettings(width=4, percent=85))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return with_checksums(
        pack_documents(read_table(spark, tables_dir, "documents"))
    ).drop("ids")


def warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each page's WARC record to a content-addressed archive and read it back."""
    archive = Archive(spark, create_scratch_dir(spark, "archive"))
    archive.store_pages(read_table(spark, tables_dir, "pages"), UNKNOWN_FETCH_TIME)
    return parse_page_records(archive.records())


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and table layout."""
    pages = extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's basic metrics, a flag for short or repetitive text, and `kept`."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        read_table(spark, tables_dir, "documents"), report=metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = TOO_SHORT.rejects(metrics) | REPEATED_PHRASES.rejects(metrics)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with one of four folds held out of training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    train_labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), train_labels)
    predicted = (col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 1 to 3."""
    docs = read_table(spark, tables_dir, "documents")
    return compute_mix_counts(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page by the longest rule matching its URL; unmatched pages are allowed."""
    rules = UrlTrie(allow=ALLOWED_URLS, block=BLOCKED_URLS)
    classified = classify_urls(read_table(spark, tables_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")
