"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of exported
tables. All but the last return unmodified rows of `documents`. See each operator's module for how
it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm.exact_dedup import drop_exact_duplicates
from pricetrail.llm.jaccard_join import drop_near_duplicates
from pricetrail.llm.mixing import mix_sources, assign_round_robin_weights
from pricetrail.llm.packing import pack_documents, with_checksums
from pricetrail.llm.prefixes import SimilaritySettings
from pricetrail.llm.quality_rules import drop_low_quality
from pricetrail.llm.queries import SOURCE_WEIGHTS
from pricetrail.sources.exports import read_table
from pricetrail.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on 5-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs, SimilaritySettings(width=5, percent=80))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original id."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including copies, into 1,024-token sequences. Return one row per segment."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
