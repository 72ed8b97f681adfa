"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row key tie digest size copies rate weight draw kept words n_words bucket entry_id host"
    " payload address position score lot toxic part turns ids count col a.b"
).split()


def table(rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(table(rows, schema))


def export(output_dir: Path, **tables: pa.Table) -> str:
    """Write the tables as Parquet files in the layout the queries expect."""
    for name, rows in tables.items():
        pq.write_table(rows, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_clashing_columns(rows: DataFrame, *excluded: str) -> DataFrame:
    """Add a map column and columns whose names collide with the operators' internal columns."""
    extra_columns = {
        name: lit(name) for name in CLASHING_COLUMNS if name not in excluded
    }
    return rows.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"x{rng.randrange(9)}"] * rng.randint(0, 1)
    return " ".join(words)


LONG_TEXT = generate_text(0, 60_000)

# Covers null and duplicate IDs, duplicate rows, and null, empty, blank, short and very long texts.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, None),
    (4, "Tea"),
    (5, "tea"),
    (None, "tea"),
    (6, generate_text(1, 80)),
    (6, generate_text(1, 80)),
    (6, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (None, generate_text(3, 80)),
    (-9, "É\u00a0é \U0001fad6\x0bpot\x00 <|endoftext|>"),
    (2**62, LONG_TEXT),
    (7, LONG_TEXT + " more"),
]
