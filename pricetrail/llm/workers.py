"""Helpers for running this library in executor Python workers with low memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail.sources import files
from pricetrail.sources.scratch import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-workers.zip"

# Text processing needs about 20x the input size in memory, so use 1/8 of Spark's default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so workers don't need it installed.

    Skipped if the package was imported from an archive, since `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    archive_path = f"{create_scratch_dir(spark, 'code')}/{_ARCHIVE}"
    files.create_file_atomically(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package and apply `func` with `mapInArrow`. Sets the session batch size if unset."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def apply_and_release_memory(batches: Batches) -> Batches:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)
