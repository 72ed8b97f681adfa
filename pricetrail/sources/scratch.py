"""Working space on the cluster's shared storage, named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricetrail.errors import JobError
from pricetrail.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetrail-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    file_system, path = files.resolve(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to temporary Parquet files and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual data
    size, so a later join broadcasts the result only if it is small.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession, "rows"))


@contextmanager
def briefly_materialized(
    df: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch directory when the context exits.

    Setting `partition_by` enables partition pruning for filters on that column.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "rows")
    try:
        yield _write_and_read_back(df, scratch_dir, partition_by)
    finally:
        _delete_scratch_dir(df.sparkSession, scratch_dir)


class IterationMaterializer:
    """Materializes the result of each loop iteration, keeping only the latest in storage."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous iteration's result, making it unreadable."""
        previous_dir, self._folder = self._folder, create_scratch_dir(
            df.sparkSession, "pass"
        )
        materialized_df = _write_and_read_back(df, self._folder)
        if previous_dir:
            _delete_scratch_dir(df.sparkSession, previous_dir)
        return materialized_df


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    file_system, path = files.resolve(spark, scratch_dir)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, "append", partitionBy=partition_by, compression="zstd")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df
