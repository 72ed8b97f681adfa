"""Create small DataFrames from values held on the driver."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed the rows as a literal in the query plan, so reading them starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    base_df = spark.range(0, 1, numPartitions=1).limit(1 if records else 0)
    return base_df.select(inline(from_json(lit(records_json), ArrayType(schema))))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)
