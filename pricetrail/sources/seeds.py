"""Load manually maintained CSV seed files into typed tables.

A type is inferred only if all of a column's values cast to it; otherwise the column stays a string.
A value that cannot be cast to an explicit or existing column type does not fail the load: its line
is quarantined in the lake's rejects table of the same name, along with the reason.
"""

import csv
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    min_by,
    monotonically_increasing_id,
    trim,
    when,
)

from pricetrail.errors import JobError, NoDataError, SchemaError
from pricetrail.functions.casts import safe_cast
from pricetrail.functions.columns import evaluate_once
from pricetrail.sources.lake import Lake
from pricetrail.sources.schemas import STRING, record

log = logging.getLogger(__name__)

# Candidate types for inference, narrowest first.
INFERRED_TYPES = ("boolean", "bigint", "double", "date", "timestamp_ntz")


@dataclass(frozen=True)
class SeedReport:
    """The loaded table's column types and the number of rejected lines."""

    column_types: dict[str, str]
    rejected: int


def load_csv_files(
    lake: Lake,
    name: str,
    path: str,
    type_overrides: Mapping[str, str] | None = None,
    full_refresh: bool = False,
) -> SeedReport:
    """Overwrite table `name` with the rows from the CSV files at `path`.

    All files must have the same header. Types are inferred for a new or fully refreshed table,
    except for the columns in `type_overrides`. Otherwise the table keeps its existing types.
    """
    if _is_view(lake.spark, name):
        raise JobError(f"{name} is a view, and a view cannot be loaded")
    lines = lake.spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "value AS line",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
    )
    header = _get_common_header(lines, path)
    columns = next(csv.reader([header]))
    parsed_df = _split_fields(lines.filter(col("line") != header), columns)

    table = lake.table(name)
    if table.exists and not full_refresh:
        known_types = dict(table.read().dtypes)
        if set(known_types) != set(columns):
            raise SchemaError(
                f"the header of {name} has changed; load it with a full refresh"
            )
    else:
        known_types = dict(type_overrides or {})
        if unknown_columns := set(known_types) - set(columns):
            raise SchemaError(
                f"types given for columns that {name} lacks: {sorted(unknown_columns)}"
            )
    inferred_types = _infer_types(
        parsed_df, [column for column in columns if column not in known_types]
    )
    types = {
        column: known_types.get(column) or inferred_types[column] for column in columns
    }

    casts = {
        column: safe_cast(col("fields")[column], dtype)
        for column, dtype in types.items()
    }
    reason = when(col("misshapen"), f"not {len(columns)} fields")
    for column, value in casts.items():
        cast_failed = col("fields")[column].isNotNull() & value.isNull()
        reason = reason.when(cast_failed, f"{column} is not a {types[column]}")
    checked_df = parsed_df.withColumn("reason", reason)

    rejected_df = checked_df.filter("reason IS NOT NULL").select(
        "file_name", "line", "reason"
    )
    rejected_count = lake.rejects(name).overwrite(rejected_df).read().count()
    valid_df = checked_df.filter("reason IS NULL")
    table.overwrite(
        valid_df.select(*(value.alias(column) for column, value in casts.items()))
    )
    log.info("loaded %s and rejected %d lines", name, rejected_count)
    return SeedReport(types, rejected_count)


def _get_common_header(lines: DataFrame, path: str) -> str:
    numbered_df = lines.filter("block = 0").withColumn(
        "number", monotonically_increasing_id()
    )
    first_lines = numbered_df.groupBy("file_name").agg(
        min_by("line", "number").alias("header")
    )
    headers = (
        first_lines.groupBy("header").agg(F.min("file_name")).orderBy("header").take(2)
    )
    if not headers:
        raise NoDataError(f"there are no CSV lines at {path}")
    if len(headers) > 1:
        mismatch = " but ".join(f"{file} begins {header!r}" for header, file in headers)
        raise SchemaError(f"the files' headers differ: {mismatch}")
    return headers[0].header


def _is_view(spark: SparkSession, name: str) -> bool:
    if not spark.catalog.tableExists(f"`{name}`"):
        return False
    return spark.catalog.getTable(f"`{name}`").tableType in ("VIEW", "TEMPORARY")


def _split_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse lines into `fields`, a struct of strings, and flag malformed ones in `misshapen`."""
    schema = record(**dict.fromkeys(columns, STRING), _misshapen=STRING)
    options = {"escape": '"', "columnNameOfCorruptRecord": "_misshapen"}
    parsed = evaluate_once(from_csv("line", schema.toDDL(), options))
    is_malformed = col("fields._misshapen").isNotNull() | (trim("line") == "")
    return lines.withColumn("fields", parsed).withColumn("misshapen", is_malformed)


def _infer_types(parsed_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values in each column, falling back to string."""
    if not columns:
        return {}
    candidates = (*INFERRED_TYPES, "string")
    count_exprs = [
        array(*(count(safe_cast(col("fields")[column], dtype)) for dtype in candidates))
        for column in columns
    ]
    inferred_types = {}
    for column, counts in zip(
        columns, parsed_df.filter("NOT misshapen").agg(*count_exprs).first()
    ):
        cast_counts = dict(zip(candidates, counts))
        valid_types = (
            dtype
            for dtype in INFERRED_TYPES
            if 0 < cast_counts[dtype] == cast_counts["string"]
        )
        inferred_types[column] = next(valid_types, "string")
    return inferred_types
