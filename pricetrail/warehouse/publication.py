"""Publish the star schema to the Spark catalog under stable names, for use without this library.

A stored table's directory also contains its earlier versions. Its files are therefore registered as
an external table in the `lake_files` schema and exposed through a view of the active partitions.
Publishing redefines that view atomically; until then, readers see the previous version.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pricetrail.errors import NoDataError
from pricetrail.sources import files
from pricetrail.sources.lake import Lake
from pricetrail.sources.schemas import PARTITION_COLUMNS, SILVER, STRING, extend_schema
from pricetrail.sources.table import Table
from pricetrail.warehouse.declarations import DECLARED_SCHEMAS
from pricetrail.warehouse.raw import RAW_LISTINGS
from pricetrail.warehouse.staging import (
    MEASURES,
    READING_KEY,
    STAGED_NAMES,
    STAGED_TYPES,
)

FILES_SCHEMA = "lake_files"

# Stored for internal joins but excluded from the published views.
_UNPUBLISHED_COLUMNS = {"fact_price_change": {"hour"}}


def publish_catalog(lake: Lake, gold: str = "gold", staging: str = "staging") -> None:
    """Publish the stored dimensions and facts in schema `gold`, and the two views in `staging`."""
    spark = lake.spark
    tables = [lake.table(name) for name in DECLARED_SCHEMAS]
    if missing := [table.name for table in tables if not table.exists]:
        raise NoDataError(f"{lake.root} lacks {missing}; build the models first")
    for schema in (gold, staging, FILES_SCHEMA):
        location = files.qualify_path(spark, f"{lake.root}/catalog/{schema}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {{home}}", home=location
        )

    # Dimensions are declared, and so published, before facts, so readers never see orphaned keys.
    for table in tables:
        columns = [
            c
            for c in DECLARED_SCHEMAS[table.name]
            if c not in _UNPUBLISHED_COLUMNS.get(table.name, ())
        ]
        _define_view(
            spark, f"`{gold}`.{table.name}", columns, _current_version_source(table)
        )

    if (raw := lake.table(RAW_LISTINGS)).partitions:
        listings = _current_version_source(raw)
    else:
        listings = _register_files(
            spark, "silver", lake.silver, SILVER, PARTITION_COLUMNS
        )
    _define_view(
        spark,
        f"`{staging}`.stg_listings",
        list(map(_staged_column_sql, SILVER.names)),
        listings,
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(READING_KEY)} ORDER BY category_slug)"
    _define_view(
        spark,
        f"`{staging}`.stg_price_readings",
        [*READING_KEY, *MEASURES, "crawled_at"],
        f"(SELECT *, {rank} AS rank FROM `{staging}`.stg_listings) WHERE rank = 1",
    )


def _staged_column_sql(column: str) -> str:
    expr = (
        f"CAST({column} AS {STAGED_TYPES[column]})"
        if column in STAGED_TYPES
        else column
    )
    return f"{expr} AS {STAGED_NAMES.get(column, column)}"


def _current_version_source(table: Table) -> str:
    """Register the table's files and return the SQL after `FROM` that reads its current version."""
    partition_cols = ["write_id", *filter(None, [table.partition_by])]
    schema = extend_schema(table.schema, write_id=STRING)
    external_table = _register_files(
        table.spark, table.name, f"{table.path}/data", schema, partition_cols
    )
    path_expr = " || '/' || ".join(
        f"'{column}=' || string({column})" for column in partition_cols
    )
    active_paths = ", ".join(f"'{path}'" for path in table.folders or [""])
    return f"{external_table} WHERE {path_expr} IN ({active_paths})"


def _register_files(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str],
) -> str:
    """Register an external table and return its name, suffixed with a location and schema hash."""
    location = files.qualify_path(spark, path)
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    table = f"{FILES_SCHEMA}.{name}_{sha256(f'{location} {columns}'.encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet"
        f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {{location}}",
        location=location,
    )
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    return table


def _define_view(
    spark: SparkSession, name: str, columns: Sequence[str], source: str
) -> None:
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS SELECT {', '.join(columns)} FROM {source}")
