"""Read a flat lake export (one `<name>.parquet` per table) and restore its directory layout.

Reports read an export directly. File-based jobs run on a restored copy, so the
export itself is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, regexp_extract

from pricetrail.sources import layers, schemas
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_literal_df

# Tables with a fixed schema. For any other table, the schema is inferred from its Parquet files.
TABLE_SCHEMAS = {
    "crawl_categories": schemas.CRAWL_CATEGORIES,
    "listing_pages": schemas.LISTING_PAGES,
    "bronze_lines": schemas.BRONZE_LINES,
    "silver_listings": schemas.SILVER,
    "product_history": schemas.PRODUCT_HISTORY,
    "sale_calendar": schemas.SALE_CALENDAR,
}

_LINES_PER_CSV_PART = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an exported table by name."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{tables_dir}/{name}.parquet")


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the exported Silver listings."""
    return read_table(spark, tables_dir, "silver_listings")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the exported Bronze lines, adding partition columns parsed from their file paths."""
    partition_columns = {
        column: regexp_extract("file_path", f"/{column}=([^/]*)/", 1)
        for column in schemas.PARTITION_COLUMNS
    }
    return read_table(spark, tables_dir, "bronze_lines").withColumns(partition_columns)


def restore_bronze(lake: Lake, tables_dir: str) -> None:
    """Write the exported lines to the lake's Bronze layer."""
    layers.copy_to_bronze(read_lines(lake.spark, tables_dir), lake.bronze)


def restore_silver(lake: Lake, tables_dir: str) -> None:
    """Write the exported listings to the lake's Silver layer."""
    layers.copy_to_silver(read_listings(lake.spark, tables_dir), lake.silver)


def restore_csv(lines_df: DataFrame, header: str, output_dir: str) -> None:
    """Write exported CSV lines back to files, each starting with the header.

    Large files are split into parts by `line_id`. Empty input produces one header-only file.
    """
    part = floor(col("line_id") / _LINES_PER_CSV_PART)
    body_df = lines_df.filter(col("line") != header).withColumn("part", part)
    parts_df = body_df.select("file_name", "part").distinct()
    if parts_df.isEmpty():
        parts_df = create_literal_df(
            lines_df.sparkSession, [("empty.csv", 0)], "file_name string, part long"
        )
    with_headers_df = body_df.unionByName(
        parts_df.withColumn("line", lit(header)), allowMissingColumns=True
    )
    sorted_df = with_headers_df.repartition(*parts_df.columns).sortWithinPartitions(
        *parts_df.columns, "line_id"
    )
    sorted_df.select(*parts_df.columns, "line").write.partitionBy(
        *parts_df.columns
    ).text(output_dir)
