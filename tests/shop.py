"""Test data builders for a fictional shop's listings, pages and Bronze files."""

import gzip
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources import schemas
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_literal_df

DAY = "2026-01-12"


def categories(spark: SparkSession) -> DataFrame:
    """Return the two categories that a full crawl covers."""
    return create_literal_df(
        spark, [(11, "cups"), (12, "pots")], schemas.CRAWL_CATEGORIES
    )


def listing(product: int | None = 1, day: str = DAY, **overrides) -> dict:
    """Build one Bronze listing record."""
    return {
        "id": product,
        "name": f"Teapot {product}",
        "url_key": "teapot",
        "price": 100,
        "list_price": 0,
        "original_price": 120,
        "seller_id": 5,
        "_category_id": 12,
        "_page": 1,
        "_crawled_at": f"{day}T05:00:06+00:00",
        **overrides,
    }


def write_bronze_file(
    lake: Lake,
    lines: list[dict | str],
    day: str = DAY,
    hour: str = "06",
    category: str = "pots",
    file_name: str = "listings.jsonl.gz",
) -> None:
    """Write one Bronze file the way a crawler would, without Spark."""
    partition_dir = Path(
        lake.bronze, f"dt={day}", f"hour={hour}", f"category={category}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    (partition_dir / file_name).write_bytes(gzip.compress(text.encode()))


def silver_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build Silver listings from partial rows, defaulting to product 1 in a single partition."""
    defaults = {"product_id": 1, "dt": DAY, "hour": "06", "category": "pots"}
    full_rows = [
        [{**defaults, **row}.get(name) for name in schemas.SILVER.names] for row in rows
    ]
    return create_literal_df(spark, full_rows, schemas.SILVER)


def export_by_category(spark: SparkSession, output_dir: Path, *days: str) -> DataFrame:
    """Export ten products a day per category, with one category per core and one file each."""
    path = str(output_dir / "silver_listings.parquet")
    for category_idx in range(spark.sparkContext.defaultParallelism):
        rows = (
            {
                "product_id": 10 * category_idx + n,
                "category": f"c{category_idx}",
                "dt": day,
                "price": 5,
            }
            for n in range(10)
            for day in days
        )
        silver_rows(spark, *rows).coalesce(1).write.parquet(path, "append")
    return spark.read.parquet(path)
