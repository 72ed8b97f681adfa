"""Test restoring exported tables to partition directories without unnecessary shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricetrail.sources import exports, layers
from pricetrail.sources.folders import scanning_in
from tests.shop import DAY, export_by_category, silver_rows
from tests.support import SimulatedKill, row_multiset, data_folders, session_settings


def test_restore_silver_skips_shuffle_for_prepartitioned_listings(
    spark, lake, tmp_path, monkeypatch
):
    listings_df = export_by_category(spark, tmp_path, DAY)
    monkeypatch.setattr(layers, "by_folder", lambda df: pytest.fail("shuffled"))
    exports.restore_silver(lake, str(tmp_path))
    assert row_multiset(layers.read_silver(spark, lake.silver)) == row_multiset(
        listings_df
    )
    metadata = pq.read_metadata(next(Path(lake.silver).rglob("part-*")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_restore_silver_writes_one_file_per_partition_for_unclustered_input(
    spark, lake, tmp_path
):
    listings_df = silver_rows(
        spark, *({"product_id": n, "hour": f"0{n % 2}"} for n in range(200))
    )
    listings_df.repartition(8, "product_id").write.parquet(
        str(tmp_path / "silver_listings.parquet")
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        exports.restore_silver(lake, str(tmp_path))
    assert row_multiset(layers.read_silver(spark, lake.silver)) == row_multiset(
        listings_df
    )
    assert len(data_folders(lake.silver)) == 2


def test_min_scan_partitions_setting_is_restored_on_context_exit(spark):
    config_key = "spark.sql.files.minPartitionNum"
    with pytest.raises(SimulatedKill), scanning_in(spark, 9000):
        assert spark.conf.get(config_key) == "9000"
        raise SimulatedKill
    assert spark.conf.get(config_key, None) is None
    with session_settings(spark, {config_key: "3"}):
        with scanning_in(spark, 9000):
            assert spark.conf.get(config_key) == "9000"
        assert spark.conf.get(config_key) == "3"


def test_restore_bronze_skips_shuffle_for_prepartitioned_lines(
    spark, lake, tmp_path, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 3 * parallelism, 1, parallelism).selectExpr(
        "id AS line_id",
        f"concat('bronze/dt={DAY}/hour=06/category=', id div 3, '/listings.jsonl.gz') AS file_path",
        "to_json(struct(id)) AS line",
    ).write.parquet(str(tmp_path / "bronze_lines.parquet"))
    monkeypatch.setattr(layers, "by_folder", lambda df: pytest.fail("shuffled"))
    exports.restore_bronze(lake, str(tmp_path))
    lines_df = exports.read_lines(spark, str(tmp_path)).select(*layers.BRONZE.names)
    assert row_multiset(layers.read_bronze(spark, lake.bronze)) == row_multiset(
        lines_df
    )
