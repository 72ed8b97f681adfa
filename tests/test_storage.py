"""Tests for table storage, scratch directories and CSV seeds."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pricetrail.errors import ConcurrentWriteError, JobError, NoDataError, SchemaError
from pricetrail.sources import seeds
from pricetrail.sources import table as tables
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.scratch import (
    briefly_materialized,
    materialize,
    create_scratch_dir,
)
from tests.support import row_multiset, data_files, inject_task_failure, values


def notes(spark, *rows):
    return create_literal_df(spark, rows, "part string, n int")


def test_special_partition_values_round_trip(spark, lake):
    partition_values = [None, "007", "a=b/c", "50%", "[*]", "a b", "ấm"]
    rows = [(partition, index) for index, partition in enumerate(partition_values)]
    lake.table("t", partition_by="part").overwrite(notes(spark, *rows))
    table = lake.table("t")
    assert table.partitions == set(partition_values)
    assert row_multiset(table.read()) == row_multiset(rows)
    assert values(table.read({None, "[*]"}), "n") == [0, 4]


def test_replacing_partition_does_not_modify_existing_files(spark, lake):
    table = lake.table("t", "part").overwrite(notes(spark, ("a", 1), ("b", 2)))
    files_before = data_files(table.path)
    table.replace({"a"}, notes(spark, ("a", 3), ("b", 4)))
    assert values(table.read(), "n") == [2, 3, 4]
    assert files_before.items() <= data_files(table.path).items()
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=a"
    ]


@pytest.mark.parametrize("change", ["overwrite", "append"])
def test_failed_write_leaves_table_unchanged(spark, lake, change):
    table = lake.table("t").overwrite(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, change)(
            inject_task_failure(spark.range(100, numPartitions=20), "id", 99)
        )
    assert values(lake.table("t").read(), "id") == [0, 1]


def test_cleanup_only_deletes_replaced_folders_from_current_run(spark, lake):
    table = lake.table("t", "part").overwrite(notes(spark, ("a", 0)))
    tables._own_folders.pop(table.path)
    previous_run_files = data_files(table.path)
    table.replace({"a"}, notes(spark, ("a", 1), ("b", 1)))
    for n in range(2, 8):
        table.replace({"a"}, notes(spark, ("a", n)))
    assert values(table.read(), "n") == [1, 7]
    assert previous_run_files.items() <= data_files(table.path).items()
    assert len(table.unused_folders()) == 1 + tables.RETAINED_VERSIONS


def test_rejects_high_cardinality_partition_column(spark, lake):
    with pytest.raises(JobError, match="too many values"):
        lake.table("t", "id").partitions_of(spark.range(tables.MAX_PARTITIONS + 1))


def test_stale_writer_cannot_overwrite_newer_version(spark, lake):
    first_writer = lake.table("t")
    stale_writer = lake.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(5, 6))
    assert values(lake.table("t").read(), "id") == [0]


def test_new_table_handle_resolves_latest_version(spark, lake):
    table = lake.table("t").overwrite(spark.range(1))
    for version in range(2, 20):
        table.append(spark.range(1, numPartitions=1))
        assert lake.table("t").version == version


def test_append_rejects_missing_columns(spark, lake):
    table = lake.table("t").overwrite(notes(spark, ("a", 1)))
    with pytest.raises(SchemaError, match="lack stored columns"):
        table.append(notes(spark, ("b", 2)).drop("n"))


def test_compaction_rewrites_only_fragmented_partitions(spark, lake):
    table = lake.table("t", "part").overwrite(notes(spark, ("a", 0), ("b", 1)))
    table.append(notes(spark, ("a", 2))).append(notes(spark, ("a", 3)))
    unfragmented_files = table.read({"b"}).inputFiles()
    table.consolidate(most_folders=2)
    assert len({Path(file).parent for file in table.read({"a"}).inputFiles()}) == 1
    assert table.read({"b"}).inputFiles() == unfragmented_files
    assert values(table.read(), "n") == [0, 1, 2, 3]


def test_truncate_preserves_schema_and_reading_missing_table_raises(spark, lake):
    truncated_df = lake.table("t").overwrite(notes(spark, ("a", 1))).truncate().read()
    assert (truncated_df.dtypes, truncated_df.count()) == (
        [("part", "string"), ("n", "int")],
        0,
    )
    with pytest.raises(NoDataError):
        lake.table("missing").read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert values(df, "id") == [0, 1, 2]


def test_briefly_materialized_cleans_up_on_exit(spark):
    with briefly_materialized(spark.range(3)) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert folder.exists() and df.count() == 3
    assert not folder.exists() and folder.parent.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "rows")


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    # Synthetic seller data with deliberate data entry errors.
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'id,name,code,ok\n1,"Tea, ""Ltd""",007,TRUE\n2,,010,false\n'
    )
    (folder / "b.csv").write_text(
        "id,name,code,ok\n3,Pots ,1,True\nx,Cups,2,true\n4,Short\n"
    )
    return folder


def test_seed_infers_types_and_quarantines_malformed_rows(lake, csv_folder):
    declared_types = {"id": "bigint", "code": "string"}
    report = seeds.load_csv_files(lake, "sellers", str(csv_folder), declared_types)
    assert list(report.column_types.values()) == [
        "bigint",
        "string",
        "string",
        "boolean",
    ]
    assert row_multiset(lake.table("sellers").read()) == row_multiset(
        [
            (1, 'Tea, "Ltd"', "007", True),
            (2, None, "010", False),
            (3, "Pots ", "1", True),
        ]
    )
    reasons = values(lake.rejects("sellers").read(), "reason")
    assert (report.rejected, reasons) == (2, ["id is not a bigint", "not 4 fields"])


def test_seed_infers_string_for_undeclared_mixed_type_column(lake, tmp_path):
    (tmp_path / "codes.csv").write_text("code,unused\n100,\n200,\n300,\nA17,\nB22,\n")
    report = seeds.load_csv_files(lake, "codes", str(tmp_path / "codes.csv"))
    assert report == seeds.SeedReport(
        {"code": "string", "unused": "string"}, rejected=0
    )
    assert values(lake.table("codes").read(), "code") == [
        "100",
        "200",
        "300",
        "A17",
        "B22",
    ]


def test_seed_rejects_mismatched_headers(lake, tmp_path):
    (tmp_path / "a.csv").write_text("name,city\nPots,Hue\n")
    (tmp_path / "b.csv").write_text("city,name\nHanoi,Cups\n")
    with pytest.raises(
        SchemaError, match="b.csv begins 'city,name' but .*a.csv begins"
    ):
        seeds.load_csv_files(lake, "sellers", f"{tmp_path}/*.csv")
    assert not lake.table("sellers").exists


def test_seed_preserves_column_types_until_full_refresh(lake, csv_folder):
    seeds.load_csv_files(lake, "sellers", str(csv_folder), {"code": "string"})
    seeds.load_csv_files(lake, "sellers", str(csv_folder / "a.csv"))
    assert values(lake.table("sellers").read(), "code") == ["007", "010"]
    seeds.load_csv_files(lake, "sellers", str(csv_folder / "a.csv"), full_refresh=True)
    assert values(lake.table("sellers").read(), "code") == [7, 10]


def test_seed_cannot_replace_view(spark, lake, csv_folder):
    spark.range(1).createOrReplaceTempView("seller_view")
    with pytest.raises(JobError, match="is a view"):
        seeds.load_csv_files(lake, "seller_view", str(csv_folder))
