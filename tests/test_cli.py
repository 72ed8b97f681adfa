"""Test the CLI end to end, from ingesting fetched pages to validating the warehouse."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day

from pricetrail.cli import main
from pricetrail.history.products import get_product_history
from pricetrail.streaming import feed
from tests.awkward_tables import write_tables
from tests.shop import listing, write_bronze_file
from tests.support import row_multiset, data_folders, to_tuples, values


def test_runs_daily_jobs_individually(lake, tmp_path):
    response = {
        "response_id": 1,
        "crawled_at": "2026-01-12T05:00:00+00:00",
        "category_token": "pots",
        "page": 1,
        "http_status": 200,
        "payload": json.dumps(
            {"data": [{"id": 1, "price": 10}, {"id": 2, "price": 20}]}
        ),
    }
    category = {"category_id": 12, "category": "pots"}
    tables_dir = write_tables(
        tmp_path, {"listing_pages": [response], "crawl_categories": [category]}
    )
    categories_arg = f"--categories={tables_dir}/crawl_categories.parquet"

    def run_job(job: str, *arguments: str) -> int:
        return main([job, lake.root, *arguments])

    assert run_job("land", f"{tables_dir}/listing_pages.parquet", categories_arg) == 0
    assert run_job("daily", "2026-01-12", "12", categories_arg) == 1
    assert run_job("sql", "SELECT * FROM fact_price_daily") == 1
    assert run_job("gate", "2026-01-12", "12", categories_arg, "--min-rows=2") == 0
    assert run_job("silver", "2026-01-11") == 1
    assert run_job("silver", "2026-01-12") == 0
    assert run_job("compact", "2026-01") == 0
    assert (
        run_job("load")
        == run_job("snapshot")
        == run_job("models")
        == run_job("test")
        == 0
    )
    assert run_job("check-grain") == run_job("relabel") == run_job("unused") == 0
    assert run_job("publish", "--gold=shop", "--staging=shop_staging") == 0
    assert lake.spark.table("shop.dim_product").count() == 2
    assert run_job("check-listings", "2026-01-12") == 0
    assert lake.rejects("seller_present").read().count() == 2
    assert data_folders(lake.compacted) == ["category=pots/month=2026-01"]

    prices_sql = """
        SELECT product_id, price, dow
        FROM fact_price_daily JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)"""
    assert run_job("sql", prices_sql, f"--output={tmp_path}/prices") == 0
    assert sorted(to_tuples(pq.read_table(tmp_path / "prices"))) == [
        (1, 10, 1),
        (2, 20, 1),
    ]


def test_passes_history_settings_and_shop_url_to_jobs(lake):
    def read_versions():
        return row_multiset(
            get_product_history(lake).read().select("name", "url", day("valid_to"))
        )

    url_arg = "--shop-url=https://pots.example/"
    history_args = ["--check-columns", "url", "--hard-deletes=invalidate"]
    write_bronze_file(lake, [listing(1), listing(2)], "2026-01-01")
    assert main(["rebuild", lake.root, url_arg, *history_args]) == 0
    write_bronze_file(lake, [listing(1, name="Renamed")], "2026-01-02")
    assert (
        main(["silver", lake.root, "2026-01-02", url_arg])
        == main(["load", lake.root])
        == 0
    )
    assert main(["snapshot", lake.root, "--catch-up", *history_args]) == 0
    assert read_versions() == row_multiset(
        [
            ("Teapot 1", "https://pots.example/teapot-p1.html", None),
            ("Teapot 2", "https://pots.example/teapot-p2.html", 2),
        ]
    )


def test_deliver_freshness_seed_and_stream_commands(lake, awkward_tables, tmp_path):
    deliver_args = [
        "deliver",
        lake.root,
        "prices",
        f"{awkward_tables}/price_feed.parquet",
    ]
    assert main([*deliver_args, "--strategy=merge", "--key", "product_id", "dt"]) == 1
    assert main([*deliver_args, "--partition-by=dt"]) == 0
    assert len(lake.table("prices").partitions) == 6
    assert (
        main(["freshness", lake.root, "prices", "received_at", "--at=2026-02-01"]) == 0
    )
    assert (
        main(["freshness", lake.root, "prices", "received_at", "--at=2026-03-01"]) == 1
    )

    seed_path = tmp_path / "codes.csv"
    seed_path.write_text("code\n007\n")
    assert (
        main(["seed", lake.root, "codes", str(seed_path), "--type", "code", "string"])
        == 0
    )
    assert values(lake.table("codes").read(), "code") == ["007"]

    assert (
        main(
            [
                "stream-feed",
                lake.root,
                f"{awkward_tables}/price_feed*",
                "current-prices",
            ]
        )
        == 0
    )
    assert values(feed.read_current_prices(lake), "product_id") == [1, 2, 3, 4, 5, 6]


def test_writes_report_as_parquet(spark, awkward_tables, tmp_path):
    assert (
        main(
            ["report", "zero_price_audit", awkward_tables, f"--output={tmp_path}/audit"]
        )
        == 0
    )
    assert "suspect" in pq.read_table(tmp_path / "audit").column_names


@pytest.mark.parametrize(
    "arguments",
    [["silver", "lake", "*"], ["compact", "lake", "2026"], ["report", "no", "tables"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
