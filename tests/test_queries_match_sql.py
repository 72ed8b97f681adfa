"""Compare every query that has an exact result with the DuckDB reference SQL in its package."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from pricetrail.errors import NoDataError
from pricetrail.operators.partitioning import ROWS_PER_KEY_SETTING
from pricetrail.reports import all_queries
from tests.support import assert_same_table, run_sql, session_settings

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.duckdb_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Jobs that must fail rather than publish an empty result.
QUERIES_REQUIRING_DATA = {
    "bronze_landing",
    "bronze_to_silver",
    "lake_rebuild",
    "silver_compaction",
    "silver_folder_overwrite",
    "warehouse_load",
    "warehouse_refresh",
}


@pytest.fixture(scope="class")
def tables_dir(request) -> str:
    return request.getfixturevalue(request.cls.tables)


@pytest.fixture(scope="class")
def results(request, spark, tables_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each uses only one core on small tables."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, tables_dir).toArrow()

    tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestSampleTables:
    tables = "sample_tables"
    settings = {}

    def test_result_matches_sql(self, name, results, tables_dir):
        assert_same_table(
            results[name].result(), run_sql(get_reference_sql(name), tables_dir)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestAwkwardTables:
    """Test edge cases with a non-UTC time zone, no auto-broadcast and most keys treated as hot."""

    tables = "awkward_tables"
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_KEY_SETTING: "8",
    }

    def test_result_matches_sql(self, name, results, tables_dir):
        assert_same_table(
            results[name].result(), run_sql(get_reference_sql(name), tables_dir)
        )


class TestEmptyTables:
    tables = "empty_tables"
    settings = {}

    @pytest.mark.parametrize(
        "name",
        [name for name in QUERIES_WITH_SQL if name not in QUERIES_REQUIRING_DATA],
    )
    def test_result_matches_sql(self, name, results, tables_dir):
        assert_same_table(
            results[name].result(), run_sql(get_reference_sql(name), tables_dir)
        )

    @pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_DATA))
    def test_job_raises_no_data_error(self, name, results):
        assert isinstance(results[name].exception(), NoDataError)

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
    )
    def test_result_is_empty_except_for_grand_total(self, name, results):
        expected_row_count = 1 if name == "approx_distinct_products" else 0
        assert len(results[name].result()) == expected_row_count
