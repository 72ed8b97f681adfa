"""The 32 uniqueness and not-null tests that every warehouse build must pass."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from pricetrail.functions.columns import any_of
from pricetrail.functions.numbers import total
from pricetrail.sources.literals import create_literal_df


@dataclass(frozen=True)
class ModelTests:
    """Each column in `keys` must be non-null and unique; `required` columns must be non-null."""

    keys: Sequence[str] = ()
    required: Sequence[str] = ()


WAREHOUSE_TESTS = {
    "stg_price_readings": ModelTests(required=("product_id", "dt", "hour")),
    "product_history": ModelTests(required=("product_id", "valid_from")),
    "dim_date": ModelTests(keys=("date_key", "ngay")),
    "dim_brand": ModelTests(keys=("brand_key", "brand_id")),
    "dim_seller": ModelTests(keys=("seller_key", "seller_id")),
    "dim_category": ModelTests(keys=("category_key", "category_id")),
    "dim_product": ModelTests(keys=("product_key",), required=("product_id",)),
    "fact_price_daily": ModelTests(
        required=("date_key", "hour", "product_key", "price")
    ),
    "fact_price_change": ModelTests(
        required=("date_key", "product_key", "changed_at", "price_moi")
    ),
}


def run_suite(
    models: Mapping[str, DataFrame], tests: Mapping[str, ModelTests] = WAREHOUSE_TESTS
) -> DataFrame:
    """Return one row per test, with its `failures` count and `passed` flag.

    Each model is scanned once for its required columns and once for its keys, not once per test.
    """
    result_dfs = [
        count_fn(models[name], columns).select(lit(name).alias("model_name"), "*")
        for name, config in tests.items()
        for count_fn, columns in [
            (_count_key_violations, config.keys),
            (_count_nulls, config.required),
        ]
        if columns
    ]
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", col("failures") == 0
    )


def count_failures(
    models: Mapping[str, DataFrame], tests: Mapping[str, ModelTests]
) -> Counter:
    """Return failure counts keyed by 'model column test', so partial results can be summed."""
    return Counter(
        {" ".join(row[:3]): row.failures for row in run_suite(models, tests).collect()}
    )


def build_test_results(
    spark: SparkSession, failure_counts: Mapping[str, int]
) -> DataFrame:
    """Convert counts in the `count_failures` format to a DataFrame with the `run_suite` schema."""
    return create_literal_df(
        spark,
        [(*test.split(), count, count == 0) for test, count in failure_counts.items()],
        "model_name string, column_name string, test_name string, failures bigint, passed boolean",
    )


def failed_tests(results_df: DataFrame) -> list[str]:
    """Return one message per failed test. An empty list means the suite passed."""
    return sorted(
        f"{row.test_name} on {row.model_name}.{row.column_name}: {row.failures} failures"
        for row in results_df.filter("NOT passed").collect()
    )


def _count_nulls(model: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Predicate pushdown lets the scan skip row groups that contain no nulls.
    nulls_df = model.filter(any_of(isnull(name) for name in columns))
    return _aggregate_and_unpivot(
        nulls_df, {(name, "not_null"): count_if(isnull(name)) for name in columns}
    )


def _count_key_violations(model: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    unpivoted_df = model.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (name, value)"
    )
    failure_exprs = {}
    for name in columns:
        matches_column = col("name") == name
        is_null = isnull("value")
        row_count = col("count")
        failure_exprs[name, "not_null"] = total(
            when(matches_column & is_null, row_count)
        )
        failure_exprs[name, "unique"] = count_if(
            matches_column & ~is_null & (row_count > 1)
        )
    return _aggregate_and_unpivot(
        unpivoted_df.groupBy("name", "value").count(), failure_exprs
    )


def _aggregate_and_unpivot(
    df: DataFrame, failure_exprs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Compute all failure counts in one aggregation and unpivot to one row per column and test."""
    counts_df = df.agg(
        *(expr.alias(f"n{i}") for i, expr in enumerate(failure_exprs.values()))
    )
    stack_args = ", ".join(
        f"'{name}', '{test}', n{i}" for i, (name, test) in enumerate(failure_exprs)
    )
    return counts_df.selectExpr(
        f"stack({len(failure_exprs)}, {stack_args}) AS (column_name, test_name, failures)"
    )
