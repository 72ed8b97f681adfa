"""Data tests that return failing rows, and checks that assign a severity to the failure count."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from pricetrail.concurrency import run_together
from pricetrail.functions.columns import Names
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.operators.picks import repeated_keys
from pricetrail.sources.lake import Lake

DataTest = Callable[[DataFrame], DataFrame]


def not_null(column: str) -> DataTest:
    """Build a test that returns the rows where `column` is null."""
    return lambda df: df.filter(col(column).isNull())


def unique(key: Names) -> DataTest:
    """Build a test that returns duplicate keys with their `n_records`. Null keys are ignored."""
    return lambda df: repeated_keys(df, key)


def accepted_values(column: str, values: Sequence) -> DataTest:
    """Build a test that returns non-null values not in `values`, as `value_field` and `n_records`."""

    def find_failures(df: DataFrame) -> DataFrame:
        invalid_df = df.filter(col(column).isNotNull() & ~col(column).isin(*values))
        value = col(column).alias("value_field")
        return invalid_df.groupBy(value).agg(count("*").alias("n_records"))

    return find_failures


def relationship(column: str, parent_df: DataFrame, parent_column: str) -> DataTest:
    """Build a test that returns the rows whose non-null foreign key is missing from the parent."""
    parent_keys_df = parent_df.select(col(parent_column).alias(column)).distinct()

    def find_failures(df: DataFrame) -> DataFrame:
        child_df = df.filter(col(column).isNotNull())
        return join_lookup(
            child_df,
            parent_keys_df,
            column,
            crowded_keys(child_df, column),
            "left_anti",
        )

    return find_failures


def functional_dependency(column: str, dependent: str) -> DataTest:
    """Build a test that returns values mapping to multiple `dependent` values. Nulls are ignored."""

    def find_failures(df: DataFrame) -> DataFrame:
        grouped = df.filter(col(column).isNotNull()).groupBy(column)
        min_max_df = grouped.agg(
            F.min(dependent).alias("lowest"), F.max(dependent).alias("highest")
        )
        return min_max_df.filter("lowest != highest")

    return find_failures


@dataclass(frozen=True)
class Check:
    """A data test with an optional row filter and severity thresholds.

    `where` filters the input before the test, and `limit` caps the failing rows counted and stored.
    `measure` is a SQL aggregate over those rows; `warn_if` and `error_if` are conditions on its value.
    """

    name: str
    test: DataTest
    where: str | None = None
    limit: int | None = None
    measure: str = "count(*)"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def failing_rows(self, df: DataFrame, lake: Lake | None = None) -> DataFrame:
        """Return the failing rows. If `lake` is given, overwrite its rejects, even if no rows fail."""
        failures_df = self.test(df.filter(self.where) if self.where else df)
        if self.limit is not None:
            failures_df = failures_df.limit(self.limit)
        return (
            lake.rejects(self.name).overwrite(failures_df).read()
            if lake
            else failures_df
        )

    def grade(self, df: DataFrame, lake: Lake | None = None) -> DataFrame:
        """Return one row with the failure measure, threshold flags and 'pass', 'warn' or 'error'."""
        measure_df = self.failing_rows(df, lake).select(
            lit(self.name).alias("check_name"),
            expr(f"coalesce({self.measure}, 0)").alias("failures"),
        )
        flagged_df = measure_df.selectExpr(
            "*",
            f"failures {self.warn_if} AS should_warn",
            f"failures {self.error_if} AS should_error",
        )
        status = when(col("should_error"), "error").when(col("should_warn"), "warn")
        return flagged_df.withColumn("status", status.otherwise("pass"))


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], lake: Lake | None = None
) -> DataFrame:
    """Run the checks concurrently and return one result row per check."""
    jobs = [partial(check.grade, df, lake) for check in checks]
    return reduce(DataFrame.unionByName, run_together(df.sparkSession, jobs))


def has_errors(results_df: DataFrame) -> bool:
    """Return whether any check or freshness result is an error. Warnings do not fail the run."""
    return not results_df.filter("status = 'error'").isEmpty()
