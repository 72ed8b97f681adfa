"""Null-safe comparison of two DataFrames as multisets of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def surplus_rows(
    actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows whose counts differ, with the side that has more and the difference in `surplus`.

    Only `columns` are compared, defaulting to those of `expected`. Rows count as +1 on one side and
    -1 on the other, so the comparison needs one partially aggregated shuffle and no join.
    """
    columns = list(columns or expected.columns)
    signed_df = actual.select(*columns, lit(1).alias("_sign")).unionByName(
        expected.select(*columns, lit(-1).alias("_sign"))
    )
    count_diffs = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("_balance"))
    side = when(col("_balance") > 0, "actual").otherwise("expected")
    return count_diffs.filter("_balance != 0").select(
        *columns, side.alias("actual_or_expected"), F.abs("_balance").alias("surplus")
    )
