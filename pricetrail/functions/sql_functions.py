"""Typed scalar SQL UDFs that analysts can call by name.

Spark inlines their bodies into the query plan, so they add no overhead over the plain expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from pricetrail.functions.columns import ColumnOrName


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF defined by its name, typed arguments, return type and body."""

    name: str
    arguments: Mapping[str, str]
    returns: str
    body: str

    def define(self, spark: SparkSession) -> None:
        """Register the function in the session, replacing any with the same name."""
        signature = ", ".join(
            f"{name} {data_type}" for name, data_type in self.arguments.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({signature}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )

    def __call__(self, *arguments: ColumnOrName) -> Column:
        return call_function(self.name, *arguments)


# Discount as an integer percentage, rounded half up. Decimals keep it exact for any 64-bit prices.
DISCOUNT_PERCENT = SqlFunction(
    name="discount_percent",
    arguments={"price": "BIGINT", "list_price": "BIGINT"},
    returns="INT",
    body="""
        CASE WHEN price > 0 AND price <= list_price THEN CAST(
            (200 * CAST(list_price - price AS DECIMAL(19, 0)) + list_price)
            DIV (2 * CAST(list_price AS DECIMAL(19, 0))) AS INT)
        END""",
)
