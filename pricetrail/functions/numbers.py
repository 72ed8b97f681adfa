"""Integer arithmetic without floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod

from pricetrail.functions.columns import ColumnOrName


def divide_toward_zero(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a bigint, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Return the floor of the quotient as a bigint. `divisor` must be positive."""
    return divide_toward_zero(dividend - pmod(dividend, lit(divisor)), divisor)


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
