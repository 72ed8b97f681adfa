"""Array functions with warehouse semantics: a null array is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pricetrail.functions.columns import ColumnOrName


def empty_if_null(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array of the same type."""
    return coalesce(array, F.array())


def construct(*elements: ColumnOrName, element_type: str) -> Column:
    """Build an array of `element_type`, which is typed even when empty."""
    return F.array(*elements).cast(f"array<{element_type}>")


def append(array: ColumnOrName, element: ColumnOrName) -> Column:
    """Append a nullable element to the array. The result is never null."""
    return F.concat(empty_if_null(array), F.array(element))


def concat(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two arrays, returning null only if both are null."""
    return coalesce(F.concat(first, second), first, second)
