"""Casts that behave the same regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType

from pricetrail.functions.columns import ColumnOrName, as_column

# Valid string formats for each type. Spark's built-in casts also accept 'yes', 'NaN',
# '1d' or '2026-1', which are data entry errors in manually entered text.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def strict_cast(column_name: str, data_type: DataType | str) -> Column:
    """Cast a column to `data_type`, failing the job if a value cannot be cast."""
    value = col(column_name)
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    message = concat(
        lit(f"{column_name} does not fit {type_name}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(message))
    )


def safe_cast(text: ColumnOrName, data_type: str) -> Column:
    """Cast a string to `data_type`, returning null for invalid input or non-finite doubles."""
    text = as_column(text)
    value = text.try_cast(data_type)
    if data_type not in TYPE_PATTERNS:
        return value
    is_valid = _is_full_match(text, TYPE_PATTERNS[data_type])
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def numeric_id(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for anything else."""
    text = as_column(text)
    return when(_is_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))
