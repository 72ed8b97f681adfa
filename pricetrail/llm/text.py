"""Text column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from pricetrail.functions.columns import ColumnOrName

# In Java regex, this matches a run of any characters except space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_PATTERN = r"\S+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make text safe for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def words(text: ColumnOrName) -> Column:
    """Return the text's words in order, or an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return size(words(text)).cast("long")


def row_without_text() -> Column:
    """Wrap the row in a struct to avoid column name collisions, with `text` set to null."""
    return struct("*").withField("text", lit(None).cast("string"))


def row_tiebreaker(row: Column) -> Column:
    """Return a deterministic hash to break ties between rows with the same id and text."""
    return xxhash64(to_json(row))
