"""Helpers for building column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, lit

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    """Normalize a Column or column name to a Column."""
    return col(value) if isinstance(value, str) else value


def as_names(names: Names) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a one-row generator so the optimizer cannot inline it into later filters."""
    return explode_outer(array(expr))
