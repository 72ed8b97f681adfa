"""String aggregation per group, with values deduplicated or limited before collection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    collect_set,
    sort_array,
    struct,
)

from pricetrail.functions.columns import ColumnOrName, Names, as_names
from pricetrail.operators.picks import top_per_key


def list_distinct(column: ColumnOrName, delimiter: str) -> Column:
    """Aggregate distinct non-null values into a delimited string, in ascending order.

    Intended for low-cardinality columns.
    """
    return array_join(sort_array(collect_set(column)).cast("array<string>"), delimiter)


def list_agg_top_n(
    df: DataFrame,
    key: Names,
    value_column: str,
    order_by: Sequence[ColumnOrName],
    n: int,
    delimiter: str,
    output_column: str,
) -> DataFrame:
    """Concatenate the values of each key's first `n` rows by `order_by`, omitting nulls."""
    ranked_values = sort_array(collect_list(struct("_rank", value_column)))
    concatenated = array_join(
        ranked_values[value_column].cast("array<string>"), delimiter
    )
    top_n_df = top_per_key(df, key, order_by, n, "_rank")
    return top_n_df.groupBy(*as_names(key)).agg(concatenated.alias(output_column))
