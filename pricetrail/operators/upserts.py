"""Incremental load strategies that take a target and a batch and return the updated target.

Both sides must have the same columns. A key with a null in any column never matches. `condition` is
a SQL predicate on the target's columns that restricts which rows may be modified. Only one-sided
joins are used, because skewed keys can be split in those but not in a full outer join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from pricetrail.functions.columns import Names, as_names
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys


def matches_condition(condition: str | None) -> Column:
    """Build a predicate from a SQL condition, treating null as false and no condition as true."""
    return lit(True) if condition is None else expr(condition).eqNullSafe(True)


def delete_insert(
    target: DataFrame, batch: DataFrame, key: Names, condition: str | None = None
) -> DataFrame:
    """Delete target rows whose key appears in the batch, then insert all batch rows."""
    join_keys = [*as_names(key), "_exposed"]
    batch_keys = batch.withColumn("_exposed", lit(True)).select(*join_keys).distinct()
    flagged_df = target.withColumn("_exposed", matches_condition(condition))
    retained_df = join_lookup(
        flagged_df, batch_keys, join_keys, crowded_keys(target, key), "left_anti"
    )
    return retained_df.select(*target.columns).unionByName(batch)


def merge(
    target: DataFrame,
    batch: DataFrame,
    key: Names,
    update_columns: Sequence[str] | None = None,
    condition: str | None = None,
) -> DataFrame:
    """Upsert the batch: update matching target rows, including duplicates, and insert new rows.

    Matched rows take the batch's values, including nulls, for `update_columns` (all columns by
    default). Batch keys must be unique.
    """
    key = as_names(key)
    columns_to_update = target.columns if update_columns is None else update_columns
    update_exprs = {
        name: when(col("_matched"), col(f"_new_{name}")).otherwise(col(name))
        for name in columns_to_update
        if name not in key
    }
    updates_df = batch.select(
        *key, *(col(name).alias(f"_new_{name}") for name in update_exprs)
    )
    joined_df = join_lookup(
        target.withColumn("_exposed", matches_condition(condition)),
        updates_df.withColumns({"_exposed": lit(True), "_matched": lit(True)}),
        [*key, "_exposed"],
        crowded_keys(target, key),
        "left",
    )
    target_keys = target.filter(matches_condition(condition)).select(*key).distinct()
    unmatched_df = batch.join(target_keys, key, "left_anti")
    return (
        joined_df.withColumns(update_exprs)
        .select(*target.columns)
        .unionByName(unmatched_df)
    )


def insert_overwrite(
    target: DataFrame, batch: DataFrame, condition: str | None = None
) -> DataFrame:
    """Replace target rows matching `condition` (default: all) with the batch rows matching it."""
    return target.filter(~matches_condition(condition)).unionByName(
        batch.filter(matches_condition(condition))
    )
