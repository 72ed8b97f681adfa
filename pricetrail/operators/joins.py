"""Specialized equi-joins: null-safe, salted, tiled and point-in-time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricetrail.functions.columns import Names, all_of, as_names
from pricetrail.operators.partitioning import crowded_keys, get_fixed_partition_count


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Names, how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in as_names(key)}
    keys_match = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Names,
    is_hot_key: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with unique keys, using an inner, left, semi or anti join.

    Adaptive query execution (AQE) cannot split a skewed join whose other side comes from an
    aggregate, as most lookups do. Rows matching `is_hot_key` (see `crowded_keys`) are therefore
    salted with their input partition ID, which also spreads exact duplicates, and their lookup
    rows are replicated for each salt.
    """
    key = as_names(key)
    if is_hot_key is None:
        return df.join(lookup, key, how)
    num_salts = when(is_hot_key, get_fixed_partition_count(df.sparkSession)).otherwise(
        1
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_ids: tuple[str, str],
    tile_rows: int = 1_000,
) -> DataFrame:
    """Perform a many-to-many inner join in which both sides may be skewed.

    AQE detects skew from a join's input size, not its output row count. Here, each side's rows for
    a large key are hashed on that side's column in `row_ids` into buckets of about `tile_rows`
    rows, and each pair of buckets (a tile) is joined independently.
    """
    tagged_keys = left.select(key, lit(0).alias("_side")).union(
        right.select(key, lit(1))
    )
    bucket_counts = [
        ceil(count_if(col("_side") == side) / tile_rows) for side in (0, 1)
    ]
    large_keys = (
        tagged_keys.groupBy(key)
        .agg(array(*bucket_counts).alias("_parts"))
        .filter("array_max(_parts) > 1")
    )
    tile_key = [key, "_part_0", "_part_1"]

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        num_buckets, num_replicas = (
            greatest(col("_parts")[i], lit(1)) for i in (side, 1 - side)
        )
        non_null_df = df.filter(col(key).isNotNull())
        return (
            join_lookup(
                non_null_df, large_keys, key, crowded_keys(non_null_df, key), "left"
            )
            .withColumn(f"_part_{side}", pmod(xxhash64(row_ids[side]), num_buckets))
            .withColumn(
                f"_part_{1 - side}", explode(sequence(lit(0), num_replicas - 1))
            )
            .repartition(get_fixed_partition_count(df.sparkSession), *tile_key)
            .drop("_parts")
        )

    return (
        assign_tiles(left, 0).join(assign_tiles(right, 1), tile_key).drop(*tile_key[1:])
    )


def join_valid_version(
    df: DataFrame,
    history: DataFrame,
    key: Names,
    day_column: str,
    columns: Names,
    how: str = "inner",
) -> DataFrame:
    """Add `columns` from each SCD Type 2 version that is valid on the date in `day_column`.

    A version is valid from the date of `valid_from` (inclusive) to that of `valid_to` (exclusive).
    A key's first version is also backdated to all earlier days, because a history starts at its
    first snapshot, not when the key was first observed. The first version is chosen by full
    timestamp, so two versions opened on the same day are never both backdated. Versions with an
    empty date range are filtered out before the join, so a frequently changing key contributes at
    most one version per day.
    """
    key = as_names(key)
    start_date = col("valid_from").cast("date")
    end_date = col("valid_to").cast("date")
    version_ranges = history.select(
        *key, start_date.alias("_since"), end_date.alias("_until"), *as_names(columns)
    )
    backdated_version = struct(
        least(start_date, end_date).alias("_until"), *as_names(columns)
    )
    backdated_ranges = (
        history.groupBy(*key)
        .agg(min_by(backdated_version, struct("valid_from", "scd_id")).alias("_first"))
        .select(*key, "_first.*")
    )
    aliases = {name: f"_of_{name}" for name in key}
    validity_ranges = (
        version_ranges.filter("_until IS NULL OR _since < _until")
        .unionByName(backdated_ranges, allowMissingColumns=True)
        .withColumnsRenamed(aliases)
    )
    join_condition = (
        all_of(col(name) == col(alias) for name, alias in aliases.items())
        & (col("_since").isNull() | (col(day_column) >= col("_since")))
        & (col("_until").isNull() | (col(day_column) < col("_until")))
    )
    return df.join(validity_ranges, join_condition, how).drop(
        "_since", "_until", *aliases.values()
    )
