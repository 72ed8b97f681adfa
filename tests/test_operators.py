"""Test generic operators against brute-force results on random data with nulls, ties and skew."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from pricetrail.errors import DuplicateKeyError
from pricetrail.operators import picks, spines
from pricetrail.operators.comparison import surplus_rows
from pricetrail.operators.components import find_component_roots
from pricetrail.operators.joins import join_in_tiles, join_lookup, join_valid_version
from pricetrail.operators.lists import list_agg_top_n
from pricetrail.operators.medians import exact_median
from pricetrail.operators.partitioning import (
    ROWS_PER_KEY_SETTING,
    crowded_keys,
    ensure_min_parallelism,
)
from pricetrail.operators.sequences import join_as_of, with_previous
from pricetrail.operators.spells import find_state_runs
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.scratch import materialize
from tests.support import row_multiset, session_settings, values

START = datetime(2026, 1, 1)
KEYS = [None, 1, 1, 1, 2, 3, 4]


@pytest.fixture(params=["plain", "sliced"])
def crowded(request, spark):
    return None if request.param == "plain" else expr("k <=> 1 OR k IS NULL")


@pytest.fixture
def skewed(spark):
    """Yield 30,000 rows, a third with key 0, with the skew threshold set to 1,000 rows per key."""
    with session_settings(spark, {ROWS_PER_KEY_SETTING: "1000"}):
        yield spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id DIV 30) AS k")


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    timestamps = [None, *(START + timedelta(minutes=25 * step) for step in range(20))]
    return [
        (rng.choice(KEYS), rng.choice(timestamps), row_id, rng.choice([None, 1, 2]))
        for row_id in range(count)
    ]


def test_with_previous_returns_previous_row_per_key(spark, crowded):
    rows = generate_timestamped_rows(1, 200)
    expected, previous_by_key = [], {}
    for key, _, row_id, value in sorted(
        rows, key=lambda row: (row[1] or datetime.min, row[2])
    ):
        expected.append((row_id, previous_by_key.get(key)))
        previous_by_key[key] = (value,)
    df = create_literal_df(spark, rows, "k int, t timestamp_ntz, n int, v int")
    lagged_df = with_previous(df, "k", ["t", "n"], "v", crowded)
    assert row_multiset(lagged_df.select("n", "previous")) == row_multiset(expected)


def test_join_as_of_matches_latest_row_at_or_before_timestamp(spark, crowded):
    left_rows = generate_timestamped_rows(2, 150)
    right_rows = generate_timestamped_rows(3, 40)

    def find_match(key, ts) -> tuple:
        candidates = [
            r for r in right_rows if key and ts and r[0] == key and r[1] and r[1] <= ts
        ]
        return max(candidates)[2:] if candidates else (None, None)

    left_df = create_literal_df(
        spark, left_rows, "k int, t timestamp_ntz, n int, v int"
    )
    right_df = create_literal_df(
        spark, right_rows, "k int, at timestamp_ntz, offer int, w int"
    )
    joined_df = join_as_of(left_df, right_df, "k", "t", "at", "offer", crowded)
    assert row_multiset(joined_df.select("n", "offer", "w")) == row_multiset(
        (n, *find_match(k, t)) for k, t, n, _ in left_rows
    )


@pytest.mark.parametrize("rows_per_key", ["2", "1000"], ids=["crowded", "ordinary"])
def test_exact_median_of_weighted_values(spark, rows_per_key):
    rng = random.Random(4)
    value_pool = [None, -(10**9), -3, 0, 1, 2, *range(1000, 1010), 10**12]
    rows = [
        (rng.choice([None, *range(40)]), rng.choice(value_pool), rng.randint(1, 3))
        for _ in range(250)
    ]
    groups = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            groups[key] += [value] * weight
    df = materialize(create_literal_df(spark, rows, "k int, v bigint, w int"))
    with session_settings(spark, {ROWS_PER_KEY_SETTING: rows_per_key}):
        medians = dict(exact_median(df, "k", "v", "median", weight="w").collect())
    assert medians == {key: statistics.median(group) for key, group in groups.items()}


@pytest.mark.parametrize("rows_per_key", ["5", "1000"], ids=["crowded", "ordinary"])
def test_connected_components_of_long_chain_star_and_self_loop(spark, rows_per_key):
    chain = random.Random(5).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((30, leaf) for leaf in range(10, 50)),
        (7, 7),
        (1, None),
    ]
    with session_settings(spark, {ROWS_PER_KEY_SETTING: rows_per_key}):
        roots_df = find_component_roots(
            create_literal_df(spark, edges * 2, "a int, b int")
        )
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 10) for node in range(11, 50)
    ]
    assert row_multiset(roots_df) == row_multiset(expected)


def test_skew_detection_flags_only_hot_keys(skewed):
    assert values(
        skewed.filter(crowded_keys(skewed, "k")).select("k").distinct(), "k"
    ) == [0]
    assert crowded_keys(skewed, "id") is None


def test_skew_detection_finds_hot_key_in_highly_compressed_file(spark, tmp_path):
    spark.range(2_000_000, numPartitions=1).selectExpr("7 AS k").write.parquet(
        f"{tmp_path}/k"
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
    df = spark.read.parquet(f"{tmp_path}/k")
    assert df.filter(~crowded_keys(df, "k")).isEmpty()


def test_skew_detection_flags_more_than_1000_hot_keys(spark):
    df = spark.range(12_000).selectExpr("id % 1200 AS k")
    with session_settings(
        spark, {ROWS_PER_KEY_SETTING: "5", "spark.sql.shuffle.partitions": "99"}
    ):
        assert df.filter(~crowded_keys(df, "k")).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_salts_hot_key_and_matches_plain_join(spark, skewed, how):
    df = skewed.repartition(8, "id").select("k")
    lookup_df = df.filter(f"k % 2 = {int(how == 'left_anti')}").groupBy("k").count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(df, lookup_df, "k", crowded_keys(df, "k"), how)
        joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert row_multiset(row[:-1] for row in joined_rows) == row_multiset(
        df.join(lookup_df, "k", how)
    )
    assert len({row.task for row in joined_rows if row.k == 0}) > 3


def test_ensure_min_parallelism_repartitions_only_small_inputs(spark):
    small_df = spark.range(500_000, numPartitions=1)
    large_df = spark.range(10**12)
    num_partitions = (
        ensure_min_parallelism(small_df, "id")
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions >= min(8, spark.sparkContext.defaultParallelism)
    assert ensure_min_parallelism(large_df, "id") is large_df


def test_first_per_period_handles_skewed_keys(skewed):
    df = skewed.withColumn("day", col("id") % 7)
    result_df = picks.first_per_period(df, "k", "day", [desc("id")])
    assert row_multiset(result_df.select("k", "day", "id")) == row_multiset(
        df.groupBy("k", "day").max("id")
    )


def test_deduplicate_by_key_sorts_nulls_last_and_counts_duplicates(spark):
    rows = [(1, "a", None), (1, None, 2), (1, "b", 2), (1, "c", 2), (None, "z", None)]
    df = create_literal_df(spark, rows, "k int, name string, page int")
    deduplicated_df = picks.deduplicate_by_key(df, "k", "page", "copies")
    assert row_multiset(deduplicated_df) == row_multiset(
        [(1, "b", 2, 4), (None, "z", None, 1)]
    )


def test_require_unique_ignores_keys_containing_nulls(spark):
    df = create_literal_df(spark, [(1, None), (1, None), (1, 2)], "a int, b int")
    picks.require_unique(df, ["a", "b"])
    with pytest.raises(DuplicateKeyError, match="'n_records': 3"):
        picks.require_unique(df, "a")


def test_find_state_runs_treats_null_as_a_state(spark):
    rows = [(1, time, state) for time, state in enumerate(["a", "a", None, None, "a"])]
    runs_df = find_state_runs(
        create_literal_df(spark, rows, "k int, t int, s string"), "k", "t", "t", "s"
    )
    expected = [("a", 0, 1, 2, 2), (None, 2, 3, 2, 4), ("a", 4, 4, 1, None)]
    assert row_multiset(runs_df.drop("k")) == row_multiset(expected)


def test_join_valid_version_matches_one_version_when_two_start_on_first_day(spark):
    def make_timestamp(day: int, hour: int = 0) -> datetime:
        return datetime(2026, 1, day, hour)

    versions = [
        ("a", make_timestamp(3, 1), make_timestamp(3, 9)),
        ("b", make_timestamp(3, 9), make_timestamp(5)),
        ("c", make_timestamp(7), None),
    ]
    history_df = create_literal_df(
        spark,
        [(1, *version) for version in versions],
        "k int, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    rows = [(key, date(2026, 1, day)) for key in (1, 2, None) for day in range(2, 9)]
    days_df = create_literal_df(spark, rows, "k int, d date")
    joined_df = join_valid_version(days_df, history_df, "k", "d", "scd_id")
    expected = [(2, "a"), (3, "b"), (4, "b"), (7, "c"), (8, "c")]
    assert row_multiset(joined_df.select(F.day("d"), "scd_id")) == row_multiset(
        expected
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = create_literal_df(
        spark,
        [(row[0], row[2]) for row in generate_timestamped_rows(8, 150)],
        "k int, a int",
    )
    right_df = spark.range(200).selectExpr("IF(id < 190, 1, id - 191) AS k", "id AS b")
    joined_df = join_in_tiles(left_df, right_df, "k", ("a", "b"), tile_rows=10)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "k"))
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_list_agg_top_n_preserves_rank_order(spark):
    df = create_literal_df(
        spark, [(1, value) for value in (9, 100, 20, 3)], "k int, v int"
    )
    assert row_multiset(
        list_agg_top_n(df, "k", "v", [desc("v")], 3, "|", "top")
    ) == row_multiset([(1, "100|20|9")])


def test_surplus_rows_counts_duplicates_and_is_null_safe(spark):
    actual_df = create_literal_df(
        spark, [(1, 0), (1, 1), (1, 2), (None, 3)], "k int, ignored int"
    )
    expected_df = create_literal_df(spark, [(1,), (None,), (2,)], "k int")
    assert row_multiset(surplus_rows(actual_df, expected_df)) == row_multiset(
        [(1, "actual", 2), (2, "expected", 1)]
    )


def test_month_spine_matches_period_numbers(spark):
    start = datetime(2024, 1, 31)
    spine_df = spines.period_spine(spark, "month", start, datetime(2024, 4, 30))
    assert values(spine_df, "period_start") == [
        start,
        datetime(2024, 2, 29),
        datetime(2024, 3, 31),
    ]
    period_numbers_df = spine_df.select(
        spines.period_number("month", start, col("period_start")),
        spines.period_number("month", start, expr("period_start - INTERVAL 1 SECOND")),
    )
    assert row_multiset(period_numbers_df) == row_multiset([(1, 0), (2, 1), (3, 2)])


def test_empty_series_raises(spark):
    with pytest.raises(ValueError):
        spines.period_spine(spark, "day", START, START)
    with pytest.raises(ValueError):
        spines.number_series(spark, 0)
