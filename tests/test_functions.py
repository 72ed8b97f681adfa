"""Tests of column expressions against known values and Python reference implementations."""

import hashlib
import itertools
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, lit

from pricetrail.functions import arrays, dates, keys, text
from pricetrail.functions.casts import numeric_id, safe_cast, strict_cast
from pricetrail.functions.sql_functions import DISCOUNT_PERCENT, SqlFunction
from pricetrail.functions.strict_json import with_json_object
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.schemas import LISTING
from tests.support import row_multiset, session_settings


def apply_to_inputs(spark, function, inputs, data_type="string") -> dict:
    df = create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", function("x")).collect())


def evaluate_expressions(spark, *expressions) -> tuple:
    return tuple(spark.range(1).select(*expressions).first())


def test_surrogate_keys_match_known_values(spark):
    expected = {
        1: 4266524885998034046,
        2: 4026655064267673757,
        1846: 839340268695888409,
    }
    expected[None] = None
    assert apply_to_inputs(spark, keys.surrogate_key, expected, "bigint") == expected


def test_version_id_treats_null_as_empty_and_trims_fractional_second_zeros(spark):
    timestamp = dates.timestamp_ntz_literal(datetime(2026, 1, 2, 3, 4, 5, 250_000))
    expected = hashlib.md5(b"|a|2026-01-02 03:04:05.25").hexdigest()
    assert evaluate_expressions(
        spark, keys.build_version_id(lit(None), lit("a"), timestamp)
    ) == (expected,)


def reference_boundary_counts(start: datetime, end: datetime) -> tuple:
    def to_month_index(timestamp: datetime) -> int:
        return timestamp.year * 12 + timestamp.month - 1

    def count_boundaries(unit: str) -> int:
        duration = timedelta(**{unit: 1})
        return (end - datetime.min) // duration - (start - datetime.min) // duration

    wraps_week = start.isoweekday() % 7 > end.isoweekday() % 7
    weeks = int(count_boundaries("days") / 7) + (
        wraps_week if start <= end else wraps_week - 1
    )
    fixed_length_units = (
        "days",
        "hours",
        "minutes",
        "seconds",
        "milliseconds",
        "microseconds",
    )
    calendar_counts = (
        to_month_index(end) // months - to_month_index(start) // months
        for months in (12, 3, 1)
    )
    return (*calendar_counts, weeks, *map(count_boundaries, fixed_length_units))


def test_boundary_counts_match_reference_for_all_timestamp_pairs(spark):
    times = [datetime(2024, 1, day, 12) for day in (1, 6, 7, 8, 31)]
    times += [
        datetime(2024, 2, 1),
        datetime(2024, 1, 8, 3),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    pairs = list(itertools.product(times, repeat=2))
    df = create_literal_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz")
    counts_df = df.select(
        "*", *(dates.count_boundaries_between(unit, "a", "b") for unit in dates.UNITS)
    )
    assert row_multiset(counts_df) == row_multiset(
        (*pair, *reference_boundary_counts(*pair)) for pair in pairs
    )


def test_count_boundaries_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.count_boundaries_between("fortnight", "a", "b")


def test_date_arithmetic_ignores_session_time_zone_dst_gap(spark):
    gap_timestamp = dates.timestamp_ntz_literal(datetime(2026, 3, 8, 2, 30))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expressions(
            spark,
            dates.truncate("hour", gap_timestamp),
            dates.add("hour", -1, gap_timestamp),
            dates.parse_utc_timestamp(lit("2026-03-08T09:30:00+07:00")),
            dates.to_wall_clock_time(lit("2026-03-08T02:15:00+07:00")),
        ) == tuple(
            datetime(2026, 3, 8, *time) for time in [(2, 0), (1, 30), (2, 30), (2, 15)]
        )


def test_add_clamps_to_month_end_and_last_day_returns_period_end(spark):
    timestamp = dates.timestamp_ntz_literal(datetime(2023, 12, 31, 8))
    assert evaluate_expressions(spark, dates.add("month", 2, timestamp)) == (
        datetime(2024, 2, 29, 8),
    )
    day = lit(date(2024, 2, 7))
    period_ends = evaluate_expressions(
        spark, *(dates.last_day(u, day) for u in ("week", "month", "quarter", "year"))
    )
    assert period_ends == (
        date(2024, 2, 11),
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2024, 12, 31),
    )


def test_parse_day_range_is_inclusive():
    assert dates.parse_day_range("2026-01-31") == [date(2026, 1, 31)]
    assert dates.parse_day_range("2026-01-31, 2026-02-01") == [
        date(2026, 1, 31),
        date(2026, 2, 1),
    ]


@pytest.mark.parametrize(
    "days", ["2026-01-02,2026-01-01", "2026-01-01,2026-01-02,2026-01-03", ""]
)
def test_parse_day_range_rejects_malformed_input(days):
    with pytest.raises(ValueError):
        dates.parse_day_range(days)


def test_substring_and_split_edge_cases(spark):
    slug = lit("\U0001fad6-tea--pot")
    suffixes = [text.right(slug, length) for length in (3, -2, 0, -99)]
    parts = [text.piece(slug, "-", position) for position in (2, 3, -1, 9)]
    assert evaluate_expressions(spark, *suffixes, *parts) == (
        "pot",
        "tea--pot",
        "",
        "",
        "tea",
        "",
        "pot",
        "",
    )


def test_array_functions_treat_null_array_as_empty(spark):
    null_array = lit(None).cast("array<int>")
    singleton_array = array(lit(1))
    assert evaluate_expressions(
        spark,
        arrays.append(null_array, lit(None).cast("int")),
        arrays.concat(null_array, singleton_array),
        arrays.concat(singleton_array, singleton_array),
        arrays.concat(null_array, null_array),
        arrays.construct(element_type="int"),
    ) == ([None], [1], [1, 1], None, [])


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            "bigint",
            {
                "+12": 12,
                "1.0": None,
                "9223372036854775808": None,
                "12\n": None,
                "２": None,
            },
        ),
        (
            "double",
            {
                ".5": 0.5,
                "5.": 5.0,
                "1e3": 1000.0,
                "NaN": None,
                "1e999": None,
                "1d": None,
            },
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-1-01": None},
        ),
        ("boolean", {"TRUE": True, "false": False, "yes": None, "1": None, None: None}),
    ],
)
def test_safe_cast_accepts_only_valid_literals(spark, kind, expected):
    assert apply_to_inputs(spark, lambda x: safe_cast(x, kind), expected) == expected


def test_numeric_id_accepts_only_digits(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None, "": None}
    assert apply_to_inputs(spark, numeric_id, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_fails_on_overflow_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="x does not fit int"):
            apply_to_inputs(spark, lambda x: strict_cast(x, "int"), [2**31], "bigint")


def test_discount_percent_is_exact_and_callable_from_sql(spark):
    DISCOUNT_PERCENT.define(spark)
    valid = [(199, 200), (1, 200), (7, 7), (1, 2**63 - 1), (2**62, 2**63 - 1)]
    invalid = [(0, 5), (-(2**63), 5), (6, 5), (None, 5), (5, None)]
    prices_df = create_literal_df(spark, valid + invalid, "a bigint, b bigint")
    discounts_df = spark.sql(
        "SELECT *, discount_percent(a, b) FROM {prices}", prices=prices_df
    )
    expected = [
        (a, b, int(Fraction(100 * (b - a), b) + Fraction(1, 2))) for a, b in valid
    ]
    assert row_multiset(discounts_df) == row_multiset(
        expected + [(*pair, None) for pair in invalid]
    )


def test_redefining_sql_function_replaces_it(spark):
    for factor in (2, 3):
        SqlFunction("scaled", {"x": "INT"}, "BIGINT", f"x * {factor}").define(spark)
    result_df = spark.sql("SELECT scaled(5) AS y")
    assert (result_df.dtypes, result_df.first().y) == ([("y", "bigint")], 15)


def test_json_parsing_accepts_only_single_object_matching_schema(spark):
    # The corrupt lines are synthetic test data.
    valid = ["{}", ' {"id": null} ', '{"rating_average": 4}', '{"other": {"name": 5}}']
    valid += ['{"malformed": "yes", "other": {"name": {"a": 1, "a": 2}}}']
    corrupt = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        '{"id": 1',
        "{'id': 1}",
        '{"id": "1"}',
    ]
    corrupt += [
        '{"id": 1.5}',
        '{"name": 5}',
        '{"n\\u0061me": 5}',
        '{"badges_new": [{"code": []}]}',
    ]
    corrupt += [
        '{"id":2}],"x":[1',
        '{"id":1}],"closed":true} trailing junk',
        '{"id":1},{}]} junk',
    ]
    corrupt += [
        '{"id":1},{"x":[1',
        '{"id":1},null],"x":[1',
        '{"name": {"a": 1, "a": 2}}',
    ]
    lines_df = create_literal_df(
        spark, [(line,) for line in valid + corrupt], "line string"
    )
    parsed_df = with_json_object(lines_df, "listing", "line", LISTING)
    assert {
        row.line for row in parsed_df.filter("listing IS NOT NULL").collect()
    } == set(valid)
