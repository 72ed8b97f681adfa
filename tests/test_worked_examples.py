"""Test report and audit queries on small exports against hand-calculated expected results.

January 2026 begins on a Thursday, so the 5th and the 12th are Mondays.
"""

import json
from datetime import date, datetime
from hashlib import md5
from math import log, sqrt

import pytest

from pricetrail.reports import all_queries
from tests.awkward_tables import CSV_HEADER, write_tables
from tests.support import to_tuples

HASH_OF_1 = 4266524885998034046


def jan(day: int) -> date:
    return date(2026, 1, day)


def at(day: int, *time: int) -> datetime:
    return datetime(2026, 1, day, *time)


def seen(product_id, day, price=None, hour=6, category="pots", **overrides) -> dict:
    """Build a Silver listing row. An integer `day` is a day of January 2026."""
    dt = str(jan(day)) if isinstance(day, int) else day
    defaults = {"dt": dt, "hour": f"{hour:02}", "category": category, "list_price": 0}
    return {
        "product_id": product_id,
        "price": price,
        "is_authentic": False,
        **defaults,
        **overrides,
    }


def make_daily_listings(product_id, *prices, **overrides) -> list[dict]:
    """Build one listing per price on consecutive days, starting on 1 January."""
    return [
        seen(product_id, day, price, **overrides)
        for day, price in enumerate(prices, start=1)
    ]


def version(
    product_id, start: datetime, end: datetime | None = None, **overrides
) -> dict:
    timestamps = {"updated_at": start, "valid_from": start, "valid_to": end}
    return {
        "scd_id": f"{product_id}@{start}",
        "product_id": product_id,
        **timestamps,
        **overrides,
    }


def make_fetch_record(
    fetch_id: int, product_id: int = 1, time: datetime = at(1), **overrides
) -> dict:
    return {
        "fetch_id": fetch_id,
        "product_id": product_id,
        "fetched_at": time,
        **overrides,
    }


def rows(*records: tuple) -> list[tuple]:
    """Round floats and sort rows for order-independent comparison."""
    rounded = (
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in records
    )
    return sorted(rounded, key=repr)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given listings and other tables."""

    def run_query(query_name: str, listings=(), **tables: list[dict]) -> list[tuple]:
        export = write_tables(tmp_path, {"silver_listings": list(listings), **tables})
        return rows(*to_tuples(all_queries()[query_name](spark, export).toArrow()))

    return run_query


def test_weekly_trend_starts_weeks_on_monday_and_uses_scd_category(answer):
    listings = [
        seen(1, 4, 10, category_id=9),
        seen(1, 5, 20, discount_rate=10),
        seen(1, 6, 0),
    ]
    listings += [
        seen(1, 7, 20),
        seen(2, 11, 30),
        seen(2, 11, 90, 7),
        seen(3, 5, 7),
        seen(4, 5, 1),
    ]
    history = [version(n, at(9), category_id=c) for n, c in ((1, 5), (2, 5), (3, None))]
    assert answer("category_weekly_trend", listings, product_history=history) == rows(
        (5, date(2025, 12, 29), 1, 1, 10, 10, 10.0, 10.0, None),
        (5, jan(5), 4, 2, 20, 90, 40.0, 25.0, 10.0),
        (None, jan(5), 1, 1, 7, 7, 7.0, 7.0, None),
    )


def test_change_rate_counts_zero_prices_and_does_not_compare_across_nulls(answer):
    listings = [
        *make_daily_listings(1, 10, 0, 5),
        *make_daily_listings(2, 10, None, 9),
        *make_daily_listings(3, 4, 4),
        seen(None, 2, 1),
    ]
    assert answer(
        "price_change_rate_daily", [*listings, seen(3, 2, 9, category="urns")]
    ) == rows(
        (jan(1), "pots", 3, 0, 0, 0, None),
        (jan(2), "pots", 3, 2, 0, 1, 0.5),
        (jan(3), "pots", 2, 1, 1, 0, 1.0),
    )


def test_weekday_repricing_counts_distinct_days(answer):
    listings = [
        seen(1, 4, 10),
        seen(1, 5, 12),
        seen(1, 5, 11, 9),
        seen(1, 11, 9),
        seen(1, 12, 8),
    ]
    assert answer(
        "weekday_repricing", listings, product_history=[version(1, at(1))]
    ) == rows((None, 1, 2, 1, 2), (None, 7, 1, 0, 1))


def test_top_drops_break_ties_by_amount_then_id_and_limit_to_ten(answer):
    listings = [
        *make_daily_listings(20, 3, 0, 1),
        *make_daily_listings(21, 200, None, 100),
        *make_daily_listings(22, 5, 5, 6),
    ]
    listings += [
        row
        for product_id in range(1, 11)
        for row in make_daily_listings(product_id, 10, 10, 5)
    ]
    assert answer("top_price_drops", listings) == rows(
        (jan(3), "pots", 1, 20, None, 3, 1, 6666),
        (jan(3), "pots", 2, 21, None, 200, 100, 5000),
        *(
            (jan(3), "pots", product_id + 2, product_id, None, 10, 5, 5000)
            for product_id in range(1, 9)
        ),
    )


def test_price_index_chains_matched_products_and_carries_forward_without_matches(
    answer,
):
    listings = [
        *make_daily_listings(1, 10, 80),
        *make_daily_listings(2, 10, 5),
        seen(3, 5, 4),
        seen(3, 6, 9, 1),
    ]
    listings += [seen(3, 6, 1, 2), seen(1, "2019-12-31", 1)]
    assert answer("category_price_index", listings) == rows(
        ("pots", jan(1), 0, None, 100.0),
        ("pots", jan(2), 2, 2.0, 200.0),
        ("pots", jan(5), 0, None, 200.0),
        ("pots", jan(6), 1, 0.25, 50.0),
    )


def test_scorecard_weights_latest_product_ratings_by_review_count(answer):
    listings = [
        seen(
            1, 1, 10, seller_id=7, rating_average=1.0, review_count=99, discount_rate=5
        ),
        seen(
            1,
            31,
            30,
            seller_id=7,
            rating_average=5.0,
            review_count=3,
            is_authentic=True,
        ),
        seen(2, 2, 0, seller_id=7, rating_average=1.0, review_count=1, discount_rate=0),
        seen(
            3,
            2,
            seller_id=7,
            rating_average=2.0,
            review_count=0,
            inventory_status="available",
        ),
        seen(1, "2026-02-01", inventory_status="Available"),
    ]
    assert answer("seller_monthly_scorecard", listings) == rows(
        (7, "2026-01", 4, 3, 20.0, 0.25, 0.25, 0.25, 4.0),
        (None, "2026-02", 1, 1, None, 0.0, 0.0, 0.0, None),
    )


def test_brand_position_normalizes_case_and_whitespace_but_preserves_accents(answer):
    listings = [
        *make_daily_listings(1, 99, 10, 0, brand_name=" ẤM ", seller_id=1),
        seen(4, 1, 80),
    ]
    listings += [seen(2, 1, 30, brand_name="ấm"), seen(3, 1, 40, brand_name="am")]
    assert answer(
        "brand_price_position", [*listings, seen(5, 1, 120, brand_name=" ")]
    ) == rows(
        ("pots", "ấm", 2, 1, 20.0, 0.5),
        ("pots", "am", 1, 0, 40.0, 1.0),
        ("pots", None, 2, 0, 100.0, 2.5),
    )


def test_period_spines_align_weeks_to_start_date_and_do_not_truncate_last_week(answer):
    listings = [seen(None, "2025-11-07", hour=23), seen(1, "2026-02-01", hour=0)]
    periods = answer("period_spines", [*listings, seen(1, "2025-10-31", hour=23)])
    assert len(periods) == 2208 + 92 + 14 + 3
    assert [period for period in periods if period[3]] == rows(
        ("hour", 168, datetime(2025, 11, 7, 23), 1),
        ("day", 7, datetime(2025, 11, 7), 1),
        ("week", 1, datetime(2025, 11, 1), 1),
        ("week", 14, at(31), 1),
        ("month", 1, datetime(2025, 11, 1), 1),
    )


def test_price_profile_returns_latest_date_of_min_price(answer):
    listings = [
        *make_daily_listings(1, 10, 20, -1, 10, 10),
        seen(2, 1, 5, 1),
        seen(2, 1, 7, 2),
        seen(3, 1, 0),
    ]
    assert answer("product_price_profile", listings) == rows(
        (
            1,
            4,
            jan(1),
            jan(5),
            10,
            10,
            10,
            20,
            10.0,
            jan(5),
            2,
            sqrt(2 * log(2) ** 2 / 3),
        ),
        (2, 1, jan(1), jan(1), 7, 7, 7, 7, 7.0, jan(1), 0, None),
    )


def test_price_forward_fill_stops_after_seven_days_or_at_max_date(answer):
    listings = [
        seen(1, 1, 10),
        seen(1, 3, 0),
        seen(1, 10, 20),
        seen(1, 11, 30),
        seen(None, 12),
    ]
    assert answer("daily_price_fill", listings) == rows(
        *((1, jan(1 + age), 10, jan(1), age) for age in range(8)),
        (1, jan(10), 20, jan(10), 0),
        (1, jan(11), 30, jan(11), 0),
        (1, jan(12), 30, jan(11), 1),
    )


def test_outliers_use_inclusive_5x_threshold_and_require_five_prices(answer):
    listings = [
        *make_daily_listings(1, 20, 21, 100, 499, 500, 0),
        *make_daily_listings(2, 1, 1, 1, 900, None),
    ]
    assert answer("price_outliers", listings) == rows(
        (1, jan(1), 6, 20, 100.0, "low"), (1, jan(5), 6, 500, 100.0, "high")
    )


def test_promotion_spans_unpriced_days_and_ends_at_null_discount_rate(answer):
    readings = [(80, 20), (0, 0), (70, 30), (100, None), (81, 19), (50, 50)]
    listings = [
        seen(1, n, price, discount_rate=rate)
        for n, (price, rate) in enumerate(readings, 1)
    ]
    assert answer("promotion_episodes", listings) == rows(
        (1, jan(1), jan(3), 2, 30, 70, None, 100),
        (1, jan(6), jan(6), 1, 50, 50, 81, None),
    )


def test_inflated_discounts_use_inclusive_thirty_day_lookback(answer):
    baselines = {
        1: (1, 100),
        2: ("2025-12-31", 100),
        3: (1, 0),
        4: (1, 100),
        5: (1, 150),
    }
    listings = [
        seen(n, day, 90, list_price=list_price)
        for n, (day, list_price) in baselines.items()
    ]
    listings += [seen(n, 31, 89 if n == 4 else 90, list_price=150) for n in baselines]
    assert answer("inflated_discounts", listings) == rows(
        (1, jan(31), None, 90, 150, 100, 90)
    )


def test_stockouts_ignore_ambiguous_readings(answer):
    readings = [
        (0, "gone"),
        (0, "available"),
        (0, None),
        (0, "Available"),
        (5, "gone"),
        (0, ""),
    ]
    listings = [
        seen(1, n, price, inventory_status=s)
        for n, (price, s) in enumerate(readings, 1)
    ]
    assert answer("stockout_spells", listings) == rows(
        (1, at(1, 6), at(4, 6), at(5, 6), 2, 96), (1, at(6, 6), at(6, 6), None, 1, None)
    )


def test_weekly_sales_assign_deltas_to_later_week_and_exclude_negative_deltas(answer):
    readings = [(9, 10), (9, 12), (9, None), (9, 3), (7, 8), (0, 9)]
    listings = [
        seen(1, n, price, quantity_sold=sold)
        for n, (price, sold) in enumerate(readings, 1)
    ]
    assert answer("weekly_sales_estimate", listings) == rows(
        (1, date(2025, 12, 29), 2, 1, 2, 18), (1, jan(5), 2, 0, 6, 35)
    )


def test_sale_impact_uses_inclusive_seven_day_lookback_and_lookahead(answer):
    prices = {
        1: {3: 100, 10: 90, 11: 50, 18: 100},
        2: {9: 100, 10: 80, 19: 100},
        3: {2: 100, 10: 10},
        4: {8: 500, 9: 100, 11: 101, 12: 100},
    }
    listings = [
        seen(n, day, price)
        for n, by_day in prices.items()
        for day, price in by_day.items()
    ]
    listings += [seen(5, 9, 7, category="cups"), seen(5, 10, 7)]
    calendar = [
        {
            "sale_id": n,
            "first_day": jan(first_day),
            "last_day": jan(11),
            "announced_on": jan(1),
        }
        for n, first_day in ((1, 10), (2, 11))
    ]
    assert answer("sale_event_impact", listings, sale_calendar=calendar) == rows(
        (1, "pots", 3, 2, 1, 0.35, 1),
        (1, "cups", 1, 0, 0, None, 0),
        (2, "pots", 2, 1, 1, 4 / 9, 1),
    )


def test_discount_response_requires_two_distinct_rates(answer):
    readings = [(1, 0, 0), (2, 0, 0), (4, 50, 6), (5, 90, 5), (6, None, 9)]
    listings = [
        seen(1, day, 9, discount_rate=r, quantity_sold=n) for day, r, n in readings
    ]
    listings += make_daily_listings(
        2, 9, 9, 9, category="cups", discount_rate=10, quantity_sold=1
    )
    assert answer("discount_sales_response", listings) == rows(
        ("pots", 2, 2 * log(4), 0.0), ("cups", 2, None, None)
    )


def test_rating_intervals_use_null_safe_comparison(answer):
    ratings = [(None, None), (None, None), (4.5, 1), (4.5, 2)]
    listings = [
        seen(1, n, rating_average=r, review_count=c)
        for n, (r, c) in enumerate(ratings, 1)
    ]
    assert answer("rating_history", listings) == rows(
        (1, at(1, 6), at(3, 6), None, None, 2),
        (1, at(3, 6), at(4, 6), 4.5, 1, 1),
        (1, at(4, 6), None, 4.5, 2, 1),
    )


def test_change_log_distinguishes_null_from_empty_and_skips_null_ids(answer):
    history = [
        version(1, at(1), name="Pot", brand_id=3),
        version(None, at(1), name="a"),
    ]
    history += [
        version(1, at(2), name="pot", sku="", is_authentic=False),
        version(None, at(2)),
    ]
    assert answer("attribute_change_log", product_history=history) == rows(
        (1, at(2), "name", "Pot", "pot"),
        (1, at(2), "sku", None, ""),
        (1, at(2), "brand_id", "3", None),
        (1, at(2), "is_authentic", None, "false"),
    )


def test_enrichment_applies_utc_offset_and_breaks_ties_by_highest_fetch_id(answer):
    crawl_times = {
        1: "2026-01-01T07:00:00+07:00",
        2: "2026-01-01T06:59:59+07:00",
        3: None,
    }
    listings = [
        seen(1, 1, hour=hour, crawled_at=time) for hour, time in crawl_times.items()
    ]
    details = [
        make_fetch_record(1, brand={"id": 4, "name": "Old"}),
        make_fetch_record(2, list_price=9),
        make_fetch_record(3, 1, at(2)),
    ]
    assert answer(
        "listing_detail_enrichment", listings, product_details=details
    ) == rows(
        (1, jan(1), 1, 2, None, None, None, 9),
        *((1, jan(1), hour, *[None] * 5) for hour in (2, 3)),
    )


def test_fetch_during_history_gap_is_outdated_by_next_version(answer):
    history = [version(n, at(1), at(3)) for n in (1, 2)] + [
        version(n, at(9)) for n in (1, 2, 3)
    ]
    details = [
        make_fetch_record(1, 1, at(5)),
        make_fetch_record(2, 2, at(9)),
        make_fetch_record(3, 3, at(5)),
    ]
    listings = [seen(product_id, 9) for product_id in (None, 1, 2, 3, 4)]
    tables = {"product_history": history, "product_details": details}
    assert answer("detail_fetch_backlog", listings, **tables) == rows(
        (1, "outdated"), (4, "never_fetched")
    )


def test_specification_safe_cast_returns_null_for_invalid_values(answer):
    raw_values = [" +12 ", "5.", "NaN", "2025-02-29", "2024-02-29", "TRUE", None]
    attributes = [{"code": "c", "value": value} for value in raw_values]
    groups = [{"attributes": None}, {"attributes": attributes}]
    details = [make_fetch_record(1, specifications=groups), make_fetch_record(2)]
    assert answer("specification_safe_cast", product_details=details) == rows(
        (1, 2, 1, "c", " +12 ", 12, 12.0, None, None),
        (1, 2, 2, "c", "5.", None, 5.0, None, None),
        (1, 2, 3, "c", "NaN", None, None, None, None),
        (1, 2, 4, "c", "2025-02-29", None, None, None, None),
        (1, 2, 5, "c", "2024-02-29", None, None, date(2024, 2, 29), None),
        (1, 2, 6, "c", "TRUE", None, None, None, True),
        (1, 2, 7, "c", None, None, None, None, None),
    )


def test_array_fields_preserve_null_elements_and_distinguish_null_from_empty(answer):
    breadcrumbs = [{"name": "Home"}, None]
    leaf_category = {"name": "Pots"}
    details = [
        make_fetch_record(1),
        make_fetch_record(
            2, breadcrumbs=breadcrumbs, categories=leaf_category, benefits=[], price=5
        ),
    ]
    details += [
        make_fetch_record(
            3, benefits=[{"text": "a"}], warranty_info=[{"value": "a"}, {"value": None}]
        )
    ]
    assert answer("detail_array_fields", product_details=details) == rows(
        (1, [None], 1, None, [None, None]),
        (2, ["Home", None, "Pots"], 3, [], [5, None]),
        (3, [None], 1, ["a", "a", None], [None, None]),
    )


def test_calendar_periods_use_shop_timezone(answer):
    details = [make_fetch_record(1, time=datetime(2025, 12, 30, 17, 30, 0, 250_000))]
    ((_, local_ts, hour, *period_dates, later_ts, earlier_ts),) = answer(
        "fetch_calendar_periods", product_details=details
    )
    assert (local_ts, hour) == (
        datetime(2025, 12, 31, 0, 30, 0, 250_000),
        datetime(2025, 12, 31),
    )
    assert list(map(str, period_dates)) == [
        *("2025-12-29", "2026-01-04"),
        *("2025-12-01", "2025-12-31"),
        *("2025-10-01", "2025-12-31", "2025-12-31"),
    ]
    assert later_ts == datetime(2026, 2, 28, 0, 30, 0, 250_000)
    assert earlier_ts == datetime(2025, 12, 29, 12, 30, 0, 250_000)


def test_version_ages_count_boundaries_crossed_not_elapsed_time(answer):
    history = [
        version(1, at(31, 23, 59, 59, 999_999), scd_id="a"),
        version(2, at(12), scd_id="b"),
    ]
    details = [
        make_fetch_record(1, 1, datetime(2026, 2, 1)),
        make_fetch_record(2, 2, at(5)),
        make_fetch_record(3, 3),
    ]
    one_week_diffs = [-7, -168, -10_080, -604_800, -604_800_000, -604_800_000_000]
    tables = {"product_history": history, "product_details": details}
    assert answer("version_age_boundaries", **tables) == rows(
        ("a", 1, 0, 0, *[1] * 8), ("b", 2, 0, 0, 0, -2, *one_week_diffs)
    )


def test_text_fields_count_code_points_and_preserve_nulls(answer):
    text_fields = {
        "name": "\U0001fad6é",
        "brand_name": "",
        "url_key": "a--c",
        "sku": "12345",
    }
    history = [version(1, at(1), scd_id="a", is_authentic=True, **text_fields)]
    history += [version(2, at(1), scd_id="b", brand_name="B", url_key="pot", sku="12")]
    digest = md5(text_fields["name"].encode()).hexdigest()
    assert answer("product_text_fields", product_history=history) == rows(
        ("a", " / \U0001fad6é", 2, digest, "a  c", 2, "", "c", "2345", "5", "true"),
        ("b", None, None, None, "pot", 0, "", "pot", "12", "", None),
    )


def test_seller_lists_sort_ids_numerically_and_unsold_products_last(answer):
    sold = {1: None, 2: 0, 9: 5, 10: 5, 3: 1, 4: 2}
    listings = [
        seen(n, 1, seller_id=7, quantity_sold=q, brand_name="a")
        for n, q in sold.items()
    ]
    listings += [
        seen(3, 2, category="Urns", seller_id=7, quantity_sold=8, brand_name="Z")
    ]
    listings += [seen(None, 1, seller_id=7, is_authentic=True), seen(5, 1)]
    assert answer("seller_product_lists", listings) == rows(
        (7, 6, "Urns, pots", "3|9|10|4|2", "Z", False)
    )


def test_turnover_skips_days_without_products(answer):
    ids_by_day = {1: (1, 2), 2: (None,), 4: (2, 3), 9: (1,)}
    listings = [
        seen(product_id, day) for day, ids in ids_by_day.items() for product_id in ids
    ]
    assert answer("catalog_turnover", [*listings, seen(1, 1, hour=9)]) == rows(
        ("pots", jan(1), None, 2, 0, 0, 0),
        ("pots", jan(4), jan(1), 1, 1, 1, 0),
        ("pots", jan(9), jan(4), 1, 0, 2, 1),
    )


def test_relistings_match_transitively_but_not_on_empty_keys_or_across_columns(answer):
    match_keys = {
        3: ("s", None),
        2: ("s", "t"),
        1: (None, "t"),
        4: ("t", ""),
        5: ("", ""),
    }
    listings = [
        seen(n, 1, sku=sku, thumbnail_url=url) for n, (sku, url) in match_keys.items()
    ]
    assert answer("relisted_product_groups", listings) == rows(
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)
    )


def test_history_audit_compares_full_timestamps(answer):
    end_times = {1: at(1, 5), 2: at(1, 4), 3: None}
    history = [version(n, at(1), end) for n, end in end_times.items()] + [
        version(None, at(1))
    ]
    history += [version(n, at(1, 5)) for n in end_times]
    assert answer("history_integrity_audit", product_history=history) == rows(
        (1, 2, 1, 1, 0, 0, True),
        (2, 2, 1, 1, 1, 0, False),
        (3, 2, 2, 0, 0, 1, False),
        (None, 1, 1, 0, 0, 0, False),
    )


def test_coverage_audit_classifies_each_reading_by_first_matching_rule(answer):
    listings = [
        seen(n, 5, category=c) for n in (None, 1, 2, 3) for c in ("cups", "pots")
    ]
    listings += [seen(None, "2019-12-31"), seen(1, "2019-12-31")]
    history = [version(1, at(9)), version(2, at(1), at(5, 23))]
    assert answer("fact_coverage_audit", listings, product_history=history) == rows(
        (jan(5), 8, 4, 1, 0, 2, 1), (date(2019, 12, 31), 2, 2, 1, 1, 0, 0)
    )


def test_zero_prices_are_classified_by_exact_inventory_status(answer):
    cases = [
        (4, None),
        (6, "gone"),
        (0, "Available"),
        (0, "available"),
        (0, None),
        (-1, "gone"),
    ]
    listings = [
        seen(n or None, 1, price, inventory_status=s)
        for n, (price, s) in enumerate(cases)
    ]
    assert answer("zero_price_audit", [*listings, seen(1, 2)]) == rows(
        (jan(1), "pots", 2, 1, 1, 2, 5.0), (jan(2), "pots", 0, 0, 0, 1, None)
    )


def test_missed_days_use_global_date_range_and_report_only_expected_categories(answer):
    listings = [
        seen(1, "2019-12-31"),
        seen(1, 1, category="Pots"),
        seen(1, 3, category="x"),
    ]
    listings += [seen(None, 2), seen(1, 2), seen(1, 2, hour=9)]
    categories = [{"category_id": 1, "category": "pots"}]
    assert answer("missed_crawl_days", listings, crawl_categories=categories) == rows(
        (jan(1), "pots", 1, 0, 0, True, None),
        (jan(2), "pots", 2, 2, 3, False, jan(2)),
        (jan(3), "pots", 3, 0, 0, True, jan(2)),
    )


def test_discount_rate_rounds_half_up(answer):
    cases = [(199, 200, 0), (199, 200, 1), (200, 200, None), (201, 200, 5), (0, 200, 5)]
    listings = [
        seen(n, 1, p, list_price=lp, discount_rate=r)
        for n, (p, lp, r) in enumerate(cases)
    ]
    assert answer("discount_rate_function", listings) == rows(
        (0, "2026-01-01", "06", "pots", 199, 200, 0, 1),
        (2, "2026-01-01", "06", "pots", 200, 200, None, 0),
    )


def test_table_diff_counts_duplicates_on_overlapping_dates(answer):
    def make_price_rows(*days_and_prices):
        return [
            {"dt": jan(day), "hour": 0, "price": price}
            for day, price in days_and_prices
        ]

    tables = {
        "price_feed": make_price_rows((1, None), (1, 5), (1, 5), (1, 5), (2, 1)),
        "stored_prices": make_price_rows((1, None), (1, 5), (1, 6), (3, 1)),
    }
    assert answer("table_diff", **tables) == rows(
        (None, jan(1), 0, 5, None, "actual", 2),
        (None, jan(1), 0, 6, None, "expected", 1),
    )


def test_data_quality_checks_apply_check_specific_null_handling(answer):
    statuses = {None: "available", 1: "Available", 2: None}
    listings = [
        seen(product_id, 1, category=category, inventory_status=status)
        for product_id, status in statuses.items()
        for category in (("cups", "pots") if product_id != 2 else ("pots",))
    ]
    partition = ("2026-01-01", "06")
    assert answer("check_unique", listings) == rows(
        ("silver_listings", 1, jan(1), 6, 2)
    )
    assert answer("check_accepted_values", listings) == rows(("Available", 2))
    assert answer("check_not_null", listings) == rows(
        *(
            (None, *partition, category, None, None, 0, None)
            for category in ("cups", "pots")
        )
    )
    history = [version(None, at(1)), version(1, at(1), at(2)), version(1, at(2), at(3))]
    orphans = answer("check_relationships", listings, product_history=history)
    assert orphans == rows((2, *partition, "pots"))


def test_dim_product_sets_foreign_keys_only_for_ids_in_listings(answer):
    history = [version(None, at(1, 5), at(1, 9), scd_id="1", brand_id=1, seller_id=1)]
    assert answer(
        "dim_product", [seen(7, 1, seller_id=1)], product_history=history
    ) == rows(
        (HASH_OF_1, None, None, None, HASH_OF_1, *[None] * 5, jan(1), jan(1), False)
    )


def test_crawl_stops_at_first_page_without_valid_response(answer):
    # The malformed payloads are synthetic test data.
    one_item = '{"data": [{}]}'
    two_items = '{"data": [{}, {}]}'
    responses = [
        (" 7", 1, 200, two_items),
        ("7", 1, 200, one_item),
        ("7", 2, None, one_item),
        ("7", 2, 200, "<p>"),
    ]
    responses += [
        ("7", 3, 200, one_item),
        ("pots", 2, 200, one_item),
        ("cups", 1, 200, '{"data": []}'),
    ]
    columns = ("category_token", "page", "http_status", "payload")
    pages = [
        {
            "response_id": response_id,
            "crawled_at": "noon",
            **dict(zip(columns, response)),
        }
        for response_id, response in enumerate(responses)
    ]
    categories = [{"category_id": 12, "category": "pots"}]
    assert answer(
        "crawl_page_audit", listing_pages=pages, crawl_categories=categories
    ) == rows(
        ("noon", "7", 7, 5, 2, 2, "not_json"),
        ("noon", "pots", 12, 1, 0, 1, "not_requested"),
        ("noon", "cups", None, 1, 0, 1, "empty"),
    )


def test_bronze_reparse_extracts_only_correctly_typed_extra_fields(answer):
    def make_json_line(is_authentic, is_flash_deal, category_path, badges) -> str:
        tracking = {
            "amplitude": {"is_authentic": is_authentic, "is_flash_deal": is_flash_deal}
        }
        extras = {
            "visible_impression_info": tracking,
            "primary_category_path": category_path,
        }
        return json.dumps(
            {**extras, "badges_new": badges and [{"code": code} for code in badges]}
        )

    raw_lines = [
        make_json_line(1, True, "1/2/30", [None, "Authentic_Brand"]),
        make_json_line(2, "true", 30, None),
        "[]",
    ]
    raw_lines += ['{"id": 4, "primary_category_path": {"a": 1, "a": 2}}']
    path = "bronze/dt=2026-01-01/hour=06/category=pots/listings.jsonl.gz"
    lines = [
        {"line_id": n, "file_path": path, "line": text}
        for n, text in enumerate(raw_lines)
    ]
    assert answer("bronze_reparse", bronze_lines=lines) == rows(
        (0, None, None, True, True, ["Authentic_Brand"], True, 30),
        (1, None, None, None, None, [], None, None),
        (3, 4, None, None, None, [], None, None),
    )


def test_seller_csv_keeps_leading_zeros_whitespace_and_duplicates_but_drops_malformed_rows(
    answer,
):
    # The sellers and their data entry errors are synthetic test data.
    raw_lines = [
        CSV_HEADER,
        '1,"Tea, ""Ltd"" ",007,2024-02-29,1,TRUE',
        *['2,"",,,,'] * 2,
        CSV_HEADER,
    ]
    raw_lines += [
        "3,Pots,1,2025-02-29,0.5,true",
        "4,Cups,1,,,yes",
        "5,Short",
        "6,,,,,,",
    ]
    lines = [
        {"line_id": n, "file_name": f"{n // 4}.csv", "line": x}
        for n, x in enumerate(raw_lines)
    ]
    assert answer("seller_csv_load", seller_csv_lines=lines) == rows(
        (1, 'Tea, "Ltd" ', "007", date(2024, 2, 29), 1.0, True), *[(2, *[None] * 5)] * 2
    )


def test_warehouse_load_and_compaction_plan_count_partitions_and_null_ids(answer):
    listings = [
        seen(None, 1, 5),
        seen(1, 1, -2),
        seen(1, 1, hour=9),
        seen(1, 31, category="Pots"),
    ]
    assert answer("warehouse_load", listings) == rows(
        ("2026-01-01", 3, 3, 2, 1, 3, True), ("2026-01-31", 1, 1, 1, 1, None, True)
    )
    assert answer(
        "silver_compaction_dry_run", [*listings, seen(1, "2026-02-01")]
    ) == rows(
        ("2026-01", "pots", 2, 3, 4),
        ("2026-01", "Pots", 1, 1, 4),
        ("2026-02", "pots", 1, 1, 1),
    )


def test_published_prices_include_daily_change_count(answer):
    hourly_prices = list(enumerate([5, 6, 0, None, 7]))
    listings = [
        seen(1, 4, price, hour, seller_id=7, seller_name="Tea")
        for hour, price in hourly_prices
    ]
    history = [version(1, at(9), scd_id="1", name="Pot", seller_id=7, brand_id=3)]
    product_fields = (HASH_OF_1, 1, 1, 7, 1, "Pot", None, "Tea", None)
    assert answer("gold_catalog_publish", listings, product_history=history) == rows(
        *((jan(4), hour, *product_fields, price, 2) for hour, price in hourly_prices)
    )


def test_source_is_stale_only_when_freshness_threshold_is_exceeded(answer):
    tables = {
        "product_history": [version(1, at(16, 11, 59, 59))],
        "product_details": [make_fetch_record(1, time=at(9, 11, 59, 59))],
        "price_feed": [{"received_at": at(24), "price": 0}, {"received_at": at(25)}],
    }
    listings = [seen(1, 16, crawled_at="2026-01-16T19:00:00+07:00")]
    assert answer("source_freshness", listings, **tables) == rows(
        ("silver_listings", at(16, 12), 604_800, "pass"),
        ("product_history", at(16, 11, 59, 59), 604_801, "warn"),
        ("product_details", at(9, 11, 59, 59), 1_209_601, "error"),
        ("price_feed", at(24), -43_200, "pass"),
        ("stored_prices", None, None, "error"),
    )


def test_streaming_queries_handle_ties_duplicates_and_late_data_boundary(answer):
    columns = ("update_id", "product_id", "price", "crawled_at", "received_at")
    updates = [
        (1, 1, 9, at(1, 6), at(2, 6)),
        *[(2, 1, None, at(1, 6), at(2, 6, 0, 1))] * 2,
    ]
    updates += [(3, 1, 5, None, at(2, 6)), (4, None, 0, at(1, 5, 59, 59), at(1, 5, 59))]
    feed = [dict(zip(columns, update)) for update in updates]
    assert answer("stream_price_upsert", price_feed=feed) == rows(
        (1, 2, *[None] * 3, at(1, 6))
    )
    assert answer("stream_feed_monitor", price_feed=feed) == rows(
        (at(1), 1, 0, 1, 0, 0), (at(1, 6), 1, 1, 0, 0, 9)
    )
    assert answer("stream_delivery_lag", price_feed=feed) == rows(
        (at(1, 5), 1, -59.0, -59), (at(2, 6), 3, 86_400.5, 86_401)
    )
