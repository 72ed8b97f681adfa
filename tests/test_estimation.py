"""Tests of estimates against exact results, and of models against held-out days."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricetrail.analytics.duckdb_sql import CATEGORY_DAY_PRICES, DAILY_PRICE_CHANGES
from pricetrail.estimation import queries, sale_days
from pricetrail.estimation.adjusted_index import compute_adjusted_index
from pricetrail.estimation.change_prediction import predict_change_probabilities
from pricetrail.estimation.forecast import backtest, forecast_prices
from pricetrail.estimation.pricing_styles import cluster_pricing_styles
from pricetrail.estimation.sketches import (
    estimate_distinct_counts,
    estimate_weekly_price_quantiles,
)
from pricetrail.sources.exports import read_listings
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.schemas import SALE_CALENDAR
from pricetrail.warehouse.staging import day_prices
from tests.shop import silver_rows
from tests.support import assert_same_table, row_multiset, run_sql, to_tuples, values

DAY_PRICES_SCHEMA = "product_id bigint, dt date, price bigint, list_price bigint"


@pytest.fixture(params=["awkward_tables", "larger_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_cube_level(spark, tables):
    exact_sql = """
        SELECT category, dt[:7] AS month, count(*), count(DISTINCT product_id),
               count(DISTINCT seller_id)
        FROM silver_listings WHERE product_id IS NOT NULL GROUP BY CUBE (category, month)"""
    expected = {row[:3]: row[3:] for row in to_tuples(run_sql(exact_sql, tables))}
    estimates = queries.approx_distinct_products(spark, tables).collect()
    assert row_multiset(row[:3] for row in estimates) == row_multiset(expected)
    for row in estimates:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=0.05, abs=2)


def test_sketches_are_accurate_for_large_group(spark):
    group_exprs = ("'pots' AS category", "'2026-01-05' AS dt")
    listings_df = spark.range(1, 300_001).selectExpr(
        *group_exprs, "id AS product_id", "id % 1000 AS seller_id", "id AS price"
    )
    counts = estimate_distinct_counts(listings_df).first()[2:]
    assert counts == pytest.approx((300_000, 300_000, 1000), rel=0.03)
    quantiles = estimate_weekly_price_quantiles(listings_df).first()[3:]
    assert quantiles == pytest.approx((30_000, 150_000, 270_000, 297_000), abs=600)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, tables):
    exact_sql = """
        SELECT category, date_trunc('week', dt::DATE)::DATE, count(*), list(price ORDER BY price)
        FROM silver_listings WHERE price > 0 GROUP BY ALL"""
    prices_by_group = {row[:3]: row[3] for row in to_tuples(run_sql(exact_sql, tables))}
    estimates = queries.approx_price_quantiles(spark, tables).collect()
    assert row_multiset(row[:3] for row in estimates) == row_multiset(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row[:3]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.01) * len(prices) + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.01) * len(prices) - 1


def test_adjusted_index_matches_least_squares_solution(spark, tables):
    result_df = queries.product_adjusted_price_index(spark, tables)
    index = {row[:2]: row[2:] for row in result_df.collect()}
    observations_pdf = run_sql(CATEGORY_DAY_PRICES, tables).to_pandas()
    assert set(index) == set(zip(observations_pdf.category, observations_pdf.dt))
    for category, category_pdf in observations_pdf.groupby("category"):
        day_dummies = pd.get_dummies(category_pdf.dt)
        design = np.hstack(
            [day_dummies, pd.get_dummies(category_pdf.product_id)]
        ).astype(float)
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        effects = pseudoinverse @ np.log(category_pdf.price)
        projection = pseudoinverse @ design
        for position, day in enumerate(day_dummies.columns):
            contrast = np.eye(len(effects))[position] - np.eye(len(effects))[0]
            product_count, index_level = index[category, day]
            assert product_count == day_dummies[day].sum()
            if np.allclose(contrast @ projection, contrast):
                assert index_level == pytest.approx(
                    100 * np.exp(contrast @ effects), rel=1e-8
                )
            else:
                assert index_level is None


def test_adjusted_index_links_days_transitively_and_leaves_disconnected_days_null(
    spark,
):
    prices = [(1, 1, 10), (1, 4, 20), (2, 4, 300), (2, 2, 900), (3, 3, 50)]
    rows = [
        {"product_id": k, "dt": f"2026-01-0{day}", "price": price}
        for k, day, price in prices
    ]
    index_df = compute_adjusted_index(silver_rows(spark, *rows))
    levels_df = index_df.select(F.day("dt"), F.round("price_index", 6))
    assert row_multiset(levels_df) == row_multiset(
        [(1, 100.0), (2, 600.0), (3, None), (4, 200.0)]
    )


def best_k_means_cost(points: np.ndarray) -> float:
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(100):
        centroids = rng.choice(unique_points, 4, replace=False)
        for _ in range(20):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_pricing_style_clusters_are_converged_and_near_optimal(spark, tables):
    features_sql = f"""
        SELECT product_id, avg((price <> old_price)::INT) AS change_share,
               avg((list_price > price)::INT) AS discount_share
        FROM ({DAILY_PRICE_CHANGES}) GROUP BY ALL HAVING count(*) >= 5"""
    result = queries.pricing_style_clusters(spark, tables).toArrow()
    assert_same_table(result.select(range(3)), run_sql(features_sql, tables))

    styles_pdf = result.to_pandas()
    points = styles_pdf[["change_share", "discount_share"]]
    centroids = styles_pdf[["centre_change", "centre_discount"]].to_numpy()
    assert set(styles_pdf.cluster_id) == {0, 1, 2, 3}
    assert np.allclose(
        points.groupby(styles_pdf.cluster_id).transform("mean"), centroids, atol=0.01
    )
    assigned_sq_distances = ((points.to_numpy() - centroids) ** 2).sum(axis=1)
    sq_distances = (
        (points.to_numpy()[:, None] - np.unique(centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert np.allclose(assigned_sq_distances, sq_distances.min(axis=1))
    assert assigned_sq_distances.sum() <= 1.05 * best_k_means_cost(points.to_numpy())


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    rows = [
        (k, date(2026, 1, day), 10, 20 * (k % 2))
        for k in range(6)
        for day in range(1, 6)
    ]
    styles_df = cluster_pricing_styles(
        create_literal_df(spark, rows, DAY_PRICES_SCHEMA)
    )
    assert values(styles_df.groupBy("cluster_id").count(), "count") == [3, 3]


def test_change_predictions_meet_auc_threshold_on_holdout(spark, larger_tables):
    result = queries.price_change_prediction(spark, larger_tables).toArrow()
    labels_sql = f"""
        SELECT product_id, dt, price <> old_price AS changed FROM ({DAILY_PRICE_CHANGES})
        WHERE old_price IS NOT NULL AND dt >= '2026-01-01'"""
    assert_same_table(result.select(range(3)), run_sql(labels_sql, larger_tables))
    scored_pdf = result.to_pandas()
    positives = scored_pdf.changed.sum()
    negatives = (~scored_pdf.changed).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.changed].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert scored_pdf.probability.between(0, 1).all()
    assert roc_auc >= 0.70


def test_change_predictions_do_not_leak_same_day_or_future_prices(
    spark, awkward_tables
):
    def collect_predictions(df):
        scored_df = predict_change_probabilities(df, date(2026, 1, 3))
        return row_multiset(scored_df.where("dt <= '2026-01-04'").drop("changed"))

    prices_df = day_prices(read_listings(spark, awkward_tables))
    altered_df = prices_df.withColumn(
        "price", expr("IF(dt >= '2026-01-04', 77, price)")
    )
    baseline = collect_predictions(prices_df)
    assert baseline and collect_predictions(altered_df) == baseline


def test_forecast_ignores_outlier_and_applies_per_product_sale_discount(spark):
    origin = date(2026, 1, 30)
    days = [origin - timedelta(days=offset) for offset in range(40)]
    past_sale_days = {date(2026, 1, day) for day in (1, 2, 3)}
    rows = [(1, day, 80 if day in past_sale_days else 100, 0) for day in days]
    rows += [(2, day, 500 if day == origin else 50, 0) for day in days]
    rows += [(3, origin, 7, None), (1, origin + timedelta(days=1), 1, 0)]
    announced_days = past_sale_days | {date(2026, 2, day) for day in (2, 3, 4)}
    prices_df = create_literal_df(spark, rows, DAY_PRICES_SCHEMA)
    forecast_pdf = forecast_prices(
        prices_df, origin, announced_sales=announced_days
    ).toPandas()
    actual = (
        forecast_pdf.sort_values("dt")
        .groupby("product_id")
        .forecast_price.agg(list)
        .to_dict()
    )
    assert actual == {1: [100, 100, 80, 80, 80, 100, 100], 2: [50] * 7, 3: [7] * 7}


def test_sale_days_are_known_only_once_announced_or_observed(spark):
    def january_dates(*day_numbers: int) -> set[date]:
        return {date(2026, 1, day_number) for day_number in day_numbers}

    entries = [(1, None, "2026-01-10", "2026-01-20", "2026-01-05")]
    entries += [(2, None, "2026-01-08", "2026-01-08", "2026-01-06")]
    calendar_df = create_literal_df(spark, entries, SALE_CALENDAR)
    announced = sale_days.get_announced_sale_days(
        calendar_df, date(2026, 1, 5), date(2026, 1, 11)
    )
    assert announced == january_dates(10, 11)

    sale_dates = january_dates(4, 5, 12, 13, 14)
    rows = [
        (1, day, 80 if day in sale_dates else 100, 100)
        for day in january_dates(*range(1, 16))
    ]
    assert (
        sale_days.detect_sale_days(create_literal_df(spark, rows, DAY_PRICES_SCHEMA))
        == sale_dates
    )
    assert sale_days.predict_continuing_sale_days(
        sale_dates, date(2026, 1, 10)
    ) == january_dates(5, 13)


def test_backtest_scores_only_known_products_on_holdout_days(spark):
    origin = date(2026, 3, 20)
    holdout_day = date(2026, 3, 22)
    rows = [(1, origin, 100, 0), (1, holdout_day, 400, 0), (1, date(2026, 3, 28), 1, 0)]
    rows += [
        (2, date(2026, 3, 10), 30, None),
        (2, holdout_day, 30, None),
        (3, holdout_day, 9, 0),
    ]
    (metrics,) = backtest(
        create_literal_df(spark, rows, DAY_PRICES_SCHEMA), origin
    ).collect()
    assert (metrics.dt, metrics.days_ahead, metrics.products) == (holdout_day, 2, 2)
    assert (
        metrics.forecast_error
        == metrics.last_price_error
        == pytest.approx(np.log(4) / 2)
    )


def test_forecast_covers_seven_days_for_every_priced_product(spark, awkward_tables):
    forecasts_df = queries.price_forecast(spark, awkward_tables).where(
        "forecast_price > 0"
    )
    expected = run_sql(
        f"SELECT DISTINCT product_id, 7 FROM ({DAILY_PRICE_CHANGES})", awkward_tables
    )
    assert row_multiset(forecasts_df.groupBy("product_id").count()) == row_multiset(
        to_tuples(expected)
    )


def test_forecast_beats_last_price_baseline_on_holdout_weeks(spark, larger_tables):
    metrics = queries.price_forecast_backtest(spark, larger_tables).toPandas()
    assert (
        metrics.products @ metrics.forecast_error
        < metrics.products @ metrics.last_price_error
    )
