"""Predict which products will change price at the next crawl.

The model is a logistic regression on a few categorical features of fixed cardinality. Spark counts
examples and price changes per combination of feature values, and these counts are sufficient
statistics for the fit. Training therefore takes one aggregation at any scale, and because the
counts are integers, the probabilities are deterministic.
"""

from collections.abc import Collection
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    last,
    lit,
    log,
    struct,
    when,
)

from pricetrail.analytics.product_prices import product_day_window
from pricetrail.estimation.sale_days import (
    predict_continuing_sale_days,
    is_sale_day,
    detect_sale_days,
)
from pricetrail.sources.scratch import materialize

# Number of levels per feature. Their product bounds the number of rows collected to the driver.
FEATURE_CARDINALITIES = {"habit": 10, "sale_turn": 6, "last_move": 11, "gap": 3}

_RIDGE_PENALTY = 1.0
_NEWTON_ITERATIONS = 25


def predict_change_probabilities(
    daily_prices: DataFrame,
    prediction_start: date,
    announced_sales: Collection[date] = (),
) -> DataFrame:
    """Train on days before `prediction_start` and score each product's observations from then on.

    A sale not listed in `announced_sales` is only known from the day after it starts.
    """
    daily_prices = materialize(
        daily_prices.select("product_id", "dt", "price", "list_price")
    )
    observed_sales = detect_sale_days(daily_prices)
    expected_sales = {
        *predict_continuing_sale_days(observed_sales, prediction_start),
        *announced_sales,
    }
    sale_transition = is_sale_day("dt", expected_sales) != is_sale_day(
        "old_day", {*observed_sales, *announced_sales}
    )
    examples = materialize(_examples(daily_prices, sale_transition))
    is_training = col("dt") < prediction_start
    intercept, coefficients = _fit_logistic_regression(examples.filter(is_training))
    log_odds = sum(
        (lit(coefficients[name])[col(name)] for name in FEATURE_CARDINALITIES),
        lit(intercept),
    )
    return examples.filter(~is_training).select(
        "product_id", "dt", "changed", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _bucketize(value: Column, *thresholds: float) -> Column:
    """Return the bucket index: the number of thresholds that the value meets or exceeds."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), lit(0))


def _examples(daily_prices: DataFrame, sale_transition: Column) -> DataFrame:
    """Build the label and features for each pair of consecutive observations of a product.

    To avoid leakage, features use only the example's date and data from earlier days.

    - habit: the product's historical price change rate outside sale transitions.
    - sale_turn: 0 unless a sale starts or ends; otherwise its change rate on earlier transitions.
    - last_move: the direction and age of its last change; an outlier change at the previous
      observation has its own level.
    - gap: the number of days since its previous price.
    """
    prev_price = lag("price").over(product_day_window())
    prev_day = lag("dt").over(product_day_window())
    price_deltas = daily_prices.select(
        "product_id",
        "dt",
        prev_day.alias("old_day"),
        (col("price") != prev_price).alias("changed"),
        log(col("price") / prev_price).alias("move"),
    )
    price_deltas = price_deltas.filter("old_day IS NOT NULL").withColumn(
        "turns", sale_transition
    )

    history_window = product_day_window().rowsBetween(Window.unboundedPreceding, -1)
    changed = col("changed")
    is_transition = col("turns")

    def smoothed_change_rate(
        condition: Column, prior: float, prior_weight: float
    ) -> Column:
        changes = (
            count_if(condition & changed).over(history_window) + prior * prior_weight
        )
        return changes / (count_if(condition).over(history_window) + prior_weight)

    raw_features = price_deltas.withColumns(
        {
            "usual_rate": smoothed_change_rate(
                ~is_transition, prior=0.06, prior_weight=5
            ),
            "turn_rate": smoothed_change_rate(is_transition, prior=0.3, prior_weight=1),
            "last": last(when(changed, struct("dt", "move")), ignorenulls=True).over(
                history_window
            ),
        }
    )
    rate_bucket = _bucketize(
        col("usual_rate"), 0.015, 0.03, 0.05, 0.07, 0.1, 0.14, 0.2, 0.27, 0.35
    )
    age_bucket = _bucketize(datediff("old_day", "last.dt"), 1, 3, 7, 14)
    is_recent_outlier = (F.abs("last.move") > 1.5) & (age_bucket == 0)
    return raw_features.select(
        "product_id",
        "dt",
        "changed",
        rate_bucket.alias("habit"),
        when(is_transition, 1 + _bucketize(col("turn_rate"), 0.2, 0.29, 0.31, 0.6))
        .otherwise(0)
        .alias("sale_turn"),
        when(is_recent_outlier, 10)
        .when(col("last.move") < 0, 5 + age_bucket)
        .otherwise(coalesce(age_bucket, lit(4)))
        .alias("last_move"),
        _bucketize(datediff("dt", "old_day"), 2, 4).alias("gap"),
    )


def _fit_logistic_regression(
    examples: DataFrame,
) -> tuple[float, dict[str, list[float]]]:
    """Fit the intercept and per-level coefficients using Newton's method with a ridge penalty."""
    counts = (
        examples.groupBy(*FEATURE_CARDINALITIES)
        .agg(count("*"), count_if("changed"))
        .collect()
    )
    cells = np.array(sorted(counts), dtype=np.int64).reshape(
        -1, len(FEATURE_CARDINALITIES) + 2
    )
    trials, changes = cells[:, -2], cells[:, -1]
    one_hot = [
        np.eye(cardinality)[cells[:, i]]
        for i, cardinality in enumerate(FEATURE_CARDINALITIES.values())
    ]
    design_matrix = np.hstack([np.ones((len(cells), 1)), *one_hot])

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (changes - trials * probability)
            - _RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * trials * probability * (1 - probability)
        ) @ design_matrix
        weights += np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )

    feature_weights = np.split(
        weights[1:], np.cumsum(list(FEATURE_CARDINALITIES.values()))[:-1]
    )
    return float(weights[0]), {
        name: values.tolist()
        for name, values in zip(FEATURE_CARDINALITIES, feature_weights)
    }
