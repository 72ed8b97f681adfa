"""Time-product-dummy price index: least squares of log price on product and day fixed effects.

Product effects are eliminated by demeaning each product's log prices (Frisch-Waugh-Lovell). This
leaves a linear system in the day effects that is additive over products, so tasks can compute
partial systems however the products are partitioned. Only each category's aggregated system is
solved in a single task, and its size depends on the number of days, not products. One pass
therefore gives the exact solution.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    date_from_unix_date,
    exp,
    struct,
    unix_date,
)

from pricetrail.analytics.market import get_category_daily_prices

# Pickle the UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINEAR_SYSTEM_SCHEMA = "category string, day int, other int, overlap double, deviation double, products bigint"


def compute_adjusted_index(listings: DataFrame) -> DataFrame:
    """Compute the product count and price index per category and day (first day = 100).

    The index is null for days not connected to the first day by a chain of shared products.
    """
    price_series = (
        get_category_daily_prices(listings)
        .groupBy("category", "product_id")
        .agg(
            collect_list(struct(unix_date("dt").alias("day"), "log_price")).alias(
                "seen"
            )
        )
        .select("category", "seen.day", "seen.log_price")
        .sortWithinPartitions("category")
    )
    systems = (
        price_series.mapInPandas(_build_partial_systems, _LINEAR_SYSTEM_SCHEMA)
        .groupBy("category", "day", "other")
        .agg(
            *(F.sum(name).alias(name) for name in ("overlap", "deviation", "products"))
        )
    )
    day_effects = systems.groupBy("category").applyInPandas(
        _solve_day_effects, "category string, day int, products bigint, effect double"
    )
    return day_effects.select(
        "category",
        date_from_unix_date("day").alias("dt"),
        "products",
        (100 * exp("effect")).alias("price_index"),
    )


def _build_partial_systems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield a partial linear system per batch and category, as non-zero upper-triangle entries.

    `overlap` sums 1/n over the products observed on both days, where n is the product's number of
    observed days. Diagonal entries also hold the day's sum of demeaned log prices and its product
    count.
    """
    for batch in batches:
        for category, products in batch.groupby("category"):
            day_counts = products["day"].map(len).to_numpy()
            product_idx = np.repeat(np.arange(len(products)), day_counts)
            days, day_idx = np.unique(
                np.concatenate(products["day"].to_numpy()), return_inverse=True
            )
            log_price = np.concatenate(products["log_price"].to_numpy())
            demeaned = (
                log_price
                - (np.bincount(product_idx, log_price) / day_counts)[product_idx]
            )

            incidence = np.zeros((len(products), len(days)))
            incidence[product_idx, day_idx] = 1 / np.sqrt(day_counts[product_idx])
            overlap = np.triu(incidence.T @ incidence)
            row, column = np.nonzero(overlap)
            yield pd.DataFrame(
                {
                    "category": category,
                    "day": days[row],
                    "other": days[column],
                    "overlap": overlap[row, column],
                    "deviation": np.where(
                        row == column, np.bincount(day_idx, demeaned)[row], 0.0
                    ),
                    "products": np.where(row == column, np.bincount(day_idx)[row], 0),
                }
            )


def _solve_day_effects(system: pd.DataFrame) -> pd.DataFrame:
    """Solve a category's system, a graph Laplacian over days, fixing the first day's effect at 0."""
    on_diagonal = system["day"] == system["other"]
    days = system[on_diagonal].sort_values("day")
    edges = system[~on_diagonal]
    row, column = (
        np.searchsorted(days["day"], edges[endpoint]) for endpoint in ("day", "other")
    )
    overlap = np.zeros((len(days), len(days)))
    overlap[row, column] = overlap[column, row] = edges["overlap"]

    connected = frontier = np.arange(len(days)) == 0
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_idx = np.flatnonzero(connected)[1:]

    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effect = np.where(connected, 0.0, np.nan)
    effect[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], days["deviation"].iloc[free_idx]
    )
    return days[["category", "day", "products"]].assign(effect=effect)
