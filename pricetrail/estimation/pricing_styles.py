"""Cluster products into pricing styles with k-means on repricing and discount frequency.

Both features lie between 0 and 1, so a fixed grid can summarize any number of products. Multiple
initializations run cheaply on that grid on the driver, and Spark refines the best result on the
full dataset.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    hypot,
    lag,
    lit,
    struct,
)

from pricetrail.analytics.product_prices import product_day_window
from pricetrail.sources.scratch import materialize

_FEATURE_COLUMNS = ("change_share", "discount_share")
_GRID_STEPS = 64
_NUM_INITIALIZATIONS = 24
_TOLERANCE = 1e-3


def cluster_pricing_styles(
    daily_prices: DataFrame, num_clusters: int = 4, min_days: int = 5
) -> DataFrame:
    """Return the features, cluster id and centroid of each product with at least `min_days` prices.

    Produces fewer than `num_clusters` clusters only if there are fewer distinct points.
    """
    lagged_prices = daily_prices.withColumn(
        "old_price", lag("price").over(product_day_window())
    )
    features = materialize(
        lagged_prices.groupBy("product_id")
        .agg(
            expr("avg(int(price != old_price))").alias("change_share"),
            expr("count_if(list_price > price) / count(*)").alias("discount_share"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )
    centroids = _refine_centroids(
        features, _initialize_centroids(features, num_clusters), num_clusters
    )
    return _assign_clusters(features, centroids).drop("distance")


def _assign_clusters(features: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's coordinates, cluster id and distance to each row."""
    candidates = [
        struct(
            hypot(col("change_share") - x, col("discount_share") - y).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
            lit(x).alias("centre_change"),
            lit(y).alias("centre_discount"),
        )
        for cluster_id, (x, y) in enumerate(centroids.tolist())
    ]
    assignments = features.withColumn("nearest", array_min(array(*candidates)))
    return assignments.select(*features.columns, "nearest.*")


def _initialize_centroids(features: DataFrame, num_clusters: int) -> np.ndarray:
    """Return the best centroids of several k-means++ runs on grid cells weighted by product count."""
    grid = features.groupBy(
        *(floor(col(name) * _GRID_STEPS) for name in _FEATURE_COLUMNS)
    )
    cells = np.array(
        sorted(grid.agg(*map(avg, _FEATURE_COLUMNS), count("*")).collect())
    )
    if len(cells) == 0:
        return np.zeros((1, 2))
    points, weights = cells[:, 2:4], cells[:, 4]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        while True:
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            means = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            if _settled(centroids, means):
                return means
            centroids = means

    runs = (run_kmeans() for _ in range(_NUM_INITIALIZATIONS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _refine_centroids(
    features: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all products until convergence, one aggregation per iteration."""
    point = struct(*_FEATURE_COLUMNS)
    while True:
        clusters = (
            _assign_clusters(features, centroids)
            .groupBy("cluster_id")
            .agg(
                array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
                F.max(struct("distance", *_FEATURE_COLUMNS)).alias("farthest"),
                (F.min(point) != F.max(point)).alias("divisible"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        farthest_points = [
            cluster.farthest for cluster in clusters if cluster.divisible
        ]
        if len(means) < num_clusters and farthest_points:
            centroids = np.array([*means, max(farthest_points)[1:]])
        elif not means or _settled(centroids, np.array(means)):
            return centroids
        else:
            centroids = np.array(means)


def _settled(centroids: np.ndarray, means: np.ndarray) -> bool:
    return (
        centroids.shape == means.shape and np.abs(centroids - means).max() <= _TOLERANCE
    )
