"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in about log(n) iterations, even for a long chain, and never increases the edge count.
Each node's minimum neighbor is computed by aggregation and joined back with a salted join, so no
single task has to collect all of a node's neighbors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.sources.scratch import IterationMaterializer


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its connected component.

    `edges` holds undirected edges in two columns. Roots do not get a row of their own.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    materializer = IterationMaterializer()
    graph = materializer.store(oriented.filter("high > low").distinct())
    while not _is_star_forest(graph):
        large_star_edges = _large_star(graph, crowded_keys(graph, "low"))
        # Large-star leaves `high` unchanged, so its hot keys can be read from the stored graph.
        graph = materializer.store(
            _small_star(large_star_edges, crowded_keys(graph, "high"))
        )
    return graph.toDF("node", "root")


def find_components_with_sizes(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node`, including roots, with its `root` and component `size`."""
    non_roots = find_component_roots(edges)
    sizes = non_roots.groupBy("root").agg((count("*") + 1).alias("size"))
    members = join_lookup(non_roots, sizes, "root", crowded_keys(non_roots, "root"))
    return members.unionByName(sizes.withColumn("node", col("root")))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    joined_df = join_lookup(edges, min_neighbors, "low", is_hot_key, "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = join_lookup(edges, _min_neighbors(edges), "high", is_hot_key)
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points_down") & (count("*") > 1)).alias("open")
    )
    return nodes.filter("open").isEmpty()
