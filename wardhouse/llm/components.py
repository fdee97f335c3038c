"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected components in MapReduce and beyond" (2014).
Each node's minimum neighbour is computed with a partial aggregate and joined back to its edges, so
no task holds the entire neighbourhood of a high-degree node.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.scratch import scratch_table

# Target edges per file. If all edges fit in one file, the per-node tables can be broadcast.
EDGES_PER_FILE = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node reachable from it.

    The minimum node of each component is itself omitted from the result.

    ``links`` has the integer columns ``one`` and ``other``. Edge direction, duplicates, self-loops
    and nulls are ignored. Each iteration is written to the shared scratch folder, so losing an
    executor costs only one iteration.
    """
    edge_cols = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    edges = scratch_table(links.filter("one != other").select(*edge_cols).distinct())
    # Neither step adds edges, so this count is an upper bound for all later iterations.
    num_files = max(math.ceil(edges.count() / EDGES_PER_FILE), 1)
    join_hint = "broadcast" if num_files == 1 else "rebalance"
    while not _nodes_with_smaller_neighbour(edges).filter("degree > 1").isEmpty():
        edges = scratch_table(
            _small_star(_large_star(edges, join_hint), join_hint).coalesce(num_files)
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _nodes_with_smaller_neighbour(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour.

    The graph has converged to stars if and only if all of these nodes have a ``degree`` of one.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    node_stats = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    return node_stats.filter("least < node")


def _large_star(edges: DataFrame, join_hint: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    nodes = _nodes_with_smaller_neighbour(edges)
    joined = edges.join(nodes.hint(join_hint), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, join_hint: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(min_neighbours.hint(join_hint), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
