"""Join-based graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_by_name
from wardhouse.operators.joins import join_summary
from wardhouse.scratch import scratch_table


def star_edges(members: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Build ``(node, parent)`` edges from each group's members to its smallest member.

    This gives the same connectivity as all pairs of members, with only one edge per member.
    ``members`` is read twice.
    """
    hubs = (
        members.groupBy(group_col)
        .agg(F.min(node_col).alias("parent"), F.max(node_col).alias("_last"))
        .filter("parent < _last")
    )
    return (
        join_summary(members, hubs, [group_col])
        .select(F.col(node_col).alias("node"), "parent")
        .filter("node != parent")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each connected node except its component's smallest.

    The smallest node is the component ID. ``edges`` has two columns, in either order. This is the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The number of edges never grows, and neighbours are reduced by an aggregate and a join, never
    collected into a list.
    """
    edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS parent")
    )
    edges = scratch_table(edges)
    while not _is_forest_of_stars(edges):
        edges = scratch_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_summary(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    return (
        join_summary(edges, _min_parents(edges), ["node"])
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = F.expr("bool_or(has_parent) AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()


def trace_to_roots(
    forest: DataFrame, node_col: str, parent_col: str, weight_col: str
) -> DataFrame:
    """Compute each node's ``root``, ``depth`` and ``path_weight`` by pointer jumping.

    ``path_weight`` sums the weights from the node to its root, both included. A root has a null
    parent; every other parent must be a node, and there must be no cycles. Each iteration doubles
    the distance covered by the unresolved nodes, and only those nodes are rewritten.
    """
    weight_type = forest.schema[weight_col].dataType.simpleString()
    paths = scratch_table(
        forest.selectExpr(
            node_col,
            parent_col,
            f"coalesce({parent_col}, {node_col}) AS root",
            f"cast({parent_col} IS NOT NULL AS bigint) AS depth",
            f"{weight_col} AS path_weight",
            f"{parent_col} IS NULL AS arrived",
        )
    )
    resolved_dfs: list[DataFrame] = []
    while not (unresolved_df := paths.filter("NOT arrived")).isEmpty():
        ancestors = union_by_name([*resolved_dfs, paths]).selectExpr(
            f"{node_col} AS root", "struct(root, depth, path_weight, arrived) AS above"
        )
        resolved_dfs.append(paths.filter("arrived"))
        paths = scratch_table(
            unresolved_df.join(ancestors, "root").selectExpr(
                node_col,
                parent_col,
                "above.root",
                "depth + above.depth AS depth",
                f"cast(path_weight + above.path_weight AS {weight_type}) AS path_weight",
                "above.arrived",
            )
        )
    return union_by_name([*resolved_dfs, paths]).drop("arrived")
