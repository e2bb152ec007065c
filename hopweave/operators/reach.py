"""Graph reachability at unbounded depth: connected components and distances to a set of nodes.

Distances are computed by reverse breadth-first search (BFS) over a table that shrinks as nodes are
visited. Long chains would take one iteration per node, so the search applies path doubling whenever the
joined paths would be no larger than the edge table. Each doubling covers twice as many hops per iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hopweave.columns import DST, NO_LABEL, SRC
from hopweave.operators.components import component_labels
from hopweave.operators.graph import Graph, NodeSet, remove_self_loops, training_label
from hopweave.operators.skew import (
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    join_many_to_many,
    join_lookup,
)
from hopweave.sources.storage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# Union and checkpoint the per-iteration results once this many accumulate, to keep the final plan small.
_MAX_UNION_WIDTH = 32


def connected_components(graph: Graph) -> DataFrame:
    """Return each node's weakly connected component: its minimum node id, ``n_nodes`` and ``n_train``."""
    labels = graph.profile.per_node(component_labels(graph.edges, SRC, DST), 8)
    nodes = graph.nodes.selectExpr(
        "node_id", f"{training_label(graph.n_classes)} <> {NO_LABEL} AS trains"
    )
    nodes = checkpoint(nodes.join(labels, "node_id"))
    agg_exprs = (
        "min(node_id) AS component_id",
        "count(*) AS n_nodes",
        "count_if(trains) AS n_train",
    )
    components, n_components = checkpoint_with_count(
        nodes.groupBy("component").agg(*map(expr, agg_exprs))
    )
    joined = join_lookup(
        nodes, components, "component", n_components * (ROW_OVERHEAD_BYTES + 24)
    )
    return joined.drop("component", "trains")


def compute_hops_to_targets(graph: Graph, targets: DataFrame) -> DataFrame:
    """Return each node's shortest-path distance to any target as ``hops``, or null if none is reachable."""
    profile = graph.profile
    frontier = targets.selectExpr("node_id", "0L AS hops")
    visited = [frontier]
    # Invariant: each row of ``paths`` is a walk of ``stride`` edges from an unvisited node, and the
    # frontier holds the visited nodes from the last ``stride`` BFS levels.
    paths = NodeSet(profile, frontier).sift(
        remove_self_loops(graph.edges), SRC, "left_anti"
    )
    paths, stride = checkpoint(paths), 1
    while True:
        source_stats, metrics = checkpoint_with_metrics(
            profile.join(paths, frontier, DST, "left")
            .groupBy(col(SRC).alias("node_id"))
            .agg(expr(f"min(hops) + {stride} AS hops"), expr("count(*) AS n_paths")),
            n_reached="count(hops)",
            n_open_paths="sum(if(hops IS NULL, n_paths, 0))",
            most_paths="max(n_paths)",
        )
        reached = source_stats.filter("hops IS NOT NULL").drop("n_paths")
        visited.append(reached)
        if not metrics["n_reached"] or not metrics["n_open_paths"]:
            break
        if len(visited) == _MAX_UNION_WIDTH:
            visited = [
                checkpoint(reduce(DataFrame.union, visited).repartition("node_id"))
            ]

        remaining_paths = NodeSet(profile, reached).sift(paths, SRC, "left_anti")
        max_join_rows = metrics["n_open_paths"] * metrics["most_paths"]
        if (
            max_join_rows > profile.max_edges
            and metrics["n_reached"] < metrics["n_open_paths"]
        ):
            continuations = profile.join(
                remaining_paths, source_stats.drop("hops"), DST
            )
            max_join_rows = continuations.selectExpr("nvl(sum(n_paths), 0)").collect()[
                0
            ][0]
        if max_join_rows <= profile.max_edges:
            paths = _compose_edges(remaining_paths, metrics["n_open_paths"], paths)
            frontier = frontier.union(reached)
            stride = 2 * stride
        else:
            paths, frontier = remaining_paths, reached
        paths = checkpoint(paths)

    distances = profile.per_node(reduce(DataFrame.union, visited), 8)
    return graph.nodes.join(distances, "node_id", "left").selectExpr(
        "node_id", "int(hops) AS hops"
    )


def _compose_edges(left: DataFrame, n_left_rows: int, right: DataFrame) -> DataFrame:
    left = left.selectExpr(SRC, f"{DST} AS middle")
    right = right.selectExpr(f"{SRC} AS middle", DST)
    if fits_broadcast(left, n_left_rows * (ROW_OVERHEAD_BYTES + 16)):
        joined = left.hint("broadcast").join(right, "middle")
    else:
        joined = join_many_to_many(checkpoint(left), right, "middle")
    return remove_self_loops(joined.select(SRC, DST)).distinct()
