"""Degrees, adjacency lists and index-based graph representations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.columns import DST, SRC
from hopweave.operators.graph import Graph
from hopweave.operators.ordering import number_rows, prefix_sums, running_totals

# Maps each direction to its (grouping key, neighbor) columns.
_ENDPOINTS_BY_DIRECTION = {"in": (DST, SRC), "out": (SRC, DST)}


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(DST).count().toDF("node_id", "in_degree")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``in_degree``, ``out_degree`` and ``n_loops`` per endpoint. A self-loop counts toward both degrees."""
    endpoints = edges.selectExpr(
        f"posexplode(array({SRC}, {DST})) AS (is_dst, node_id)",
        f"{SRC} = {DST} AS is_loop",
    )
    return endpoints.groupBy("node_id").agg(
        expr("sum(is_dst) AS in_degree"),
        expr("sum(1 - is_dst) AS out_degree"),
        expr("sum(if(is_loop, is_dst, 0)) AS n_loops"),
    )


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join the nodes with their ``degrees``, defaulting to 0 for isolated nodes."""
    counts = degrees(edges)
    return nodes.join(counts, "node_id", "left").fillna(0, counts.columns[1:])


def adjacency_lists(
    graph: Graph, directions: Sequence[str] = ("in", "out"), chunk_size: int = 1024
) -> DataFrame:
    """Return each node's ``neighbors`` per direction, sorted ascending and chunked, with the total ``degree``.

    A non-hub node's list is sorted as a single array. A hub's entries are numbered across many
    tasks and only collected one chunk at a time.
    """
    stack_args = ", ".join(
        f"'{direction}', {', '.join(_ENDPOINTS_BY_DIRECTION[direction])}"
        for direction in directions
    )
    entries = graph.edges.selectExpr(
        f"stack({len(directions)}, {stack_args}) AS (direction, node_id, neighbor)"
    )
    n_tasks = graph.profile.edge_tasks and graph.profile.edge_tasks * len(directions)
    if not graph.profile.hubs:
        return _chunk_short_lists(entries, chunk_size, n_tasks)
    non_hubs, hubs = graph.profile.hubs.divide(entries, "node_id")
    return _chunk_short_lists(non_hubs, chunk_size, n_tasks).unionByName(
        _chunk_long_lists(hubs, chunk_size)
    )


def sparse_offsets(graph: Graph) -> DataFrame:
    """Return each node's dense ``node_index`` and its edge offsets in the CSR and CSC formats."""
    sum_exprs = {
        "node_index": "1",
        "in_offset": "in_degree",
        "out_offset": "out_degree",
    }
    offsets = prefix_sums(degrees(graph.edges).drop("n_loops"), ["node_id"], sum_exprs)
    return offsets.select(
        "node_id", "node_index", "in_offset", "in_degree", "out_offset", "out_degree"
    )


def node_indexes(graph: Graph) -> DataFrame:
    """Assign each node a zero-based ``node_index`` in ascending id order."""
    return number_rows(graph.nodes.select("node_id"), ["node_id"], "node_index")[0]


def renumber_edges(graph: Graph, indexes: DataFrame) -> DataFrame:
    """Replace endpoint ids with node indexes and number the edges by destination, then source."""
    edges = graph.edges
    for endpoint_col, index_col in ((SRC, "src_index"), (DST, "dst_index")):
        edges = graph.profile.join(
            edges, indexes.toDF("node_id", index_col), endpoint_col
        )
    numbered, _ = number_rows(
        edges.drop(SRC, DST), ["dst_index", "src_index"], "edge_index"
    )
    return numbered.select("edge_index", "src_index", "dst_index")


def _chunk_short_lists(entries: DataFrame, size: int, n_tasks: int | None) -> DataFrame:
    # Repartition first: map-side aggregation would not shrink the data, only sort it twice.
    by_node = (
        entries.repartition(n_tasks, "node_id")
        if n_tasks
        else entries.repartition("node_id")
    )
    grouped = by_node.groupBy("node_id", "direction")
    return (
        grouped.agg(expr("sort_array(collect_list(neighbor)) AS whole"))
        .selectExpr(
            "*", f"posexplode(sequence(1, size(whole), {size})) AS (chunk_no, first)"
        )
        .selectExpr(
            "direction",
            "node_id",
            "chunk_no",
            f"slice(whole, first, {size}) AS neighbors",
            "bigint(size(whole)) AS degree",
        )
    )


def _chunk_long_lists(entries: DataFrame, size: int) -> DataFrame:
    return (
        running_totals(entries, ["direction", "node_id"], ["neighbor"], {"place": "1"})
        .groupBy(
            "direction", "node_id", expr(f"int((place - 1) DIV {size}) AS chunk_no")
        )
        .agg(
            expr("sort_array(collect_list(neighbor)) AS neighbors"),
            expr("max(place_total) AS degree"),
        )
    )
