"""Jobs that clean, update and export the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.columns import DST, SRC
from hopweave.operators.graph import (
    Graph,
    GraphProfile,
    count_parallel_edges,
    feature_error_reason,
    is_valid_node,
    expand_parallel_edges,
    remove_self_loops,
    self_loops,
    normalize_nodes,
)
from hopweave.operators.sizes import resolve_sizes, summarize_feature_widths
from hopweave.operators.topology import node_indexes, renumber_edges
from hopweave.operators.updates import apply_updates, rejected_updates
from hopweave.sources.storage import checkpoint
from hopweave.sources.tables import read_table, write_table, write_tables


def prepare_graph(
    nodes: DataFrame, edges: DataFrame, feature_width: int | None, output_dir: str
) -> dict[str, DataFrame]:
    """Write the graph that ``build_graph`` would produce and return the written tables by name.

    The tables are ``nodes`` (with ``features`` and ``labels``) and ``edges`` (with ``dup``, which
    numbers parallel edges). Invalid rows go to ``rejected_nodes`` and ``rejected_edges`` with a
    reason; duplicate rejected edges are aggregated into one row and counted in ``n_edges``.
    """
    profile = GraphProfile(nodes, edges)
    nodes = normalize_nodes(nodes)
    feature_width = feature_width or resolve_sizes(summarize_feature_widths(nodes))[0]
    is_valid = is_valid_node(feature_width)
    edge_reason = f"""CASE
        WHEN {SRC} IS NULL OR {DST} IS NULL THEN 'null_end'
        WHEN src_flag IS NULL OR dst_flag IS NULL THEN 'unknown_end'
        WHEN NOT (src_flag AND dst_flag) THEN 'unusable_end' END AS reason"""
    node_reason = (
        f"nvl({feature_error_reason('features', feature_width)}, 'null_id') AS reason"
    )
    edge_counts = profile.flag_ends(count_parallel_edges(edges), nodes, is_valid)
    edge_counts = checkpoint(edge_counts.selectExpr(SRC, DST, "n_edges", edge_reason))
    valid_edges = expand_parallel_edges(
        remove_self_loops(edge_counts.filter("reason IS NULL").drop("reason"))
    )
    return write_tables(
        output_dir,
        nodes=nodes.filter(is_valid).withColumnRenamed("label", "labels"),
        edges=valid_edges.union(
            self_loops(nodes.filter(is_valid)).selectExpr("*", "0L AS dup")
        ),
        rejected_nodes=nodes.filter(f"NOT {is_valid}").selectExpr("*", node_reason),
        rejected_edges=edge_counts.filter("reason IS NOT NULL"),
    )


def load_prepared_graph(
    spark: SparkSession,
    graph_dir: str,
    feature_width: int | None = None,
    n_classes: int | None = None,
) -> Graph:
    """Load the graph written by ``prepare_graph``. Its edge endpoints are already validated."""
    nodes = normalize_nodes(read_table(spark, f"{graph_dir}/nodes"))
    edges = read_table(spark, f"{graph_dir}/edges").select(SRC, DST)
    sizes = resolve_sizes(summarize_feature_widths(nodes), feature_width, n_classes)
    return Graph(nodes, edges, *sizes, GraphProfile(nodes, edges))


def merge_updates(updates: DataFrame, feature_width: int, graph_dir: str) -> DataFrame:
    """Upsert updates into the ``nodes`` table in ``graph_dir`` and return the reloaded table.

    Updates with invalid features are written to ``rejected_updates``.
    """
    merged = apply_updates(
        read_table(updates.sparkSession, f"{graph_dir}/nodes"), updates, feature_width
    )
    rejected = rejected_updates(updates, feature_width)
    return write_tables(graph_dir, nodes=merged, rejected_updates=rejected)["nodes"]


def export_coordinates(graph: Graph, output_dir: str) -> DataFrame:
    """Write ``node_indexes`` and the renumbered ``edges``, and return the reloaded edge table."""
    indexes = write_table(node_indexes(graph), f"{output_dir}/node_indexes")
    return write_table(renumber_edges(graph, indexes), f"{output_dir}/edges")
