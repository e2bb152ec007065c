"""Queries that profile, clean and export the ``graph_nodes`` and ``graph_edges`` tables.

"The graph" refers to the result of ``build_graph``: the nodes with valid features, the edges
between them, and exactly one self-loop per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.columns import DST, SRC
from hopweave.operators import graph as graph_ops
from hopweave.operators import neighborhoods, profiling, topology
from hopweave.operators.reach import compute_hops_to_targets, connected_components
from hopweave.plans import partitioning, preparation
from hopweave.queries.dataset import FAN_OUTS, N_CLASSES, N_FEATURES, Dataset
from hopweave.sources.tables import write_table


def preview_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight node rows with the smallest ids, valid or not, and the total row count."""
    return profiling.preview(Dataset(spark, data_dir).table("graph_nodes"))


def validate_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the node and edge rows that violate each of eleven data quality rules."""
    data = Dataset(spark, data_dir)
    return profiling.validate_graph_tables(
        data.table("graph_nodes"), data.table("graph_edges"), N_FEATURES, N_CLASSES
    )


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the graph's node, edge, feature and class counts and its split sizes."""
    return profiling.graph_stats(Dataset(spark, data_dir).graph())


def split_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node and split whose mask is set, regardless of features and label."""
    return graph_ops.explode_splits(
        Dataset(spark, data_dir).table("graph_nodes")
    ).select("split", "node_id")


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance within the three splits and the overlap between them."""
    return profiling.split_label_counts(
        Dataset(spark, data_dir).table("graph_nodes"), N_CLASSES
    )


def remove_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge rows whose endpoints are non-null and different."""
    return graph_ops.remove_self_loops(Dataset(spark, data_dir).table("graph_edges"))


def add_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges with non-null endpoints, plus one new self-loop per node row."""
    data = Dataset(spark, data_dir)
    return graph_ops.add_self_loops(
        data.table("graph_edges"), data.table("graph_nodes")
    )


def add_reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize the edges with non-null endpoints, adding only the missing reverse edges."""
    return graph_ops.add_reverse_edges(Dataset(spark, data_dir).table("graph_edges"))


def prepare_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph, quarantine invalid rows and return the written edges with parallel edges numbered."""
    data = Dataset(spark, data_dir)
    nodes = data.table("graph_nodes")
    edges = data.table("graph_edges")
    tables = preparation.prepare_graph(
        nodes, edges, N_FEATURES, data.output("prepare_graph")
    )
    return tables["edges"].selectExpr(SRC, DST, "int(dup) AS dup")


def upsert_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``node_updates`` into a stored copy of the node table and return the result."""
    data = Dataset(spark, data_dir)
    output_dir = data.output("upsert_nodes")
    initial_nodes = write_table(data.table("graph_nodes"), f"{output_dir}/nodes")
    merged = preparation.merge_updates(
        data.table("node_updates"), N_FEATURES, output_dir
    )
    return merged.select(*initial_nodes.columns, "update_id")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's sorted incoming and outgoing neighbours in chunks of 1024, with its degrees."""
    return topology.adjacency_lists(Dataset(spark, data_dir).graph())


def sparse_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's dense index, degrees and compressed sparse row and column (CSR/CSC) offsets."""
    return topology.sparse_offsets(Dataset(spark, data_dir).graph())


def renumber_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph with zero-based node indexes, for trainers that address nodes by position."""
    data = Dataset(spark, data_dir)
    return preparation.export_coordinates(data.graph(), data.output("renumber_edges"))


def partition_graph(spark: SparkSession, data_dir: str, n_parts: int = 3) -> DataFrame:
    """Write balanced, self-contained graph partitions and return each one's nodes and local out-edges."""
    data = Dataset(spark, data_dir)
    return partitioning.write_parts(
        data.graph(), n_parts, data.output("partition_graph")
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's connected component and its training nodes, to find nodes training cannot reach."""
    return connected_components(Dataset(spark, data_dir).graph())


def full_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all in-edges of the nodes whose validation mask is set."""
    graph = Dataset(spark, data_dir).graph()
    return graph.edges_at(DST, graph.nodes.filter("val_mask"))


def frontier_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of hops (network layers) for each node to influence a validation node."""
    graph = Dataset(spark, data_dir).graph()
    return compute_hops_to_targets(graph, graph.nodes.filter("val_mask"))


def fanout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the graph is retained when sampling with each default fan-out."""
    return profiling.fan_out_coverage(Dataset(spark, data_dir).graph(), FAN_OUTS)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-degree and out-degree percentiles, for choosing fan-outs and detecting hubs."""
    return profiling.degree_quantiles(Dataset(spark, data_dir).graph())


def approx_receptive_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct nodes in each node's receptive field: exact for one hop, approximate for two."""
    return neighborhoods.receptive_field(Dataset(spark, data_dir).graph())
