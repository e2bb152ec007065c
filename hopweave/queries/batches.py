"""Queries that build shards, packed batches and unsampled one-hop blocks from the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.columns import DST, MASKS, SRC
from hopweave.operators import neighborhoods, shards
from hopweave.operators.graph import Graph, drop_incomplete_edges, split_members
from hopweave.operators.ordering import batch_length_sql, assign_batches
from hopweave.queries.dataset import BATCH_SIZE, N_CLASSES, Dataset
from hopweave.session import in_parallel


def write_node_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each node row exactly once across three shards and return the nodes with their positions."""
    node_shards = _write_node_shards(Dataset(spark, data_dir), "write_node_shards")
    return node_shards.select("node_id", *shards.POSITION_COLUMNS, "feat", "label")


def take_first_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the node rows as shards and return the node ids of the first two batches as a preview."""
    node_shards = _write_node_shards(Dataset(spark, data_dir), "take_first_batches")
    return shards.take_batches(node_shards, 2, {"node_ids": "node_id"})


def rebatch_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge rows as shards, then rebatch each shard using the node count as the batch size.

    If the node table is empty, the original batches are kept.
    """
    data = Dataset(spark, data_dir)
    path = f"{data.output('rebatch_shards')}/edge_shards"
    edge_shards, n_nodes = in_parallel(
        spark,
        lambda: shards.write_shards(
            data.table("graph_edges"), path, batch_size=BATCH_SIZE
        ),
        data.table("graph_nodes").count,
    )
    rebatched = shards.rebatch(edge_shards, BATCH_SIZE, n_nodes or BATCH_SIZE)
    return rebatched.select(
        *shards.POSITION_COLUMNS, "new_batch_id", "new_pos", SRC, DST
    )


def pack_edge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch edges with non-null endpoints into two aligned id vectors, ordered by destination and source."""
    edges = drop_incomplete_edges(Dataset(spark, data_dir).table("graph_edges"))
    batched, _ = assign_batches(edges, [DST, SRC], BATCH_SIZE)
    return shards.pack_batches(batched, ["batch_id"], {"src_ids": SRC, "dst_ids": DST})


def pack_node_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack valid nodes in id order into batches of ids, a feature matrix, labels and three mask vectors."""
    batched, _ = assign_batches(
        Dataset(spark, data_dir).usable_nodes(), ["node_id"], BATCH_SIZE
    )
    vector_columns = {"node_ids": "node_id", "features": "features", "labels": "label"}
    vector_columns.update({f"{mask}s": mask for mask in MASKS})
    return shards.pack_batches(batched, ["batch_id"], vector_columns).drop("n_rows")


def seed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training nodes to mini-batches in id order, with each node's position and batch size."""
    batched, n_seeds = assign_batches(
        _get_seed_nodes(Dataset(spark, data_dir)), ["node_id"], BATCH_SIZE
    )
    return batched.selectExpr(
        "*", f"{batch_length_sql(n_seeds, BATCH_SIZE)} AS n_seeds"
    )


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training batch's one-hop input nodes: its seeds and all their in-neighbours."""
    data = Dataset(spark, data_dir)
    inputs = neighborhoods.batch_inputs(
        *_load_graph_and_batches(data, _get_seed_nodes(data))
    )
    return inputs.withColumnRenamed("is_dst", "is_seed")


def index_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inference batch's in-edges with dense local ids and parallel edge counts."""
    data = Dataset(spark, data_dir)
    return neighborhoods.index_blocks(
        *_load_graph_and_batches(data, data.usable_nodes())
    )


def gather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors of each inference batch's nodes and their in-neighbours."""
    data = Dataset(spark, data_dir)
    graph, batches = _load_graph_and_batches(data, data.usable_nodes())
    return neighborhoods.gather_features(
        graph, neighborhoods.batch_inputs(graph, batches)
    )


def _write_node_shards(data: Dataset, job_name: str) -> DataFrame:
    path = f"{data.output(job_name)}/node_shards"
    return shards.write_shards(data.table("graph_nodes"), path, batch_size=BATCH_SIZE)


def _get_seed_nodes(data: Dataset) -> DataFrame:
    return split_members(data.usable_nodes(), "train", N_CLASSES).select("node_id")


def _load_graph_and_batches(data: Dataset, nodes: DataFrame) -> tuple[Graph, DataFrame]:
    graph, (batches, _) = in_parallel(
        data.spark,
        data.graph,
        lambda: assign_batches(nodes.select("node_id"), ["node_id"], BATCH_SIZE),
    )
    return graph, batches
