"""Random sampling queries on the stored graph. All use seed 42, so results are reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import features
from hopweave.operators.sampling import NeighborSampler
from hopweave.plans.epoch import SampledEpoch
from hopweave.plans.inference import predict_sampled
from hopweave.queries.dataset import BATCH_SIZE, FAN_OUTS, Dataset

SEED = 42


def feature_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid node's features before and after training-time dropout at rate 0.5."""
    nodes = Dataset(spark, data_dir).usable_nodes().select("node_id", "features")
    return features.feature_dropout(nodes, 0.5, SEED)


def sample_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 25 in-edges per node, uniformly and without replacement."""
    sampled = NeighborSampler.of(Dataset(spark, data_dir).graph(), SEED).sample_sources(
        FAN_OUTS[-1]
    )
    return sampled.selectExpr(
        "node_id", "in_degree", "size(sources) AS n_sampled", "sources"
    )


def sample_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two-layer blocks for all training batches in one epoch, one row per batch and layer."""
    return SampledEpoch(
        Dataset(spark, data_dir).graph(), BATCH_SIZE, FAN_OUTS, SEED
    ).blocks()


def export_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one epoch of mini-batches with blocks, features and labels, and return the manifest."""
    data = Dataset(spark, data_dir)
    epoch = SampledEpoch(data.graph(), BATCH_SIZE, FAN_OUTS, SEED)
    return epoch.export(data.output("export_training_batches")).select(
        "batch_id",
        "seed_ids",
        "labels",
        "n_edges_1",
        "n_frontier",
        "n_edges_0",
        "n_inputs",
    )


def sampled_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed node's sampled two-hop neighbourhood and the ``base`` model's output for it."""
    graph, network = Dataset(spark, data_dir).graph_and_network("base")
    return SampledEpoch(graph, BATCH_SIZE, FAN_OUTS, SEED).forward(network)


def sampled_batch_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mini-batch's sampled edges with the ``slim`` model's loss and gradient."""
    graph, network = Dataset(spark, data_dir).graph_and_network("slim")
    batches = SampledEpoch(graph, BATCH_SIZE, FAN_OUTS, SEED).gradients(network)
    edges = (
        f"zip_with(blocks[{i}].src_ids, blocks[{i}].dst_ids, (u, v) -> array(u, v)) AS edges_{i}"
        for i in (1, 0)
    )
    return batches.selectExpr("batch_id", "n_seeds", *edges, "loss", "gradient")


def sampled_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every node with the ``base`` model, using sampled in-edges instead of the full neighbourhood."""
    predictions = predict_sampled(
        *Dataset(spark, data_dir).graph_and_network("base"), FAN_OUTS, SEED
    )
    return predictions.select("node_id", "in_degree", "log_probs", "pred")
