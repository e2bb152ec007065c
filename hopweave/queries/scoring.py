"""Full-neighbourhood inference with saved models on the stored graph, in double precision."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopweave.columns import DST, SRC
from hopweave.operators import attention
from hopweave.operators.graph import build_graph
from hopweave.operators.propagation import MESSAGES
from hopweave.operators.skew import ensure_min_partitions
from hopweave.operators.updates import filter_valid_updates, apply_updates
from hopweave.plans import inference, rescoring
from hopweave.queries.dataset import GRAPH_TABLES, N_CLASSES, N_FEATURES, Dataset
from hopweave.session import in_parallel
from hopweave.sources.storage import checkpoint


def project_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's per-head projection and attention terms in the first layer of ``base``."""
    data = Dataset(spark, data_dir)
    return attention.project_heads(
        ensure_min_partitions(data.usable_nodes()), data.network("base")
    )


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-head attention scores for each source-destination pair in the first layer of ``base``."""
    scores = attention.attention_scores(
        *Dataset(spark, data_dir).graph_and_network("base")
    )
    by_head = scores.selectExpr("*", "posexplode(scores) AS (head, score)")
    return by_head.select(SRC, DST, "head", "n_edges", "score")


def edge_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the first-layer attention scores into weights that sum to 1 over each node's in-edges."""
    weights = attention.edge_attention(
        *Dataset(spark, data_dir).graph_and_network("base")
    )
    by_head = weights.selectExpr(
        SRC, DST, "n_edges", "posexplode(attention) AS (head, attention)"
    )
    return by_head.select(SRC, DST, "head", "n_edges", "attention")


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's attention-weighted sum of source projections, per first-layer head."""
    graph, network = Dataset(spark, data_dir).graph_and_network("base")
    messages = inference.apply_with_degrees(graph, network.slice(0, 1), MESSAGES)
    by_head = messages.selectExpr(
        "node_id", "in_degree", "posexplode(messages) AS (head, message)"
    )
    return by_head.select("node_id", "head", "in_degree", "message")


def attention_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hidden state after the first layer of ``base``."""
    states = inference.hidden_states(
        *Dataset(spark, data_dir).graph_and_network("base")
    )
    return states.select("node_id", "state")


def top_attention_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's top three source nodes by attention weight in the last layer of ``base``."""
    return attention.top_sources(
        *Dataset(spark, data_dir).graph_and_network("base"), n_places=3
    )


def score_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every node with ``base`` and write its log-probabilities and predicted class."""
    data = Dataset(spark, data_dir)
    path = f"{data.output('score_all_nodes')}/predictions"
    return inference.score_to_table(*data.graph_and_network("base"), path)


def score_validation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation nodes with ``base``, using only the subgraph they depend on."""
    graph, network = Dataset(spark, data_dir).graph_and_network("base")
    predictions = inference.predict_targets(
        graph, network, graph.nodes.filter("val_mask")
    )
    return predictions.select("node_id", "log_probs", "pred")


def deep_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every node with the three-layer ``deep`` model. A restarted run skips completed layers."""
    data = Dataset(spark, data_dir)
    graph, network = data.graph_and_network("deep")
    version = data.version(*GRAPH_TABLES)
    return inference.score_layer_by_layer(
        graph, network, data.output("deep_inference"), version
    )


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of ``base`` on the train, validation and test splits."""
    return inference.evaluate(*Dataset(spark, data_dir).graph_and_network("base")).drop(
        "loss"
    )


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy and loss of ``base``, ``deep`` and ``slim``, flagging the best on validation."""
    data = Dataset(spark, data_dir)
    names = ("base", "deep", "slim")
    graph, *networks = in_parallel(
        spark, data.graph, *(partial(data.network, name) for name in names)
    )
    return inference.compare(graph, dict(zip(names, networks)))


def accuracy_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test accuracy of ``base`` per in-degree bucket."""
    return inference.accuracy_by_degree(
        *Dataset(spark, data_dir).graph_and_network("base")
    )


def rescore_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions of ``base``, then apply ``node_updates`` and merge in the rescored nodes."""
    data = Dataset(spark, data_dir)
    network = data.network("base")
    updates = data.table("node_updates")
    path = f"{data.output('rescore_after_updates')}/predictions"
    # Run the two scoring passes sequentially so their vectors are never on disk at the same time.
    inference.score_to_table(data.graph(), network, path)
    nodes = checkpoint(
        apply_updates(data.table("graph_nodes"), updates, N_FEATURES),
        free_shuffles=True,
    )
    graph = build_graph(nodes, data.table("graph_edges"), N_FEATURES, N_CLASSES)
    rescored = rescoring.rescore(
        graph, network, filter_valid_updates(updates, N_FEATURES)
    )
    return rescoring.merge_predictions(rescored, path)
