"""Incremental updates to a predictions table when the graph's nodes change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopweave.columns import DST, SRC
from hopweave.model.network import Network
from hopweave.operators.graph import Graph, distinct_nodes
from hopweave.operators.updates import upsert
from hopweave.plans.inference import predict_targets
from hopweave.sources.storage import checkpoint
from hopweave.sources.tables import read_table, write_table


def rescore(graph: Graph, network: Network, changed_nodes: DataFrame) -> DataFrame:
    """Recompute predictions for exactly the nodes that a changed or new ``node_id`` can affect.

    ``graph`` must already include the changes. Each layer propagates a change one more hop.
    """
    affected_nodes = changed_nodes.select("node_id").distinct()
    for _ in network.layers:
        affected_nodes = checkpoint(
            distinct_nodes(graph.edges_at(SRC, affected_nodes), DST), free_shuffles=True
        )
    return predict_targets(graph, network, affected_nodes).select(
        "node_id", "log_probs", "pred"
    )


def merge_predictions(new_predictions: DataFrame, path: str) -> DataFrame:
    """Idempotently upsert predictions into the table at ``path``.

    Returns the reloaded table with ``old_pred``: each node's previous class, or null for new nodes.
    """
    existing = read_table(new_predictions.sparkSession, path)
    merged = write_table(upsert(existing, new_predictions), path)
    return merged.join(
        existing.selectExpr("node_id", "pred AS old_pred"), "node_id", "left"
    )
