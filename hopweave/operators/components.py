"""Connected components by iterative edge contraction.

In each round, every task finds the components of its local edges and merges each into a single
root node. When tasks assign different roots to the same node, edges between those roots form
the next round's graph. Roots are chosen at random, so the number of rounds is logarithmic
in the size of the graph and does not depend on its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hopweave.functions.matrices import chunks, to_record_batches
from hopweave.functions.randomness import random_uint64
from hopweave.limits import TASK_BYTES, ceil_div
from hopweave.operators.skew import ROW_OVERHEAD_BYTES, join_lookup
from hopweave.sources.storage import checkpoint_with_metrics

# Working memory that a task needs per edge.
_EDGE_BYTES = 128


def component_labels(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node_id`` and ``component`` for every edge endpoint, treating edges as undirected.

    ``component`` is the id of an arbitrary node in the component. Edges with a null endpoint
    are dropped.
    """
    chunk_rows = max(TASK_BYTES.of(edges.sparkSession) // _EDGE_BYTES, 1)
    edges = edges.selectExpr(
        f"bigint({src_col}) AS one", f"bigint({dst_col}) AS other"
    ).dropna()
    rounds = []
    while True:
        contract = partial(_contract_edges, chunk_rows=chunk_rows, seed=len(rounds))
        # A node has at most one row per chunk, so window partitions stay small even for hubs.
        roots, metrics = checkpoint_with_metrics(
            edges.mapInArrow(contract, "node_id bigint, root bigint").selectExpr(
                "*", "min(root) OVER (PARTITION BY node_id) AS component"
            ),
            n_rows="count(*)",
            n_edges="count_if(root <> component)",
        )
        round_labels = (
            roots.filter("root = component").select("node_id", "component").distinct()
        )
        rounds.append((round_labels, metrics["n_rows"]))
        if not metrics["n_edges"]:
            break
        edges = roots.filter("root <> component").select("root", "component").distinct()
        edges = edges.repartition(ceil_div(metrics["n_edges"], chunk_rows))

    labels, n_labels = rounds.pop()
    for round_labels, n_round_labels in reversed(rounds):
        lookup = labels.selectExpr("node_id AS component", "component AS final")
        joined = join_lookup(
            round_labels,
            lookup,
            "component",
            n_labels * (ROW_OVERHEAD_BYTES + 8),
            "left",
        )
        labels = joined.select(
            "node_id", coalesce("final", "component").alias("component")
        )
        n_labels = n_round_labels
    return labels


def min_connected_node(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, for in-memory edges with zero-based indices."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, chunk_rows):
        yield from to_record_batches(_find_roots(*_randomly_index_nodes(chunk, seed)))


def _find_roots(node_ids: np.ndarray, edge_index: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "node_id": node_ids,
            "root": node_ids[min_connected_node(*edge_index, len(node_ids))],
        }
    )


def _randomly_index_nodes(edges: pa.Table, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids, in a random order consistent across tasks, and each endpoint's index into them."""
    ids = np.concatenate(
        [chunk.to_numpy() for column in edges.columns for chunk in column.chunks]
    )
    order = np.argsort(random_uint64(ids, np.array([seed])))
    ids = ids[order]
    is_first = np.append(True, ids[1:] != ids[:-1])
    indices = np.empty(len(ids), np.int32)
    indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ids[is_first], indices.reshape(2, -1)
