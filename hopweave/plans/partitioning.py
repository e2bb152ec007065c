"""Balanced graph partitioning with a small edge cut, so that no worker has to load the whole graph.

Nodes are assigned by balanced label propagation. From a random initial assignment, each node moves
to the partition with most of its neighbors, penalized by partition size. Finally, the nodes are sorted
by partition and split into equal-sized ranges for exact balance. Only the graph structure is used.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hopweave.columns import DST, SRC
from hopweave.functions.vectors import uniform
from hopweave.limits import EDGE_BYTES, estimate_task_count
from hopweave.operators.graph import Graph
from hopweave.operators.node_files import NodeFiles
from hopweave.operators.ordering import number_rows
from hopweave.operators.skew import ROW_OVERHEAD_BYTES, with_join_hint
from hopweave.operators.tiles import Tile, Tiles
from hopweave.sources.storage import checkpoint, scratch_folder
from hopweave.sources.tables import read_table, write_table

# Fraction of nodes allowed to move per round. If all moved at once, neighbors would swap partitions forever.
_MOVE_FRACTION = 0.7

# A partition's score is divided by its size to this power. Values above 1 stop large partitions from growing.
_BALANCE_FACTOR = 1.5


def assign_owners(
    graph: Graph, n_parts: int, n_rounds: int = 8, seed: int = 42
) -> DataFrame:
    """Assign each node to a partition, ``owner_id``. Partition sizes differ by at most one node."""
    if n_parts < 1:
        raise ValueError(f"the number of parts must be positive, not {n_parts}")
    symmetric_edges = graph.edges.selectExpr(
        f"stack(2, {SRC}, {DST}, {DST}, {SRC}) AS ({SRC}, {DST})"
    )
    assignments = graph.nodes.selectExpr(
        "node_id", f"pmod(xxhash64({seed}, node_id), {n_parts}) AS part", "0L AS ties"
    )
    n_tiles = estimate_task_count(graph.spark, 2 * graph.profile.max_edges * EDGE_BYTES)
    tiles = Tiles.cut(symmetric_edges, n_tiles, graph.profile.hubs)
    n_shards = estimate_task_count(graph.spark, graph.profile.max_nodes * EDGE_BYTES)
    for iteration in range(n_rounds):
        sizes = with_join_hint(
            assignments.groupBy("part").agg(expr("count(*) AS n_nodes")),
            n_parts * ROW_OVERHEAD_BYTES,
        )
        is_pinned = (
            f"is_own AND {uniform([seed, iteration, 'node_id'])} >= {_MOVE_FRACTION}"
        )
        best_part_expr = f"max(struct({is_pinned}, ties / pow(n_nodes, {_BALANCE_FACTOR}), part, ties)) AS best"
        with scratch_folder(graph.spark, "places") as folder:
            parts = NodeFiles.write(
                assignments.select("node_id", "part"), n_shards, folder
            )
            candidates = (
                tiles.map(
                    partial(_ties, parts, n_parts),
                    "node_id bigint, part bigint, ties bigint, is_own boolean",
                )
                .repartition(n_shards, "node_id")
                .groupBy("node_id", "part")
                .agg(expr("sum(ties) AS ties"), expr("bool_or(is_own) AS is_own"))
                .join(sizes, "part")
            )
            best_parts = candidates.groupBy("node_id").agg(expr(best_part_expr))
            assignments = checkpoint(
                best_parts.select("node_id", "best.part", "best.ties"),
                free_shuffles=True,
            )
    sort_keys = assignments.selectExpr("node_id", "part", "-ties AS looseness")
    numbered, n_nodes = number_rows(
        sort_keys, ["part", "looseness", "node_id"], "number"
    )
    return numbered.selectExpr(
        "node_id", f"int(number * {n_parts} DIV {max(n_nodes, 1)}) AS owner_id"
    )


def write_parts(graph: Graph, n_parts: int, output: str) -> DataFrame:
    """Write ``edges`` and ``nodes`` partitioned by ``part_id``, and return a summary read from the output.

    Each partition holds the in-edges of the nodes it owns, plus every source of those edges with its features,
    label, masks and ``owner_id``. For each partition and node, ``n_edges`` counts the node's out-edges there.
    """
    profile = graph.profile
    owners = assign_owners(graph, n_parts)
    edges = profile.join(
        graph.edges, owners.withColumnRenamed("owner_id", "part_id"), DST
    )
    edges = write_table(
        edges.select(SRC, DST, "part_id"), f"{output}/edges", ["part_id"]
    )

    edge_counts = profile.by_source(edges, "part_id", "count(*)").toDF(
        "part_id", "node_id", "n_edges"
    )
    nodes_with_owners = graph.nodes.join(profile.per_node(owners, 8), "node_id")
    nodes = edge_counts.join(
        profile.per_node(nodes_with_owners, 4 * graph.feature_width + 64), "node_id"
    )
    return write_table(nodes, f"{output}/nodes", ["part_id"]).select(
        "part_id", "node_id", "owner_id", "n_edges"
    )


def read_part(
    spark: SparkSession, output: str, part_id: int
) -> tuple[DataFrame, DataFrame]:
    """Read the nodes and edges of one partition without scanning the others."""
    nodes, edges = (
        read_table(spark, f"{output}/{name}").filter(f"part_id = {part_id}")
        for name in ("nodes", "edges")
    )
    return nodes.drop("part_id"), edges.drop("part_id")


def _ties(parts: NodeFiles, n_parts: int, strip: Tile) -> pa.Table:
    """Count the edges from each partition to each destination. A node's self-loop identifies its current partition."""
    block = strip.block
    assignments = parts.rows(strip.node_ids)["part"].to_numpy()
    group_keys, inverse = np.unique(
        block.dst * n_parts + assignments[block.src], return_inverse=True
    )
    dst, part = np.divmod(group_keys, n_parts)
    counts = np.bincount(inverse, block.copies).astype(np.int64)
    is_current = np.bincount(inverse, block.src == block.dst) > 0
    return pa.table(
        {
            "node_id": strip.node_ids[dst],
            "part": part,
            "ties": counts,
            "is_own": is_current,
        }
    )
