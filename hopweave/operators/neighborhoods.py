"""Unsampled neighbourhoods: the edges and nodes that a set of nodes, or each batch, depends on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from hopweave.columns import DST, SRC
from hopweave.limits import EDGE_BYTES, TASK_BYTES, estimate_task_count
from hopweave.operators.graph import Graph
from hopweave.operators.node_files import NodeFiles
from hopweave.operators.ordering import running_totals
from hopweave.operators.skew import repartition_by_keys
from hopweave.operators.tiles import Tile, Tiles
from hopweave.sources.storage import checkpoint, checkpoint_with_metrics, session_folder

# 2**11 registers give the distinct counts a standard error of 2.3% in about a kilobyte.
_SKETCH_LOG_SIZE = 11
_USUAL_SKETCH_BYTES = 160
_LARGEST_SKETCH_BYTES = 1100


def batch_inputs(graph: Graph, batches: DataFrame) -> DataFrame:
    """Return each batch's destination nodes (``is_dst``) and the distinct sources of their in-edges."""
    edges = graph.profile.join(graph.edges, batches.select("node_id", "batch_id"), DST)
    return _distinct_sources(graph, edges)


def gather_features(graph: Graph, inputs: DataFrame) -> DataFrame:
    """Join ``features`` onto the inputs. The inputs are not shuffled, so hub nodes cause no skew."""
    features = graph.nodes.select("node_id", "features")
    joined = graph.profile.attach(
        inputs, features, "node_id", 4 * graph.feature_width + 24
    )
    return joined.select(*inputs.columns, "features")


def index_blocks(graph: Graph, batches: DataFrame) -> DataFrame:
    """Return each batch's in-edges with batch-local node indices.

    Destination nodes are indexed first, then the remaining sources, each in node id order.
    """
    dst_positions = batches.selectExpr(
        "node_id", "batch_id", "bigint(pos) AS dst_local"
    )
    pairs = checkpoint(
        graph.profile.attach(Tiles.of(graph).pairs(), dst_positions, DST, 16)
    )
    n_tasks = graph.profile.edge_tasks
    inputs = _distinct_sources(graph, pairs).selectExpr(
        "batch_id", "NOT is_dst AS is_outside", "node_id"
    )
    local_ids = running_totals(
        inputs, ["batch_id"], ["is_outside", "node_id"], {"place": "1"}, n_tasks
    )
    local_ids = local_ids.selectExpr(
        "batch_id", f"node_id AS {SRC}", "place - 1 AS src_local"
    )
    pairs, local_ids = (
        repartition_by_keys(df, n_tasks, "batch_id", SRC) for df in (pairs, local_ids)
    )
    indexed = pairs.join(local_ids.hint("merge"), ["batch_id", SRC])
    return indexed.select(SRC, DST, "batch_id", "src_local", "dst_local", "n_edges")


def receptive_field(graph: Graph) -> DataFrame:
    """Count each node's distinct in-neighbours within one hop (exact) and two hops (approximate).

    Two-hop paths are never materialised, since a hub connects nearly all pairs of nodes. Each
    node's sources go into a HyperLogLog sketch, and the sketches are merged along the edges.
    The estimate varies slightly with the merge order.
    """
    fits_in_one_task = graph.profile.max_edges * EDGE_BYTES <= TASK_BYTES.of(
        graph.spark
    )
    n_nodes = graph.nodes.select("node_id").distinct().count()
    estimate_sql = f"least(hll_sketch_estimate(hll_union_agg(sketch)), {n_nodes}L)"
    return (
        (_sketches_by_join(graph) if fits_in_one_task else _sketches_by_tile(graph))
        .groupBy(DST)
        .agg(expr("count(*)"), expr(f"greatest(count(*), {estimate_sql})"))
        .toDF("node_id", "n_one_hop", "n_two_hops")
    )


def _one_hop_sketches(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy(DST)
        .agg(hll_sketch_agg(SRC, _SKETCH_LOG_SIZE))
        .toDF("node_id", "sketch")
    )


def _sketches_by_join(graph: Graph) -> DataFrame:
    """Join each distinct edge to its source node's one-hop ``sketch``."""
    pairs = checkpoint(graph.edges.distinct())
    one_hop, metrics = checkpoint_with_metrics(
        _one_hop_sketches(pairs), mean_bytes="nvl(ceil(avg(length(sketch))), 0)"
    )
    return graph.profile.join(
        pairs, one_hop, SRC, value_bytes=metrics["mean_bytes"] + 16
    )


def _sketches_by_tile(graph: Graph) -> DataFrame:
    """Look up the source node's one-hop ``sketch`` for each distinct edge, tile by tile.

    A destination's sketches are co-located in one task, so they can be merged before the shuffle.
    """
    n_tiles = estimate_task_count(
        graph.spark, graph.profile.max_edges * (EDGE_BYTES + _USUAL_SKETCH_BYTES)
    )
    tiles = Tiles.cut(graph.edges, n_tiles, graph.profile.hubs)
    one_hop = _one_hop_sketches(tiles.pairs())
    sketch_files = NodeFiles.write(
        one_hop, n_tiles, session_folder(graph.spark, "sketches")
    )

    def lookup_source_sketches(strip: Tile) -> pa.Table:
        src_sketches = sketch_files.rows(strip.node_ids)["sketch"].take(strip.block.src)
        return pa.table({DST: strip.node_ids[strip.block.dst], "sketch": src_sketches})

    return tiles.map(
        lookup_source_sketches, f"{DST} bigint, sketch binary", _LARGEST_SKETCH_BYTES
    )


def _distinct_sources(graph: Graph, edges: DataFrame) -> DataFrame:
    """Return each batch's distinct sources, flagging its destination nodes with ``is_dst``.

    Within a batch's edges, a node has a self-loop if and only if it is a destination.
    """
    sources = graph.profile.by_source(edges, "batch_id", f"bool_or({SRC} = {DST})")
    return sources.toDF("batch_id", "node_id", "is_dst")
