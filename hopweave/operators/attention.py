"""Attention layer internals as DataFrames: projections, edge scores and attention weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.columns import DST, SRC
from hopweave.functions.matrices import from_lists, to_lists, to_packed
from hopweave.model.network import Network
from hopweave.model.node_pass import term_matrix
from hopweave.operators.graph import Graph
from hopweave.operators.node_files import NodeFiles
from hopweave.operators.parameters import BroadcastNetwork
from hopweave.operators.propagation import Readout, propagate
from hopweave.operators.tiles import Tile, Tiles
from hopweave.sources.storage import session_folder


def project_heads(nodes: DataFrame, network: Network) -> DataFrame:
    """Compute the first layer's ``projection``, ``src_term`` and ``dst_term`` for each node and head."""
    broadcast_network = BroadcastNetwork(
        nodes.sparkSession, network.slice(0, 1).astype(np.float64)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (layer,) = broadcast_network.get().layers
        n_heads = layer.shape.n_heads
        for batch in filter(len, batches):
            features = from_lists(batch["features"])
            terms = features @ term_matrix(layer)
            yield pa.record_batch(
                {
                    "node_id": np.repeat(batch["node_id"], n_heads),
                    "head": np.tile(np.arange(n_heads, dtype=np.int32), len(batch)),
                    "projection": to_lists(
                        (features @ layer.w_src).reshape(-1, layer.shape.width)
                    ),
                    "src_term": terms[:, :n_heads].ravel(),
                    "dst_term": terms[:, n_heads:].ravel(),
                }
            )

    schema = "node_id bigint, head int, projection array<double>, src_term double, dst_term double"
    return nodes.select("node_id", "features").mapInArrow(project, schema)


def attention_terms(
    graph: Graph, network: Network, layer: int, tiles: Tiles | None = None
) -> DataFrame:
    """Compute each node's ``terms`` for a layer: the per-head source terms, then the destination terms."""
    matrix = term_matrix(network.layers[layer]).astype(np.float64)
    nodes = graph.nodes.select("node_id", "features")
    if layer:
        previous_layers = network.slice(0, layer)
        readout = Readout(
            "terms array<double>",
            lambda forward: {"terms": to_lists(forward.states() @ matrix)},
        )
        return propagate(
            tiles or Tiles.of(graph, previous_layers), nodes, previous_layers, readout
        )

    def project_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms = to_lists(from_lists(batch["features"]) @ matrix)
            yield pa.record_batch({"node_id": batch["node_id"], "terms": terms})

    return nodes.mapInArrow(project_features, "node_id bigint, terms array<double>")


def attention_scores(graph: Graph, network: Network, layer: int = 0) -> DataFrame:
    """Compute ``n_edges`` and per-head ``scores`` for each distinct (source, destination) pair."""
    n_heads = network.layers[layer].shape.n_heads
    slope = network.architecture.negative_slope
    tiles = Tiles.of(graph, network.slice(0, layer)) if layer else Tiles.of(graph)

    def pack_terms(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "node_id": table["node_id"],
                "terms": to_packed(from_lists(table["terms"])),
            }
        )

    folder = session_folder(graph.spark, "terms")
    term_files = NodeFiles.write(
        attention_terms(graph, network, layer, tiles), tiles.n_tiles, folder, pack_terms
    )

    def score_tile(tile: Tile) -> pa.Table:
        src_terms, dst_terms = np.split(
            term_files.vectors(tile.node_ids, "terms", np.float64), 2, axis=1
        )
        raw_scores = src_terms.take(tile.block.src, axis=0) + dst_terms.take(
            tile.block.dst, axis=0
        )
        return tile.pairs().append_column(
            "scores", to_lists(np.where(raw_scores > 0, raw_scores, raw_scores * slope))
        )

    return tiles.map(
        score_tile,
        f"{SRC} bigint, {DST} bigint, n_edges bigint, scores array<double>",
        32 * n_heads,
    )


def edge_softmax(graph: Graph, scores: DataFrame, n_heads: int) -> DataFrame:
    """Replace ``scores`` with ``attention``, the per-head weight of a single edge in each pair.

    Each destination's max score and sum of exponentials are aggregated and joined back, since a window
    would put all of a hub's edges into one task. The two are stored separately because adding the log
    of the sum to a large score would lose it to rounding. ``scores`` is scanned three times without
    being shuffled, so it must be deterministic.
    """

    def per_head_array(template: str) -> str:
        return f"array({', '.join(template.format(k=k) for k in range(n_heads))})"

    def join_dst_aggregates(df: DataFrame, **templates: str) -> DataFrame:
        aggregates = df.groupBy(DST).agg(
            *(expr(per_head_array(template)) for template in templates.values())
        )
        value_bytes = 8 * n_heads * len(templates)
        return graph.profile.attach(
            scores, aggregates.toDF("node_id", *templates), DST, value_bytes
        )

    with_max = join_dst_aggregates(scores, peak="max(scores[{k}])")
    with_stats = join_dst_aggregates(
        with_max,
        peak="max(peak[{k}])",
        mass="sum(n_edges * exp(scores[{k}] - peak[{k}]))",
    )
    attention = per_head_array("exp(scores[{k}] - peak[{k}]) / mass[{k}]")
    return with_stats.selectExpr(SRC, DST, "n_edges", f"{attention} AS attention")


def edge_attention(graph: Graph, network: Network, layer: int = 0) -> DataFrame:
    """Compute one layer's attention weights, in the format returned by ``edge_softmax``."""
    n_heads = network.layers[layer].shape.n_heads
    return edge_softmax(graph, attention_scores(graph, network, layer), n_heads)


def top_sources(graph: Graph, network: Network, n_places: int) -> DataFrame:
    """Return each node's top ``n_places`` sources by last-layer attention, averaged over the heads.

    Weights are compared to nine decimals, with ties broken by the lower id. Spark limits each partition
    to ``n_places`` rows per node before the shuffle, so hubs do not skew the window.
    """
    last_layer = len(network.layers) - 1
    n_heads = network.layers[last_layer].shape.n_heads
    attention_sum = " + ".join(f"attention[{k}]" for k in range(n_heads))
    rank_expr = f"row_number() OVER (PARTITION BY node_id ORDER BY rint(weight * 1e9) DESC, {SRC})"
    return (
        edge_attention(graph, network, last_layer)
        .selectExpr(
            f"{DST} AS node_id",
            SRC,
            f"n_edges * ({attention_sum}) / {n_heads} AS weight",
        )
        .selectExpr("node_id", f"{rank_expr} AS place", SRC, "weight")
        .filter(f"place <= {n_places}")
    )
