"""Batch inference and model evaluation over a graph."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from hopweave.columns import DST
from hopweave.model.network import Network
from hopweave.operators.graph import Graph, NodeSet, distinct_nodes, split_members
from hopweave.operators.metrics import accuracy, split_metrics
from hopweave.operators.propagation import PREDICTIONS, STATES, Readout, propagate
from hopweave.operators.sampling import ALL_NEIGHBORS, NeighborSampler
from hopweave.operators.tiles import Tiles
from hopweave.session import in_parallel
from hopweave.sources.storage import checkpoint, scratch_folder
from hopweave.sources.tables import read_table, table_exists, table_version, write_table


def apply_network(
    graph: Graph, network: Network, readout: Readout, folder: str | None = None
) -> DataFrame:
    """Run the network over all in-edges and return each node's id, label, masks and readout columns.

    If ``folder`` is given, the result is not materialized; each action recomputes it from the vectors stored there.
    """
    return propagate(Tiles.of(graph, network), graph.nodes, network, readout, folder)


def apply_with_degrees(graph: Graph, network: Network, readout: Readout) -> DataFrame:
    """Like ``apply_network``, but also return each node's ``in_degree`` from the same pass over the edges."""
    tiles = Tiles.of(graph, network)
    # Join the degrees to the inputs, because the readout can be far too wide to shuffle.
    nodes = graph.nodes.join(graph.profile.per_node(tiles.in_degrees(), 8), "node_id")
    outputs = propagate(tiles, nodes, network, readout)
    return outputs.select(*outputs.drop("in_degree").columns, "in_degree")


def predict(graph: Graph, network: Network, folder: str | None = None) -> DataFrame:
    """Return every node with its ``log_probs`` and ``pred``, the most probable class."""
    return apply_network(graph, network, PREDICTIONS, folder)


def hidden_states(graph: Graph, network: Network, layer: int = 0) -> DataFrame:
    """Return every node with its hidden ``state`` after the given layer."""
    return apply_network(graph, network.slice(0, layer + 1), STATES)


def predict_targets(graph: Graph, network: Network, targets: DataFrame) -> DataFrame:
    """Like ``predict``, but for the given distinct nodes, propagating only along the edges they depend on."""
    layer_tiles: list[Tiles] = []
    for _ in network.layers:
        layer_tiles.insert(
            0, Tiles.of(graph.with_edges(graph.edges_at(DST, targets)), network)
        )
        targets = checkpoint(
            distinct_nodes(layer_tiles[0].routes, "node_id"), free_shuffles=True
        )
    return propagate(
        layer_tiles,
        NodeSet(graph.profile, targets).among(graph.nodes),
        network,
        PREDICTIONS,
    )


def predict_sampled(
    graph: Graph, network: Network, fan_outs: Sequence[int], seed: int = 42
) -> DataFrame:
    """Return predictions with ``in_degree``, sampling at most ``fan_outs[layer]`` edges per node in each layer."""
    if len(fan_outs) != len(network.layers):
        raise ValueError(
            f"{len(network.layers)} layers need as many fan-outs, not {fan_outs}"
        )
    sampler = NeighborSampler.of(graph, seed)

    def build_tiles(layer: int) -> Tiles:
        fan_out = fan_outs[layer]
        if fan_out == ALL_NEIGHBORS:
            return Tiles.of(graph, network)
        subgraph = graph.with_edges(sampler.sample_edges(fan_out, layer))
        return Tiles.of(
            subgraph,
            network,
            max_edges=fan_out * graph.profile.max_nodes,
            split_hubs=False,
        )

    layer_tiles = in_parallel(
        graph.spark, *(partial(build_tiles, layer) for layer in range(len(fan_outs)))
    )
    scored = propagate(layer_tiles, graph.nodes, network, PREDICTIONS)
    return graph.profile.attach(scored, sampler.in_degrees(), "node_id", 8)


def score_layer_by_layer(
    graph: Graph, network: Network, output: str, graph_version: str = ""
) -> DataFrame:
    """Write all node states after each hidden layer, then write and return ``predictions``.

    An interrupted run resumes from the last completed layer, provided the network and
    ``graph_version`` are unchanged. After a successful run, the next one starts from scratch.
    """
    spark = graph.spark
    last_layer = len(network.layers) - 1
    predictions_path = f"{output}/predictions"
    run_key = f"{table_version(spark, predictions_path)} {network.fingerprint()} {graph_version}"
    folder = f"{output}/states-{hashlib.sha256(run_key.encode()).hexdigest()[:16]}"
    paths = [f"{folder}/layer_{layer}" for layer in range(last_layer)]
    n_completed = max(
        (layer + 1 for layer, path in enumerate(paths) if table_exists(spark, path)),
        default=0,
    )
    states = (
        read_table(spark, paths[n_completed - 1])
        if n_completed
        else graph.nodes.select("node_id", "features")
    )
    tiles = Tiles.of(graph, network)

    def write_layer(
        layer: int, inputs: DataFrame, readout: Readout, path: str
    ) -> DataFrame:
        with scratch_folder(spark, "vectors") as scratch:
            nodes = inputs.toDF("node_id", "features")
            return write_table(
                propagate(
                    tiles, nodes, network.slice(layer, layer + 1), readout, scratch
                ),
                path,
            )

    for layer in range(n_completed, last_layer):
        states = write_layer(layer, states, STATES, paths[layer])
    return write_layer(last_layer, states, PREDICTIONS, predictions_path)


def score_to_table(graph: Graph, network: Network, path: str) -> DataFrame:
    """Overwrite the predictions table at ``path`` and return a DataFrame that reads from it."""
    with scratch_folder(graph.spark, "vectors") as scratch:
        return write_table(
            predict(graph, network, scratch).select("node_id", "log_probs", "pred"),
            path,
        )


def evaluate(graph: Graph, network: Network) -> DataFrame:
    """Compute accuracy and loss for the train, validation and test splits in one pass over the graph."""
    return _evaluate_on_tiles(Tiles.of(graph, network), graph, network)


def compare(graph: Graph, networks: Mapping[str, Network]) -> DataFrame:
    """Evaluate several named models, reusing the same tiles.

    ``is_best`` marks the model with the most correct validation predictions; ties go to the first by name.
    """
    tiles = Tiles.of(graph, *networks.values())
    reports = (
        _evaluate_on_tiles(tiles, graph, network)
        .drop("num_samples")
        .selectExpr(f"{name!r} AS model", "*")
        for name, network in networks.items()
    )
    report = checkpoint(reduce(DataFrame.union, reports))
    best_model = report.filter("split = 'val'").selectExpr(
        "min_by(model, struct(-n_correct, model))"
    )
    return report.withColumn("is_best", report["model"] == best_model.scalar())


def accuracy_by_degree(
    graph: Graph, network: Network, split: str = "test"
) -> DataFrame:
    """Compute a split's accuracy per ``degree_from`` bucket: the in-degree rounded down to a power of two."""
    split_nodes = split_members(
        apply_with_degrees(graph, network, PREDICTIONS), split, graph.n_classes
    )
    bucketed = split_nodes.selectExpr(
        "*", "shiftleft(1L, length(bin(in_degree)) - 1) AS degree_from"
    )
    return accuracy(bucketed, ["degree_from"])


def _evaluate_on_tiles(tiles: Tiles, graph: Graph, network: Network) -> DataFrame:
    """Aggregate predictions as they are computed, so only the metrics report is materialized."""
    with scratch_folder(graph.spark, "vectors") as scratch:
        return checkpoint(
            split_metrics(
                propagate(tiles, graph.nodes, network, PREDICTIONS, scratch),
                graph.n_classes,
            )
        )
