"""Small hand-built graphs and networks for tests."""

import numpy as np

from hopweave.model.network import Architecture, Network
from hopweave.operators.graph import build_graph
from hopweave.queries.dataset import SCHEMAS
from tests.brute_force import LocalGraph, flatten

# Edge 0 -> 2 is duplicated, node 2 has two self-loops, node 4 has no in-edges and node 5 is isolated.
TINY_NODES = [
    (0, [1.0, 0.0], 0, 1, 0, 0),
    (1, [0.0, 1.0], 1, 1, 0, 0),
    (2, [1.0, 1.0], 0, 0, 1, 0),
    (3, [-1.0, 0.5], 1, 0, 1, 0),
    (4, [0.5, -1.0], 0, 0, 0, 1),
    (5, [0.0, 0.0], 1, 0, 0, 1),
]
TINY_EDGES = [
    (0, 1),
    (1, 0),
    (0, 2),
    (0, 2),
    (1, 2),
    (3, 2),
    (2, 2),
    (2, 2),
    (2, 3),
    (4, 3),
]


def node_table(spark, nodes):
    return spark.createDataFrame(nodes, SCHEMAS["graph_nodes"]).coalesce(2).checkpoint()


def edge_table(spark, edges):
    return spark.createDataFrame(edges, SCHEMAS["graph_edges"]).checkpoint()


def make_graph(spark, nodes, edges, n_classes=2):
    return build_graph(
        node_table(spark, nodes), edge_table(spark, edges), len(nodes[0][1]), n_classes
    )


def make_local_graph(nodes, edges):
    columns = ("node_id", "feat", "label", "train_mask", "val_mask", "test_mask")
    return LocalGraph.of({row[0]: dict(zip(columns, row)) for row in nodes}, edges)


def make_train_nodes(node_ids):
    """Build training nodes with two features that are exactly representable in float32."""
    return [
        (node, [node % 5 / 4, node % 3 / 2 - 0.5], node % 2, 1, 0, 0)
        for node in node_ids
    ]


def make_deterministic_layers():
    """Build two layers of widths 3 and 2, each with two heads and weights derived from their indices."""
    layers = []
    for layer_index, (n_inputs, width) in enumerate([(2, 3), (6, 2)]):
        layer = {"bias": np.zeros((2, width))}
        for tensor_index, name in enumerate(
            ["w_src", "w_dst", "a_src", "a_dst", "w_res"]
        ):
            shape = (n_inputs, 2 * width) if name[0] == "w" else (2, width)
            positions = np.arange(shape[0] * shape[1]).reshape(shape)
            layer[name] = (
                (7 * positions + 3 * tensor_index + 5 * layer_index) % 11 - 5
            ) / 10
        layers.append(layer)
    return layers


def make_deterministic_network():
    return Network(
        Architecture.stack(2, 2, [3, 2]), flatten(make_deterministic_layers())
    )


def to_layer_dicts(network):
    return [layer._asdict() for layer in network.astype(np.float64).layers]
