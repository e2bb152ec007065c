"""Tests for connected components and balanced graph partitioning."""

import random
from collections import Counter

import pytest

from hopweave.operators.components import component_labels
from hopweave.plans.partitioning import assign_owners, read_part
from hopweave.queries import graph as queries
from hopweave.queries.dataset import Dataset
from tests.brute_force import LocalGraph
from tests.graphs import edge_table, make_graph, make_train_nodes


def find_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(src, {src}),
                component_by_node.setdefault(dst, {dst}),
            ),
            key=len,
        )
        larger |= smaller
        component_by_node.update(
            dict.fromkeys(() if smaller is larger else smaller, larger)
        )
    return {
        frozenset(component)
        for component in {
            id(nodes): nodes for nodes in component_by_node.values()
        }.values()
    }


def get_edges(local_graph):
    return [
        (src, dst) for dst, sources in local_graph.sources.items() for src in sources
    ]


def test_component_labels_contracts_chains_stars_and_self_loops_over_many_rounds(
    spark, as_on_a_cluster, configured
):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(-1, -node) for node in range(1, 300)]
        + [(2**62, 2**62)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    with configured({"spark.hopweave.taskBytes": 128 * 150}):
        labels = component_labels(
            edge_table(spark, [*edges, (None, 5000)]), "src_node_id", "dst_node_id"
        ).collect()
    assert len(labels) == len(dict(labels))
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len(set(dict(labels).values())) == len(find_connected_components(edges))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_components_report_min_id_size_and_train_node_count(spark, request, folder):
    local_graph = LocalGraph.read(request.getfixturevalue(folder))
    train_nodes = set(local_graph.members("train"))
    expected = []
    for nodes in find_connected_components(get_edges(local_graph)):
        component_stats = min(nodes), len(nodes), len(nodes & train_nodes)
        expected += [(node, *component_stats) for node in nodes]
    assert sorted(
        queries.graph_components(spark, request.getfixturevalue(folder)).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_partitions_are_balanced_and_complete_with_low_edge_cut(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    local_graph = LocalGraph.read(data_dir)
    rows = queries.partition_graph(spark, data_dir).collect()
    owners = {row.node_id: row.owner_id for row in rows if row.part_id == row.owner_id}
    assert owners.keys() == local_graph.nodes.keys()
    assert all(
        abs(n_nodes - len(owners) / 3) < 1
        for n_nodes in Counter(owners.values()).values()
    )
    edge_counts = Counter(
        (owners[dst], src, owners[src]) for src, dst in get_edges(local_graph)
    )
    assert sorted(rows) == sorted(
        (*key, n_edges) for key, n_edges in edge_counts.items()
    )
    if len(owners) > 1000:
        assert (
            sum(row.n_edges for row in rows if row.part_id != row.owner_id)
            < 0.45 * edge_counts.total()
        )

    nodes_df, edges_df = read_part(
        spark, Dataset(spark, data_dir).output("partition_graph"), 1
    )
    assert sorted(edges_df.collect()) == sorted(
        edge for edge in get_edges(local_graph) if owners[edge[1]] == 1
    )
    features = {row.node_id: row.features for row in nodes_df.collect()}
    assert features == {
        node: local_graph.nodes[node]["feat"]
        for partition_id, node, _ in edge_counts
        if partition_id == 1
    }


def test_two_cliques_are_assigned_to_separate_partitions(spark, at_any_size):
    edges = [
        (src, dst) for src in range(40) for dst in range(src) if src % 2 == dst % 2
    ] + [(0, 1)]
    owners = assign_owners(
        make_graph(spark, make_train_nodes(range(40)), edges), 2, n_rounds=6
    ).collect()
    assert len({(node % 2, owner) for node, owner in owners}) == 2
