"""Tests for graph preparation, updates and statistics that reference SQL alone cannot verify."""

import numpy as np
import pytest

from hopweave.operators.reach import compute_hops_to_targets
from hopweave.operators.updates import apply_updates
from hopweave.plans.preparation import load_prepared_graph, merge_updates, prepare_graph
from hopweave.queries import graph as queries
from hopweave.queries.dataset import Dataset
from hopweave.sources.tables import read_table, write_table
from tests.brute_force import LocalGraph
from tests.comparison import assert_same_rows
from tests.graphs import (
    edge_table,
    make_graph,
    make_local_graph,
    node_table,
    make_train_nodes,
)


def test_prepare_graph_quarantines_invalid_rows_with_reasons(spark, tmp_path):
    invalid_nodes = [(2, None), (3, [1.0]), (4, [1.0, float("nan")])]
    nodes_df = node_table(
        spark, make_train_nodes([0, 1]) + [(*row, 0, 0, 0, 0) for row in invalid_nodes]
    )
    edges_df = edge_table(
        spark, [(0, 1), (0, 1), (1, 1), (0, None), (0, 9), (0, 9), (2, 0)]
    )
    tables = prepare_graph(nodes_df, edges_df, 2, str(tmp_path))
    assert tables["nodes"].columns[:3] == ["node_id", "features", "labels"]
    assert sorted(tables["edges"].collect()) == [
        (0, 0, 0),
        (0, 1, 0),
        (0, 1, 1),
        (1, 1, 0),
    ]
    reasons = dict(tables["rejected_nodes"].select("node_id", "reason").collect())
    assert reasons == {2: "null_feat", 3: "wrong_width", 4: "bad_value"}
    expected_rejected_edges = {
        (0, None, 1, "null_end"),
        (0, 9, 2, "unknown_end"),
        (2, 0, 1, "unusable_end"),
    }
    assert set(tables["rejected_edges"].collect()) == expected_rejected_edges


def test_prepare_graph_is_idempotent(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    first_run = prepare_graph(
        dataset.table("graph_nodes"), dataset.table("graph_edges"), 32, str(tmp_path)
    )
    second_run = prepare_graph(
        first_run["nodes"], first_run["edges"], 32, str(tmp_path)
    )
    loaded_graph = load_prepared_graph(spark, str(tmp_path), 32, 12)
    assert_same_rows(second_run["edges"].toArrow(), first_run["edges"].toArrow())
    assert_same_rows(loaded_graph.nodes.toArrow(), dataset.graph().nodes.toArrow())
    assert_same_rows(loaded_graph.edges.toArrow(), dataset.graph().edges.toArrow())


def test_merge_updates_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    nodes_df = dataset.table("graph_nodes")
    updates_df = dataset.table("node_updates")
    write_table(nodes_df, f"{tmp_path}/nodes")
    for batch_filter in ("second(changed_at) > 0", "second(changed_at) = 0", "true"):
        merged_df = merge_updates(updates_df.filter(batch_filter), 32, str(tmp_path))
        if batch_filter != "second(changed_at) > 0":
            assert_same_rows(
                merged_df.toArrow(), apply_updates(nodes_df, updates_df, 32).toArrow()
            )
    reasons = {
        row.reason
        for row in read_table(spark, f"{tmp_path}/rejected_updates").collect()
    }
    assert reasons == {"null_feat", "wrong_width", "bad_value"}


def test_approx_degree_quantiles_are_within_rank_tolerance(spark, medium_dir):
    sources = LocalGraph.read(medium_dir).sources.values()
    degrees_by_direction = {
        "in": np.array([len(neighbors) for neighbors in sources]),
        "out": np.unique(np.concatenate(list(sources)), return_counts=True)[1],
    }
    rows = queries.approx_degree_quantiles(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (d, pct) for d in degrees_by_direction for pct in (10, 25, 50, 75, 90, 99)
    ]
    for row in rows:
        degrees = degrees_by_direction[row.direction]
        assert (row.n_nodes, row.max_degree) == (len(degrees), degrees.max())
        assert row.degree in degrees
        assert (
            100 * (degrees < row.degree).mean() - 0.5
            <= row.pct
            <= 100 * (degrees <= row.degree).mean() + 0.5
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_receptive_field_is_close_to_exact_counts(
    spark, request, at_any_size, folder
):
    data_dir = request.getfixturevalue(folder)
    sources = {
        node: set(neighbors)
        for node, neighbors in LocalGraph.read(data_dir).sources.items()
    }
    rows = queries.approx_receptive_field(spark, data_dir).collect()
    assert {row.node_id: row.n_one_hop for row in rows} == {
        node: len(s) for node, s in sources.items()
    }
    assert all(row.n_one_hop <= row.n_two_hops <= len(sources) for row in rows)
    exact_counts = np.array(
        [
            len(set().union(*(sources[src] for src in sources[row.node_id])))
            for row in rows
        ]
    )
    error = abs([row.n_two_hops for row in rows] - exact_counts)
    assert (error <= np.maximum(0.1 * exact_counts, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.5 * exact_counts, 2)).all()


@pytest.mark.parametrize(
    "query", [queries.approx_degree_quantiles, queries.approx_receptive_field]
)
def test_approx_queries_return_no_rows_for_empty_graph(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def assert_hop_distances(spark, n_nodes, edges, targets):
    nodes = make_train_nodes(range(n_nodes))
    sources = make_local_graph(nodes, edges).sources
    expected = dict.fromkeys(targets, 0)
    for node in (queue := list(targets)):
        for src in sources[node]:
            if src not in expected:
                expected[src] = expected[node] + 1
                queue.append(src)
    graph = make_graph(spark, nodes, edges)
    actual = compute_hops_to_targets(
        graph, graph.nodes.filter(graph.nodes["node_id"].isin(targets))
    ).collect()
    assert sorted(actual) == [(node, expected.get(node)) for node in range(n_nodes)]


def test_hop_distances_cover_entire_long_chain(spark):
    assert_hop_distances(
        spark,
        3002,
        [(node + 1, node) for node in range(2999)] + [(3000, 3001), (3001, 3000)],
        [0],
    )


@pytest.mark.parametrize("seed", range(3))
def test_hop_distances_match_shortest_paths_with_shortcuts_and_cycles(spark, seed):
    rng = np.random.default_rng(seed)
    edges = [
        (node, int(node + offset) % 200)
        for node in range(200)
        for offset in rng.integers(-4, 3, 2)
    ]
    assert_hop_distances(spark, 200, edges, [0, 1, 2, 120])
