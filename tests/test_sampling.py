"""Tests for sampling validity, uniformity, independence and reproducibility, and for sampled forward passes."""

from collections import Counter

import numpy as np
import pytest

from hopweave.operators.features import feature_dropout
from hopweave.operators.sampling import NeighborSampler
from hopweave.plans.epoch import SampledEpoch, read_exported_batch
from hopweave.queries import sampling
from hopweave.queries.dataset import Dataset
from tests.brute_force import LocalGraph, group_sources, read_dataset_layers
from tests.comparison import assert_same_rows
from tests.conftest import CLUSTER_SETTINGS
from tests.graphs import make_graph, make_train_nodes

EDGE_PREDICATES = [
    lambda src, dst: src == dst,
    lambda src, dst: src < dst,
    lambda src, dst: src < 300,
]

QUERIES = [
    sampling.feature_dropout,
    sampling.sample_neighbors,
    sampling.sample_blocks,
    sampling.export_training_batches,
    sampling.sampled_forward,
    sampling.sampled_batch_gradients,
    sampling.sampled_inference,
]


@pytest.fixture(scope="module")
def local(medium_dir):
    return LocalGraph.read(medium_dir)


def assert_sampled_blocks(local_graph, seeds, sources_by_layer):
    frontier = set(seeds)
    for sources, fan_out in zip(reversed(sources_by_layer), (25, 10)):
        assert sources.keys() == frontier
        for node, sampled_sources in sources.items():
            local_graph.assert_draw(node, sampled_sources, fan_out)
            frontier.update(sampled_sources)
        for predicate in EDGE_PREDICATES:
            local_graph.assert_fair(sources.items(), predicate)


def test_each_node_samples_incoming_edges_without_bias(spark, medium_dir, local):
    rows = sampling.sample_neighbors(spark, medium_dir).collect()
    assert sorted(row.node_id for row in rows) == sorted(local.nodes)
    for row in rows:
        assert (row.in_degree, row.n_sampled) == (
            len(local.sources[row.node_id]),
            len(row.sources),
        )
        local.assert_draw(row.node_id, row.sources, 25)
    for predicate in EDGE_PREDICATES:
        local.assert_fair([(row.node_id, row.sources) for row in rows], predicate)


def test_sampling_is_uniform_over_low_degree_subsets_and_hub_edges(spark, at_any_size):
    edges = [(src, 0) for src in range(1, 1000)] + [(src, 1) for src in range(2, 6)]
    sampler = NeighborSampler.of(
        make_graph(spark, make_train_nodes(range(1000)), edges)
    )
    seeds_df = spark.sql(
        "SELECT 1 epoch, id batch_id, explode(array(0L, 1L)) node_id FROM range(20000)"
    )
    rows = sampler.draw_blocks(seeds_df, [2]).collect()
    subset_counts = Counter(tuple(row.sources) for row in rows if row.node_id == 1)
    hub_edge_counts = Counter(
        src for row in rows if row.node_id == 0 for src in row.sources
    )
    for counts, n_categories in ((subset_counts, 10), (hub_edge_counts, 1000)):
        observed = np.array(list(counts.values()))
        chi_square = ((observed - observed.mean()) ** 2).sum() / observed.mean()
        assert len(counts) == n_categories
        assert chi_square < n_categories + 5 * (2 * n_categories) ** 0.5


def test_samples_differ_across_epochs_and_seeds(spark, small_dir):
    graph = Dataset(spark, small_dir).graph()
    epochs = [
        SampledEpoch(graph),
        SampledEpoch(graph, epoch=2),
        SampledEpoch(graph, seed=1),
    ]
    assert (
        len(
            {
                tuple(epoch.blocks().filter("layer = 1").first().src_ids)
                for epoch in epochs
            }
        )
        == 3
    )


def test_blocks_expand_from_batch_seed_nodes(spark, medium_dir, local):
    rows = {
        (row.batch_id, row.layer): row
        for row in sampling.sample_blocks(spark, medium_dir).collect()
    }
    assert len(rows) == 2 * len(local.batches())
    for batch_id, seeds in enumerate(local.batches()):
        blocks = [rows[batch_id, layer] for layer in (0, 1)]
        assert_sampled_blocks(
            local,
            seeds,
            [group_sources(zip(row.src_ids, row.dst_ids)) for row in blocks],
        )
        for row in blocks:
            assert (row.n_seeds, row.n_dst) == (len(seeds), len(set(row.dst_ids)))
            assert row.dst_ids == sorted(row.dst_ids)


def test_exported_batches_are_self_contained(spark, medium_dir, local):
    manifest = (
        sampling.export_training_batches(spark, medium_dir)
        .orderBy("batch_id")
        .collect()
    )
    assert [row.seed_ids for row in manifest] == local.batches()
    for row in manifest:
        output_dir = Dataset(spark, medium_dir).output("export_training_batches")
        batch, inputs = read_exported_batch(spark, output_dir, row.batch_id)
        (batch,), inputs = batch.collect(), inputs.orderBy("local_id").collect()
        ids = np.array(batch.node_ids)
        assert [
            (input_row.local_id, input_row.node_id) for input_row in inputs
        ] == list(enumerate(batch.node_ids))
        assert [input_row.features for input_row in inputs] == [
            local.nodes[node]["feat"] for node in ids
        ]
        assert (
            batch.labels
            == row.labels
            == [local.nodes[seed]["label"] for seed in row.seed_ids]
        )
        edges = [
            list(
                zip(
                    ids[block.src_local],
                    np.repeat(ids[: len(block.in_degrees)], block.in_degrees),
                )
            )
            for block in batch.blocks
        ]
        assert_sampled_blocks(
            local, row.seed_ids, [group_sources(pairs) for pairs in edges]
        )
        assert (row.n_edges_0, row.n_edges_1) == (len(edges[0]), len(edges[1]))
        assert (row.n_inputs, row.n_frontier) == (
            len(np.unique(edges[0])),
            len(np.unique(edges[1])),
        )


def test_sampled_forward_matches_reference_on_sampled_edges(spark, medium_dir, local):
    rows = sampling.sampled_forward(spark, medium_dir).orderBy("node_id").collect()
    for batch_id, seeds in enumerate(local.batches()):
        batch, first_layer_sources = [
            row for row in rows if row.batch_id == batch_id
        ], {}
        for row in batch:
            for node, sampled_sources in [
                (row.node_id, row.own_sources),
                *zip(row.sources, row.hop_sources),
            ]:
                assert (
                    first_layer_sources.setdefault(node, sampled_sources)
                    == sampled_sources
                )
        blocks = [first_layer_sources, {row.node_id: row.sources for row in batch}]
        assert_sampled_blocks(local, seeds, blocks)
        expected = local.log_probs(read_dataset_layers(medium_dir, "base"), blocks)
        np.testing.assert_allclose(
            [row.log_probs for row in batch], [expected[s] for s in seeds], atol=1e-9
        )


def test_sampled_inference_approximates_full_graph_inference(spark, medium_dir, local):
    rows = sampling.sampled_inference(spark, medium_dir).collect()
    exact = local.log_probs(read_dataset_layers(medium_dir, "base"))
    assert {row.node_id: row.in_degree for row in rows} == {
        n: len(s) for n, s in local.sources.items()
    }
    assert np.mean([row.pred == exact[row.node_id].argmax() for row in rows]) >= 0.7
    assert (
        np.mean(
            [
                abs(np.exp(row.log_probs) - np.exp(exact[row.node_id])).sum()
                for row in rows
            ]
        )
        <= 0.14
    )
    full_neighborhood_rows = [
        row
        for row in rows
        if all(len(local.sources[s]) <= 10 for s in local.sources[row.node_id])
    ]
    assert full_neighborhood_rows
    for row in full_neighborhood_rows:
        np.testing.assert_allclose(row.log_probs, exact[row.node_id], atol=1e-9)


def test_feature_dropout_is_unbiased_and_independent_across_positions(
    spark, medium_dir, local
):
    rows = sampling.feature_dropout(spark, medium_dir).collect()
    keep_mask = np.array([row.kept for row in rows])
    features = np.array([row.features for row in rows])
    assert {row.node_id: row.features for row in rows} == {
        n: row["feat"] for n, row in local.nodes.items()
    }
    assert ([row.dropped for row in rows] == 2 * features * keep_mask).all()
    tolerance = 2.5 * len(rows) ** 0.5 + 1
    assert abs(keep_mask.sum(axis=0) - len(rows) / 2).max() <= tolerance
    agreement_counts = (keep_mask[:, :, None] == keep_mask[:, None, :]).sum(axis=0)[
        ~np.eye(32, dtype=bool)
    ]
    assert abs(agreement_counts - len(rows) / 2).max() <= tolerance


def test_dropout_is_noop_outside_training(spark, odd_dir):
    rows = feature_dropout(
        Dataset(spark, odd_dir).usable_nodes(), 0.5, training=False
    ).collect()
    assert all(row.dropped == row.features for row in rows)


@pytest.mark.parametrize("query", QUERIES)
def test_sampling_is_independent_of_partitioning(spark, odd_dir, configured, query):
    expected = query(spark, odd_dir).toArrow()
    with configured({**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": 3}):
        assert_same_rows(query(spark, odd_dir).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
