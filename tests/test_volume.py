"""Shuffle volume, retained files and task size when per-node tables exceed the broadcast threshold."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from hopweave.limits import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_BYTES
from hopweave.model.network import Architecture, Network
from hopweave.operators import attention, neighborhoods
from hopweave.operators.graph import GraphProfile, NodeSet, build_graph
from hopweave.operators.node_files import NodeFiles, shard_of, shard_sql
from hopweave.operators.propagation import MESSAGES
from hopweave.operators.reach import compute_hops_to_targets
from hopweave.plans import inference
from hopweave.plans.epoch import SampledEpoch, read_exported_batch
from hopweave.plans.partitioning import assign_owners
from tests.comparison import assert_same_rows

N_NODES, N_EDGES, N_FEATURES = 3000, 60_000, 32

# With these limits, no per-node table can be broadcast, node 0 is a hot key, and the edges span several tasks.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES.setting: 50_000,
    HOT_KEY_ROWS.setting: 2000,
    TASK_BYTES.setting: 600_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 2,
}

NETWORK = Network.random(Architecture.stack(N_FEATURES, 4, [16, 12]), 1).astype(
    np.float64
)


def build_random_graph(spark):
    nodes = spark.range(0, N_NODES, 1, 2).selectExpr(
        "id AS node_id",
        f"transform(sequence(1, {N_FEATURES}), k -> float(hash(id, k) / 2e9)) AS feat",
        "id % 12 AS label",
        *(
            f"id % 3 = {k} AS {split}_mask"
            for k, split in enumerate(("train", "val", "test"))
        ),
    )
    edges = spark.range(0, N_EDGES, 1, 2).selectExpr(
        f"if(id % 19 = 0, 0, pmod(xxhash64(id, 1), {N_NODES})) AS src_node_id",
        f"if(id % 20 = 0, 0, pmod(xxhash64(id, 2), {N_NODES})) AS dst_node_id",
    )
    return build_graph(nodes.checkpoint(), edges, N_FEATURES, 12)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.fixture
def bytes_per_edge(spark, configured):
    """Measure a job's shuffle bytes per edge under low limits, asserting the same rows as with the defaults."""

    def measure(job):
        expected = job(build_random_graph(spark)).toArrow()
        with configured(LOW_THRESHOLD_CONF):
            bytes_before = get_shuffle_write_bytes(spark)
            assert_same_rows(job(build_random_graph(spark)).toArrow(), expected)
            return (get_shuffle_write_bytes(spark) - bytes_before) / N_EDGES

    return measure


def test_scoring_avoids_per_edge_vector_shuffle_and_cleans_up_temp_files(
    spark, bytes_per_edge
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.arrow"))
    assert (
        bytes_per_edge(lambda graph: inference.accuracy_by_degree(graph, NETWORK)) < 80
    )
    assert set(checkpoint_dir.rglob("*.arrow")) == files_before


def test_node_files_look_up_any_id_and_reject_unknown_or_duplicate_ids(spark, tmp_path):
    ids = np.array([2**63 - 1, -1, 0, -(2**63), 2**31 - 1, 5_000_000_000, 7, 7])
    nodes = spark.createDataFrame(
        list(enumerate(ids.tolist())), "value int, node_id bigint"
    ).coalesce(1)
    assert [
        row[0] for row in nodes.selectExpr(shard_sql("node_id", 5)).collect()
    ] == shard_of(ids, 5).tolist()
    files = NodeFiles.write(nodes, 5, str(tmp_path))
    assert files.rows(ids[[5, 0, 3, 1, 0, 4, 2]])["value"].to_pylist() == [
        5,
        0,
        3,
        1,
        0,
        4,
        2,
    ]
    for invalid_id in (7, 8):
        with pytest.raises(ValueError, match="node ids must be unique"):
            files.rows(np.array([0, invalid_id]))


def test_edges_are_validated_without_shuffle(bytes_per_edge):
    assert bytes_per_edge(lambda graph: graph.edges) < 2


@pytest.mark.parametrize("gap", [3, 10**15])
def test_node_set_matches_semi_and_anti_joins_for_dense_and_sparse_ids(
    spark, configured, gap
):
    nodes = spark.range(-1000, 1000).selectExpr(f"id * {gap} AS node_id")
    endpoint_exprs = (
        f"nullif(id DIV 2 * {gap} + id % 2, 1) AS src_node_id",
        "id AS dst_node_id",
    )
    edges = spark.range(-2100, 2100).selectExpr(*endpoint_exprs)
    with configured(LOW_THRESHOLD_CONF):
        node_set = NodeSet(GraphProfile(nodes, edges), nodes)
        for how in ("left_semi", "left_anti"):
            expected = edges.join(nodes.toDF("src_node_id"), "src_node_id", how)
            assert Counter(
                node_set.sift(edges, "src_node_id", how).collect()
            ) == Counter(expected.collect())


def test_layer_by_layer_scoring_retains_only_output_tables(spark, configured, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.arrow"))
    bytes_before = get_shuffle_write_bytes(spark)
    with configured(LOW_THRESHOLD_CONF):
        assert (
            inference.score_layer_by_layer(
                build_random_graph(spark), NETWORK, str(tmp_path)
            ).count()
            == N_NODES
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 80 * N_EDGES
    assert set(checkpoint_dir.rglob("*.arrow")) == files_before


def test_attention_scores_shuffle_edges_once(bytes_per_edge):
    assert (
        bytes_per_edge(
            lambda graph: attention.attention_scores(graph, NETWORK).filter(
                "dst_node_id < 50"
            )
        )
        < 25
    )


def test_attention_weights_are_normalized_without_reshuffling_scores(bytes_per_edge):
    assert bytes_per_edge(lambda graph: attention.top_sources(graph, NETWORK, 3)) < 60


def test_sketches_are_merged_before_shuffle(spark, configured):
    graph = build_random_graph(spark)
    cliques = spark.range(0, N_EDGES, 1, 2).selectExpr(
        "id DIV 400 * 20 + id % 20 AS src_node_id", "id DIV 20 AS dst_node_id"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(LOW_THRESHOLD_CONF | shuffle_conf):
        bytes_before = get_shuffle_write_bytes(spark)
        actual = neighborhoods.receptive_field(
            build_graph(graph.nodes, cliques, N_FEATURES, 12)
        ).collect()
    assert sorted(actual) == [(node, 20, 20) for node in range(N_NODES)]
    assert get_shuffle_write_bytes(spark) - bytes_before < 30 * N_EDGES


def get_max_rows_per_task(spark, configured, job):
    def run():
        graph = build_random_graph(spark)
        return job(
            graph,
            graph.nodes.selectExpr(
                "node_id", "node_id DIV 100 AS batch_id", "node_id % 100 AS pos"
            ),
        )

    expected = Counter(map(tuple, run().collect()))
    with configured(LOW_THRESHOLD_CONF):
        actual = run().selectExpr("*", "spark_partition_id()").collect()
    assert Counter(row[:-1] for row in actual) == expected
    return max(Counter(row[-1] for row in actual).values())


def test_batch_input_partitions_are_sized_by_edge_count(spark, configured):
    assert (
        get_max_rows_per_task(spark, configured, neighborhoods.batch_inputs)
        < N_EDGES / 8
    )


def test_indexed_block_partitions_are_sized_by_edge_count(spark, configured):
    assert (
        get_max_rows_per_task(spark, configured, neighborhoods.index_blocks)
        < N_EDGES / 8
    )


def test_gather_features_preserves_input_partitioning_and_drops_unknown_ids(
    spark, bytes_per_edge
):
    node_id_expr = f"nullif(id * 7 % {N_NODES + 500}, 14) AS node_id"
    inputs = spark.range(0, 1500, 1, 3).selectExpr(
        "id DIV 500 AS batch_id", node_id_expr
    )

    def job(graph):
        return neighborhoods.gather_features(graph, inputs).selectExpr(
            "*", "spark_partition_id() AS task"
        )

    assert bytes_per_edge(job) < 10


def test_export_avoids_per_input_feature_shuffle(spark, bytes_per_edge, tmp_path):
    def job(graph):
        SampledEpoch(graph, batch_size=100).export(str(tmp_path))
        return read_exported_batch(spark, str(tmp_path), 3)[1]

    assert bytes_per_edge(job) < 100


def test_sampled_batches_avoid_per_input_feature_shuffle(bytes_per_edge):
    def job(graph):
        return (
            SampledEpoch(graph, 100, (5, 5))
            .forward(NETWORK)
            .select("node_id", "log_probs")
        )

    assert bytes_per_edge(job) < 50


def test_assign_owners_shuffles_edges_once(bytes_per_edge):
    assert bytes_per_edge(lambda graph: assign_owners(graph, 3, n_rounds=3)) < 35


def test_visited_nodes_are_filtered_without_shuffle(bytes_per_edge):
    assert (
        bytes_per_edge(
            lambda graph: compute_hops_to_targets(graph, graph.nodes.filter("val_mask"))
        )
        < 22
    )


def test_degree_join_does_not_shuffle_wide_messages(bytes_per_edge):
    wide_network = Network.random(Architecture.stack(N_FEATURES, 4, [128]), 1).astype(
        np.float64
    )

    def job(graph):
        messages = inference.apply_with_degrees(graph, wide_network, MESSAGES)
        return messages.selectExpr(
            "node_id", "in_degree", "messages[int(in_degree % 4)][0] AS value"
        )

    assert bytes_per_edge(job) < 50
