"""Tests for peak disk usage, per-task memory and temporary file cleanup in full-graph jobs."""

import time
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from hopweave.model.network import Architecture, Network
from hopweave.operators import components
from hopweave.operators.graph import distinct_nodes
from hopweave.operators.tiles import Tiles
from hopweave.operators.topology import adjacency_lists
from hopweave.plans import inference, rescoring
from hopweave.plans.epoch import SampledEpoch
from tests.test_volume import (
    N_EDGES,
    N_FEATURES,
    N_NODES,
    LOW_THRESHOLD_CONF,
    build_random_graph,
    get_shuffle_write_bytes,
)


def build_network(*widths, n_features=N_FEATURES):
    return Network.random(Architecture.stack(n_features, 4, widths), 1).astype(
        np.float64
    )


def track_new_file_bytes(directory, pattern):
    """Return a function that sums the sizes of matching files created after this call."""
    existing_paths = set(Path(directory).glob(pattern))
    return lambda: sum(
        path.stat().st_size
        for path in set(Path(directory).glob(pattern)) - existing_paths
    )


@pytest.fixture
def vector_bytes(spark, monkeypatch):
    """Record the on-disk vector bytes per node after each ``Tiles.exchange_to_files`` call."""
    get_stored_bytes = track_new_file_bytes(
        spark.conf.get("spark.checkpoint.dir"), "hopweave/vectors-*/*.arrow"
    )
    original_exchange = Tiles.exchange_to_files
    bytes_per_node = []

    def exchange_and_record(*args):
        files = original_exchange(*args)
        bytes_per_node.append(get_stored_bytes() / N_NODES)
        return files

    monkeypatch.setattr(Tiles, "exchange_to_files", exchange_and_record)
    return bytes_per_node


def test_model_comparison_stores_at_most_two_layers_of_vectors(spark, vector_bytes):
    assert (
        inference.compare(
            build_random_graph(spark), {"deep": build_network(16, 16, 12)}
        ).count()
        == 3
    )
    assert max(vector_bytes) < 2100


@pytest.fixture
def shuffle_bytes_left(spark):
    (local_dir,) = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    get_remaining_bytes = track_new_file_bytes(local_dir, "*/shuffle_*.data")

    def measure_after_cleanup():
        time.sleep(1)
        return get_remaining_bytes()

    return measure_after_cleanup


def test_wide_features_are_stored_once_and_shuffle_files_are_removed(
    spark, vector_bytes, shuffle_bytes_left
):
    graph = build_random_graph(spark)
    features = expr("transform(sequence(1, 602), k -> float(hash(node_id, k) / 2e9))")
    wide_graph = replace(
        graph, nodes=graph.nodes.withColumn("features", features), feature_width=602
    )
    assert (
        inference.predict(wide_graph, build_network(128, 41, n_features=602)).count()
        == N_NODES
    )
    assert max(vector_bytes) < 9500
    assert shuffle_bytes_left() / N_NODES < 500


@pytest.fixture
def checkpoint_bytes(spark, monkeypatch):
    """Record the size in bytes of each DataFrame checkpoint."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record(df):
        get_written_bytes = track_new_file_bytes(
            spark.conf.get("spark.checkpoint.dir"), "*/rdd-*/part-*"
        )
        checkpointed_df = original_checkpoint(df)
        sizes.append(get_written_bytes())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record)
    return sizes


def test_evaluate_retains_no_predictions_or_edge_shuffle_files(
    spark, checkpoint_bytes, shuffle_bytes_left
):
    graph = build_random_graph(spark)
    checkpoint_bytes.clear()
    assert (
        sum(row.n for row in inference.evaluate(graph, build_network(12)).collect())
        == N_NODES
    )
    assert shuffle_bytes_left() / N_EDGES < 1
    assert sum(checkpoint_bytes) / N_NODES < 130


def test_score_to_table_does_not_checkpoint_predictions(
    spark, checkpoint_bytes, tmp_path
):
    graph = build_random_graph(spark)
    checkpoint_bytes.clear()
    assert (
        inference.score_to_table(graph, build_network(12), str(tmp_path)).count()
        == N_NODES
    )
    assert sum(checkpoint_bytes) / N_NODES < 130


def test_rescore_checkpoints_new_predictions_once(spark, checkpoint_bytes):
    graph, n_classes = build_random_graph(spark), 200
    assert (
        rescoring.rescore(graph, build_network(n_classes), graph.nodes).count()
        == N_NODES
    )
    assert sum(size > 8 * n_classes * N_NODES for size in checkpoint_bytes) == 1


def test_distinct_nodes_is_exact_across_int64_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 5_000_000_000, 2**63 - 1]
    df = spark.createDataFrame(
        [(node_id,) for node_id in (*ids, None, *ids)], "src_node_id bigint"
    )
    assert (
        sorted(row.node_id for row in distinct_nodes(df, "src_node_id").collect())
        == ids
    )


def test_predict_targets_stores_edges_only_as_tiles(spark, checkpoint_bytes):
    graph = build_random_graph(spark)
    checkpoint_bytes.clear()
    assert (
        inference.predict_targets(
            graph, build_network(16, 12), graph.nodes.filter("val_mask")
        ).count()
        == N_NODES / 3
    )
    assert sum(checkpoint_bytes) / N_EDGES < 12


def test_adjacency_list_partitions_have_bounded_size(spark, configured):
    with configured(LOW_THRESHOLD_CONF):
        adjacency_df = adjacency_lists(build_random_graph(spark), ["in"])
        partition_sizes = (
            adjacency_df.groupBy(spark_partition_id())
            .agg(expr("sum(size(neighbors)) AS n"))
            .collect()
        )
    assert max(row.n for row in partition_sizes) < N_EDGES / 8


def test_sampled_predictions_are_not_shuffled_for_degree_join(spark, configured):
    with configured(LOW_THRESHOLD_CONF):
        graph = build_random_graph(spark)
        baseline_bytes = get_shuffle_write_bytes(spark)
        predictions = inference.predict_sampled(
            graph, build_network(200), [5]
        ).toArrow()
        assert (get_shuffle_write_bytes(spark) - baseline_bytes) / N_NODES < 1000
        assert (len(predictions), predictions["in_degree"].to_numpy().sum()) == (
            N_NODES,
            graph.edges.count(),
        )


def test_sampled_gradient_partitions_have_bounded_size(spark, configured):
    with configured(LOW_THRESHOLD_CONF):
        gradients_df = SampledEpoch(build_random_graph(spark), 100).gradients(
            build_network(2, 12)
        )
        partition_ids = [
            row.task
            for row in gradients_df.selectExpr(
                "*", "spark_partition_id() AS task"
            ).collect()
        ]
    assert len(partition_ids) == 10
    assert max(map(partition_ids.count, partition_ids)) < 5


@pytest.mark.parametrize("n_chunks", [2, 20])
def test_contraction_memory_is_bounded_regardless_of_edge_count(n_chunks):
    chunk_rows = 50_000
    endpoints = np.random.default_rng(0).integers(0, 2**62, (2, n_chunks * chunk_rows))
    batches = pa.table({"one": endpoints[0], "other": endpoints[1]}).to_batches(10_000)
    tracemalloc.start()
    try:
        n_nodes = sum(
            map(len, components._contract_edges(iter(batches), chunk_rows, 0))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_nodes == endpoints.size
    assert peak_bytes / chunk_rows < components._EDGE_BYTES
