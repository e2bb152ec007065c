"""Storage, communication and compute costs of each mini-batch training update."""

import resource
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hopweave.functions.randomness import extend_hash
from hopweave.limits import BROADCAST_BYTES
from hopweave.operators.parameters import BroadcastFunction, sum_vectors
from hopweave.operators.sampling import NeighborSampler
from tests.test_volume import N_NODES, build_random_graph


def test_extend_hash_matches_spark_xxhash64(spark):
    ids = np.array([0, 1, -1, 2**63 - 1, -(2**63), 5_000_000_000])
    ids_df = spark.createDataFrame(pa.table({"id": ids}))
    hashes = ids_df.selectExpr(
        "xxhash64(7L, 1) AS key", "xxhash64(7L, 1, id) AS whole"
    ).toArrow()
    assert (
        extend_hash(hashes["key"].to_numpy(), ids).tolist()
        == hashes["whole"].to_pylist()
    )


@pytest.mark.parametrize("limits", [{}, {BROADCAST_BYTES.setting: 0}])
@pytest.mark.parametrize("length", [3, 200_000])
def test_small_and_large_vectors_are_distributed_to_tasks_and_summed(
    spark, configured, limits, length
):
    def scale_vector(vector, factors):
        return ((factor, factor * vector) for factor in factors)

    vector = np.arange(length, dtype=np.float64)
    with configured(limits), BroadcastFunction(
        spark, scale_vector
    ) as broadcast, broadcast.given(vector) as task:
        pairs = spark.sparkContext.parallelize(range(20), 5).mapPartitions(task)
        np.testing.assert_array_equal(
            sum_vectors(pairs, 20, length, vector.dtype, spark), 190 * vector
        )


def test_sampling_does_lookups_per_chunk_not_per_edge(spark, monkeypatch):
    adjacency = NeighborSampler.of(build_random_graph(spark)).shared_lists
    search = np.searchsorted
    lookups = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda keys, ids: lookups.append(len(ids)) or search(keys, ids),
    )
    _, sources = adjacency.draw(np.arange(N_NODES), 10, 7)
    assert len(sources) > 9 * N_NODES
    assert sum(lookups) < 3 * N_NODES
