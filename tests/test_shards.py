"""Sharded datasets contain every row exactly once, in contiguous batches of bounded size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from hopweave.operators import shards
from hopweave.queries import batches
from hopweave.queries.dataset import Dataset
from tests.comparison import assert_same_rows

ENDPOINT_COLUMNS = ["src_node_id", "dst_node_id"]


def assert_shard_positions(table, n_shards=3, batch_size=1024):
    positions = sorted(
        zip(*(table[name].to_pylist() for name in shards.POSITION_COLUMNS))
    )
    sizes = Counter(shard for shard, _, _ in positions)
    assert all(
        abs(sizes[shard] - len(table) / n_shards) < 1 for shard in range(n_shards)
    )
    assert positions == [
        (s, *divmod(i, batch_size)) for s in range(n_shards) for i in range(sizes[s])
    ]


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_node_shards_preserve_all_rows(spark, data_dir):
    stored = batches.write_node_shards(spark, data_dir).toArrow()
    assert_shard_positions(stored)
    columns = ["node_id", "feat", "label"]
    assert_same_rows(
        stored.select(columns),
        pq.read_table(f"{data_dir}/graph_nodes.parquet", columns=columns),
    )


def test_rebatching_preserves_shard_assignment_and_row_order(spark, data_dir):
    rebatched = batches.rebatch_shards(spark, data_dir).toArrow()
    assert_shard_positions(rebatched)
    assert_same_rows(
        rebatched.select(ENDPOINT_COLUMNS),
        pq.read_table(f"{data_dir}/graph_edges.parquet"),
    )
    new_batch_size = (
        pq.read_metadata(f"{data_dir}/graph_nodes.parquet").num_rows or 1024
    )
    for row in rebatched.to_pylist():
        assert (row["new_batch_id"], row["new_pos"]) == divmod(
            row["batch_id"] * 1024 + row["pos"], new_batch_size
        )


def test_take_first_batches_returns_complete_batches_in_stored_order(spark, medium_dir):
    first_batches = batches.take_first_batches(spark, medium_dir).collect()
    assert [(row.shard_id, row.batch_id) for row in first_batches] == [(0, 0), (1, 0)]
    path = Dataset(spark, medium_dir).output("take_first_batches") + "/node_shards"
    for row in first_batches:
        stored_df = (
            shards.read_shards(spark, path, [row.shard_id])
            .filter("batch_id = 0")
            .orderBy("pos")
        )
        assert row.node_ids == [
            stored_row.node_id for stored_row in stored_df.collect()
        ]
        assert row.n_rows == len(row.node_ids)


def test_write_shards_balances_skewed_duplicate_rows_and_overwrites_on_rerun(
    spark, tmp_path
):
    shards.write_shards(spark.range(500).toDF("value"), str(tmp_path))
    skewed_df = (
        spark.range(0, 200, 1, 7)
        .filter("id < 31 OR id > 120")
        .selectExpr("5L AS value")
    )
    shards.write_shards(skewed_df, str(tmp_path), n_shards=4, batch_size=6)
    stored_df = shards.read_shards(spark, str(tmp_path))
    assert_shard_positions(stored_df.toArrow(), n_shards=4, batch_size=6)
    assert stored_df.count() == 110
    first_batches = shards.take_batches(stored_df, 5, {"values": "value"}).collect()
    assert [row[:2] for row in first_batches] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (0, 1),
    ]


def test_read_shards_handles_empty_dataset(spark, tmp_path):
    shards.write_shards(spark.range(0), str(tmp_path))
    assert shards.read_shards(spark, str(tmp_path), [1]).collect() == []
