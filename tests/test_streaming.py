"""Streaming jobs produce the same tables regardless of micro-batch boundaries, restarts or retries."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hopweave.queries import streams, streams_sql
from hopweave.queries.csv_files_sql import INGEST_EDGE_CSV
from hopweave.queries.dataset import SCHEMAS, Dataset
from hopweave.sources.csv_export import read_lines
from hopweave.sources.landing import replay_lines, replay_rows
from hopweave.sources.storage import OUTPUT_SETTING
from hopweave.streaming import graph_feeds
from hopweave.streaming.job import StreamJob
from hopweave.streaming.sinks import AppendTable
from tests.brute_force import LocalGraph, group_sources
from tests.comparison import assert_same_rows, run_sql


class CrashingJob(StreamJob):
    """Writes a micro-batch to all tables, then fails before Spark commits it to the checkpoint."""

    def _add_batch(self, batch_df, batch_id):
        super()._add_batch(batch_df, batch_id)
        raise InterruptedError


def run_with_crashes(replay, job):
    job = replace(
        job,
        tables={
            name: replace(table, compact_every=2) for name, table in job.tables.items()
        },
    )
    for _ in replay.deliveries():
        with pytest.raises(StreamingQueryException):
            CrashingJob(job.stream, job.folder, job.tables).catch_up()
        job.catch_up()
    return job


def test_edge_ingest_is_idempotent_on_batch_retry(spark, odd_dir, tmp_path):
    replay = replay_lines(Dataset(spark, odd_dir).table("edge_lines"), str(tmp_path), 3)
    job = run_with_crashes(
        replay, graph_feeds.edge_ingest(replay.stream, str(tmp_path))
    )
    assert list(tmp_path.glob("degrees/level-1/0/batch-*"))
    assert_same_rows(
        job.read("degrees").toArrow(), run_sql(streams_sql.STREAM_EDGE_INGEST, odd_dir)
    )
    assert_same_rows(job.read("edges").toArrow(), run_sql(INGEST_EDGE_CSV, odd_dir))
    assert job.read("rejected_lines").filter("raw_line = '4;5'").collect() == [
        ("b.csv", "field_count", "4;5")
    ]


def test_node_upsert_applies_updates_exactly_once_on_batch_retry(
    spark, odd_dir, tmp_path
):
    replay = replay_rows(
        Dataset(spark, odd_dir).table("node_updates"), str(tmp_path), 3
    )
    job = run_with_crashes(
        replay, graph_feeds.node_upsert(replay.stream, str(tmp_path), 32)
    )
    expected = run_sql(streams_sql.STREAM_NODE_UPSERT, odd_dir)
    assert_same_rows(
        job.read("nodes").select(*expected.column_names).toArrow(), expected
    )
    assert sorted(
        row.update_id for row in job.read("rejected_updates").collect()
    ) == list(range(100, 108))


def test_interrupted_backfill_resumes_in_new_session(
    spark, odd_dir, tmp_path, monkeypatch
):
    def backfill():
        session = spark.newSession()
        session.conf.set(OUTPUT_SETTING, str(tmp_path))
        return streams.stream_node_upsert(session, odd_dir)

    def add_first_batch_only(job, batch_df, batch_id, add_batch=StreamJob._add_batch):
        if batch_id:
            raise InterruptedError
        add_batch(job, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_add_batch", add_first_batch_only)
        backfill()
    assert_same_rows(
        backfill().toArrow(), run_sql(streams_sql.STREAM_NODE_UPSERT, odd_dir)
    )
    assert len(list(tmp_path.glob("*/*/run-*/nodes/level-0/0/batch-*"))) == 2
    backfill()
    assert len(list(tmp_path.glob("*/*/run-*"))) == 2


def test_compaction_preserves_rows_and_reduces_directories_scanned(spark, tmp_path):
    table = AppendTable(lambda df: df, compact_every=3)
    for batch_id in range(11):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        table.add(str(tmp_path), batch_df, batch_id)
        table_df = table.read(spark, str(tmp_path), batch_df.schema)
        assert sorted(row.id for row in table_df.collect()) == list(range(batch_id + 1))
    assert len({path.rpartition("/")[0] for path in table_df.inputFiles()}) == 3


def test_running_stream_ingests_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = graph_feeds.node_ingest(
        read_lines(spark.readStream, f"{tmp_path}/in"), f"{tmp_path}/out", 1
    )
    query = job.start()
    try:
        for name, new_line, n_nodes in (("a", "", 1), ("b", "1,2,4,1,0,0", 2)):
            (tmp_path / name).write_text(f"1,2,3,1,0,0\n1,2\n{new_line}\n")
            (tmp_path / name).rename(tmp_path / "in" / name)
            query.processAllAvailable()
            assert job.read("nodes").count() == n_nodes
    finally:
        query.stop()
    assert sorted(job.read("rejected_lines").collect()) == [
        (name, "field_count", "1,2") for name in "ab"
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_streaming_neighbor_sample_is_valid_and_unbiased(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = zip(*pq.read_table(f"{data_dir}/graph_edges.parquet").to_pydict().values())
    local_graph = LocalGraph(
        {},
        group_sources(
            edge for edge in edges if None not in edge and edge[0] != edge[1]
        ),
    )
    rows = streams.stream_neighbor_sample(spark, data_dir).collect()
    assert {row.node_id: row.in_degree for row in rows} == {
        n: len(s) for n, s in local_graph.sources.items()
    }
    for row in rows:
        local_graph.assert_draw(row.node_id, row.sources, 25)
        assert row.n_sampled == len(row.sources)
    for predicate in (lambda src, dst: src < dst, lambda src, dst: src == 7):
        local_graph.assert_fair([(row.node_id, row.sources) for row in rows], predicate)


def test_sampling_is_uniform_across_micro_batches_and_parallel_edges(spark, tmp_path):
    (tmp_path / "in").mkdir()
    edges = spark.readStream.schema(SCHEMAS["graph_edges"]).parquet(f"{tmp_path}/in")
    job = graph_feeds.neighbor_sample(edges, f"{tmp_path}/out", size=1)
    for sources in ("-1L, -2L", "-1L, -1L, -3L"):
        batch_df = spark.sql(
            f"SELECT explode(array({sources})) src_node_id, id dst_node_id FROM range(5000)"
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/in")
        job.catch_up()
    source_counts = Counter(
        row.sources[0]
        for row in graph_feeds.sampled_sources(job.read("samples")).collect()
    )
    assert source_counts == pytest.approx({-1: 3000, -2: 1000, -3: 1000}, abs=150)
