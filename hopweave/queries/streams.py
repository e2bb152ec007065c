"""Streaming jobs run as backfills: each replays a table as files and returns the final table.

The files land in two batches. The stream stops after the first and restarts from its checkpoint
to process the second, like a scheduled incremental job. An interrupted backfill resumes on the
next call, in any session that uses the same output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopweave.columns import MASKS
from hopweave.operators.scorers import HeadScores
from hopweave.queries.dataset import (
    EXPORT_FEATURES,
    FAN_OUTS,
    N_CLASSES,
    N_FEATURES,
    SCORER_HEADS,
    Dataset,
)
from hopweave.sources.landing import replay_lines, replay_rows
from hopweave.streaming import graph_feeds, monitors
from hopweave.streaming.job import StreamJob

N_MICRO_BATCHES = 2


def stream_node_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest node files into a deduplicated table of well-formed lines."""
    make_job = partial(graph_feeds.node_ingest, n_features=EXPORT_FEATURES)
    return _backfill(
        Dataset(spark, data_dir), "stream_node_ingest", make_job, "node_lines"
    ).read("nodes")


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming edge files and incrementally update each node's degrees."""
    make_job = graph_feeds.edge_ingest
    return _backfill(
        Dataset(spark, data_dir), "stream_edge_ingest", make_job, "edge_lines"
    ).read("degrees")


def stream_node_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each updated node, handling late and duplicate updates."""
    make_job = partial(graph_feeds.node_upsert, feature_width=N_FEATURES)
    nodes = _backfill(
        Dataset(spark, data_dir), "stream_node_upsert", make_job, "node_updates"
    ).read("nodes")
    return nodes.select("node_id", "update_id", "feat", "label", *MASKS, "n_updates")


def stream_neighbor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a uniform sample of up to 25 in-edges per node as edges arrive."""
    make_job = partial(graph_feeds.neighbor_sample, size=FAN_OUTS[-1])
    samples = _backfill(
        Dataset(spark, data_dir), "stream_neighbor_sample", make_job, "graph_edges"
    ).read("samples")
    return graph_feeds.sampled_sources(samples)


def stream_split_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each scorer's accuracy per split as its scores arrive."""
    data = Dataset(spark, data_dir)

    def make_job(scores: DataFrame, folder: str) -> StreamJob:
        return monitors.split_accuracy(
            HeadScores(scores, SCORER_HEADS, N_CLASSES),
            data.table("graph_nodes"),
            folder,
        )

    return _backfill(
        data, "stream_split_accuracy", make_job, "head_scores", "graph_nodes"
    ).read("accuracy")


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate worker reports into sample-weighted loss and accuracy per run and hour."""
    job = _backfill(
        Dataset(spark, data_dir),
        "stream_hourly_metrics",
        monitors.hourly_metrics,
        "step_reports",
    )
    return monitors.hourly_means(job.read("hours"))


def _backfill(
    data: Dataset,
    name: str,
    make_job: Callable[[DataFrame, str], StreamJob],
    table: str,
    *other_inputs: str,
) -> StreamJob:
    source_df = data.table(table)
    with data.restartable(name, table, *other_inputs) as folder:
        replay = (replay_lines if "raw_line" in source_df.columns else replay_rows)(
            source_df, folder, N_MICRO_BATCHES
        )
        job = make_job(replay.stream, folder)
        for _ in replay.deliveries():
            job.catch_up()
    return job
