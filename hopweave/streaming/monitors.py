"""Streaming jobs that monitor model accuracy and training metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.operators import scorers, step_reports
from hopweave.operators.graph import explode_splits
from hopweave.operators.metrics import ACCURACY, accuracy, join_labels
from hopweave.streaming.job import StreamJob, deduplicate_stream
from hopweave.streaming.sinks import MergeTable

_SCORER_SPLIT_KEY = ("scorer", "split")
_RUN_HOUR_KEY = ("run_id", "log_date", "log_hour")


def split_accuracy(
    scores: scorers.HeadScores, nodes_df: DataFrame, folder: str
) -> StreamJob:
    """Maintain each scorer's accuracy per split in ``accuracy``, using labels from a static node table."""

    def compute_accuracy(batch_df: DataFrame) -> DataFrame:
        return accuracy(
            explode_splits(join_labels(batch_df, nodes_df, scores.n_classes)),
            _SCORER_SPLIT_KEY,
        )

    def merge_accuracy(deltas_df: DataFrame) -> DataFrame:
        sum_exprs = expr("sum(n) AS n"), expr("sum(n_correct) AS n_correct")
        return (
            deltas_df.groupBy(*_SCORER_SPLIT_KEY)
            .agg(*sum_exprs)
            .selectExpr("*", ACCURACY)
        )

    predictions_df = deduplicate_stream(
        scores.sound().decoded().drop("log_probs"), scorers.KEY_COLUMNS
    )
    return StreamJob(
        predictions_df,
        folder,
        {"accuracy": MergeTable(compute_accuracy, merge_accuracy)},
    )


def hourly_metrics(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain metric sums per run and hour in ``hours``. Late reports update their event-time hour.

    Use ``hourly_means`` to compute sample-weighted loss and accuracy from the table.
    """

    def merge_sums(sums_df: DataFrame) -> DataFrame:
        return step_reports.aggregate_sums(sums_df, _RUN_HOUR_KEY)

    def aggregate_by_hour(batch_df: DataFrame) -> DataFrame:
        hourly_df = batch_df.selectExpr(
            "*", "date(logged_at) AS log_date", "hour(logged_at) AS log_hour"
        )
        return merge_sums(step_reports.metric_sums(hourly_df, _RUN_HOUR_KEY))

    deduplicated_df = deduplicate_stream(reports, step_reports.KEY)
    return StreamJob(
        deduplicated_df, folder, {"hours": MergeTable(aggregate_by_hour, merge_sums)}
    )


def hourly_means(hourly_sums_df: DataFrame) -> DataFrame:
    return step_reports.weighted_means(hourly_sums_df, _RUN_HOUR_KEY)
