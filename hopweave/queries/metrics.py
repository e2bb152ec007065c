"""Evaluation metrics for external models (``head_scores``) and past training runs (``step_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import metrics, step_reports
from hopweave.operators.scorers import HeadScores
from hopweave.queries.dataset import N_CLASSES, SCORER_HEADS, Dataset


def merge_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored node's head outputs, both concatenated and averaged."""
    return _scores(Dataset(spark, data_dir)).merged()


def class_log_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored node's log-probabilities and predicted class."""
    return _scores(Dataset(spark, data_dir)).predictions()


def gather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the predictions for labelled nodes to their labels and flag whether each is correct."""
    return _get_labelled_predictions(Dataset(spark, data_dir)).select(
        "scorer", "node_id", "label", "pred", "correct"
    )


def nll_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's mean negative log-likelihood on the labelled nodes."""
    data = Dataset(spark, data_dir)
    return _scores(data).loss(data.table("graph_nodes"))


def accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's accuracy per true class."""
    return metrics.accuracy(
        _get_labelled_predictions(Dataset(spark, data_dir)), ["scorer", "label"]
    )


def split_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's accuracy and coverage on the train, validation and test splits."""
    data = Dataset(spark, data_dir)
    return _scores(data).split_accuracy(data.table("graph_nodes"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix on the test split."""
    return metrics.confusion_matrix(
        _get_labelled_predictions(Dataset(spark, data_dir)).filter("test_mask"),
        ["scorer"],
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per run and epoch, weighted by each worker step's sample count."""
    reports = Dataset(spark, data_dir).table("step_reports")
    return step_reports.weighted_metrics(reports, ["run_id", "epoch"])


def training_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every twentieth step of each worker with its loss, accuracy and running mean throughput."""
    return step_reports.progress_log(Dataset(spark, data_dir).table("step_reports"))


def _scores(data: Dataset) -> HeadScores:
    return HeadScores(data.table("head_scores"), SCORER_HEADS, N_CLASSES)


def _get_labelled_predictions(data: Dataset) -> DataFrame:
    return metrics.join_labels(
        _scores(data).predictions(), data.table("graph_nodes"), N_CLASSES
    )
