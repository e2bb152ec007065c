"""Accuracy and loss metrics for predictions with ``pred``, ``log_probs`` and ``label`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.columns import MASKS, SPLITS
from hopweave.functions.vectors import is_valid_label, is_set

ACCURACY = "try_divide(n_correct, n) AS accuracy"
NEGATIVE_LOG_LIKELIHOOD = "0D - get(log_probs, label)"


def labelled_nodes(nodes: DataFrame, n_classes: int) -> DataFrame:
    """Return the id, label and boolean masks of nodes with a valid label."""
    masks = (f"{is_set(mask)} AS {mask}" for mask in MASKS)
    return nodes.filter(is_valid_label("label", n_classes)).selectExpr(
        "node_id", "label", *masks
    )


def join_labels(predictions: DataFrame, nodes: DataFrame, n_classes: int) -> DataFrame:
    """Inner join predictions to labelled nodes, adding the label, the masks and ``correct``."""
    joined = predictions.join(labelled_nodes(nodes, n_classes), "node_id")
    return joined.selectExpr("*", "pred = label AS correct")


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy`` for each group present in the data."""
    counts = expr("count(*) AS n"), expr("count_if(pred = label) AS n_correct")
    return predictions.groupBy(*group_cols).agg(*counts).selectExpr("*", ACCURACY)


def split_metrics(scored_nodes: DataFrame, n_classes: int) -> DataFrame:
    """Compute accuracy and mean loss per split from scored nodes with labels and masks.

    Always returns a row for each of the three splits. ``num_samples`` counts all scored nodes, regardless of split.
    """
    predicates = (
        f"{is_set(mask)} AND {is_valid_label('label', n_classes)}" for mask in MASKS
    )
    metric_structs = (
        f"""named_struct(
            'split', '{split}',
            'n', count_if({predicate}),
            'n_correct', count_if({predicate} AND pred = label),
            'loss', avg(if({predicate}, {NEGATIVE_LOG_LIKELIHOOD}, NULL)))"""
        for split, predicate in zip(SPLITS, predicates)
    )
    return (
        scored_nodes.selectExpr(
            f"array({', '.join(metric_structs)}) AS report", "count(*) AS num_samples"
        )
        .selectExpr("inline(report)", "num_samples")
        .selectExpr("split", "n", "n_correct", ACCURACY, "loss", "num_samples")
    )


def confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each (label, prediction) pair, with its share of the label total and of the prediction total.

    On the diagonal, ``label_share`` is recall and ``pred_share`` is precision.
    """
    counts = predictions.groupBy(*group_cols, "label", "pred").agg(
        expr("count(*) AS n")
    )
    share_exprs = (
        f"n / sum(n) OVER (PARTITION BY {', '.join([*group_cols, axis])}) AS {axis}_share"
        for axis in ("label", "pred")
    )
    return counts.selectExpr("*", *share_exprs)
