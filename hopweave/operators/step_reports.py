"""Aggregate per-step reports from training workers into metrics and progress logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.functions.vectors import is_finite
from hopweave.operators.ordering import running_totals

# Deduplication key for step reports.
KEY = ["run_id", "epoch", "worker", "step"]

METRICS = ("loss", "train_acc")


def weighted_metrics(reports: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each metric's mean per group, weighted by sample count."""
    return weighted_means(
        aggregate_sums(
            metric_sums(reports.dropDuplicates(KEY), group_cols), group_cols
        ),
        group_cols,
    )


def metric_sums(reports: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each report's weighted metrics and weights. Non-finite values and empty batches contribute 0."""
    weight = "greatest(num_samples, 0)"
    return reports.selectExpr(
        *group_cols,
        "1 AS n_reports",
        f"{weight} AS num_samples",
        *(
            f"if({is_finite(metric)}, {metric} * {weight}, 0) AS {metric}_sum"
            for metric in METRICS
        ),
        *(
            f"if({is_finite(metric)}, {weight}, 0) AS {metric}_weight"
            for metric in METRICS
        ),
    )


def aggregate_sums(sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group by ``group_cols`` and sum all remaining columns."""
    sum_exprs = (
        expr(f"sum({name}) AS {name}")
        for name in sums.columns
        if name not in group_cols
    )
    return sums.groupBy(*group_cols).agg(*sum_exprs)


def weighted_means(sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    mean_exprs = (
        f"try_divide({metric}_sum, {metric}_weight) AS {metric}" for metric in METRICS
    )
    return sums.selectExpr(*group_cols, "n_reports", "num_samples", *mean_exprs)


def progress_log(
    reports: DataFrame, log_interval: int = 20, warm_up_steps: int = 3
) -> DataFrame:
    """Return a row every ``log_interval`` steps per worker and epoch, with the running mean ``speed``.

    Speed is in samples per second and excludes warm-up steps. Steps are pre-aggregated per logging
    interval, so the running mean processes far fewer rows than there are reports.
    """
    worker_epoch_cols = KEY[:3]
    has_valid_timing = f"step >= {warm_up_steps} AND num_samples >= 0 AND elapsed_s > 0 AND {is_finite('elapsed_s')}"
    logged_metric_exprs = (
        f"max(if(step = logged_step AND {is_finite(m)}, {m}, NULL)) AS {m}"
        for m in METRICS
    )
    intervals = (
        reports.dropDuplicates(KEY)
        .selectExpr(
            "*",
            f"step + pmod(-bigint(step), {log_interval}) AS logged_step",
            f"if({has_valid_timing}, num_samples / elapsed_s, NULL) AS rate",
        )
        .groupBy(*worker_epoch_cols, "logged_step")
        .agg(
            expr("bool_or(step = logged_step) AS is_reported"),
            expr("nvl(sum(rate), 0) AS rate_sum"),
            expr("count(rate) AS n_rates"),
            *map(expr, logged_metric_exprs),
        )
    )
    cumulative_cols = {"rates_so_far": "rate_sum", "n_so_far": "n_rates"}
    logged_steps = running_totals(
        intervals, worker_epoch_cols, ["logged_step"], cumulative_cols
    ).filter("is_reported")
    speed_expr = "try_divide(rates_so_far, n_so_far) AS speed"
    return logged_steps.selectExpr(
        *worker_epoch_cols, "int(logged_step) AS step", *METRICS, speed_expr
    )
