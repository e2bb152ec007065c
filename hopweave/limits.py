"""Size limits that control how work is partitioned. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark configuration setting with a default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Tables are broadcast, and vectors collected, only if their size is known to be within this limit.
BROADCAST_BYTES = Limit("spark.hopweave.broadcastBytes", 96 << 20)

# Keys with more rows than this are treated as skewed and split into chunks of about this size.
HOT_KEY_ROWS = Limit("spark.hopweave.hotKeyRows", 100_000)

# Memory budget for the vectors a Python task holds at once. Peak usage is a few times higher.
TASK_BYTES = Limit("spark.hopweave.taskBytes", 192 << 20)

# Mini-batches are prefetched until they use this much storage, or a few times the graph's size.
PREFETCH_BYTES = Limit("spark.hopweave.prefetchBytes", 2 << 30)

# Task memory per edge: a row in a sort or hash table, or local ids plus a few values per attention head.
EDGE_BYTES = 96

# Work smaller than this fraction of the task limit does not justify a separate task.
_MIN_TASK_FRACTION = 1 / 32


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count that respects the per-task memory limit and uses all cores unless the input is tiny."""
    task_bytes = TASK_BYTES.of(spark)
    n_cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = n_cores * ceil_div(n_bytes, task_bytes * n_cores)
    return max(
        1, min(full_wave_tasks, int(n_bytes / (task_bytes * _MIN_TASK_FRACTION)))
    )


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
