"""Helpers for the cluster's shared folder and for checkpointing and caching intermediate results.

All of them tolerate executor loss: checkpoints and scratch tables are stored under
``spark.checkpoint.dir``, and cached tables keep their lineage.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from hopweave.session import changed_settings

OUTPUT_SETTING = "spark.hopweave.outputDir"


class _DriverLock:
    """A picklable lock for code that is serialized to tasks by value. Unpickling creates a new lock."""

    def __init__(self) -> None:
        self.held = threading.Lock()

    def __reduce__(self) -> tuple:
        return _DriverLock, ()


_PLANNING_LOCK = _DriverLock()

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hopweave-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def output_folder(spark: SparkSession) -> str:
    """Return the folder where the built-in jobs store their output tables and recovery state."""
    return (
        spark.conf.get(OUTPUT_SETTING, None) or f"{shared_folder(spark)}/hopweave"
    ).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/hopweave/{purpose}-{uuid.uuid4().hex}"


def session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for files backing a lazy result. It is deleted when the application exits."""
    folder = new_folder(spark, purpose)
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary folder that is deleted when the context exits."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = _resolve(spark, folder)
        file_system.delete(path, True)


def checkpoint(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, preserving its partitions and row order.

    With ``free_shuffles``, Spark deletes the upstream shuffle files immediately instead of waiting
    for garbage collection.
    """
    shared_folder(rows.sparkSession)
    if free_shuffles:
        rows = _plan_with_settings(rows, _SHUFFLE_CLEANUP_SETTINGS)
    return rows.checkpoint()


def collect_and_clean_shuffle(rows: DataFrame) -> list[Row]:
    """Collect a small DataFrame and immediately delete its upstream shuffle files."""
    return _plan_with_settings(rows, _SHUFFLE_CLEANUP_SETTINGS).collect()


def checkpoint_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition and sort by the keys, then checkpoint, so joins on them do not reshuffle the rows."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    # A checkpoint only retains partitioning and ordering metadata if it was planned without AQE.
    return checkpoint(
        _plan_with_settings(partitioned, {"spark.sql.adaptive.enabled": False})
    )


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and return it with the values of the named SQL aggregates."""
    checkpointed = checkpoint(rows)
    metric_exprs = (f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    return checkpointed, checkpointed.selectExpr(*metric_exprs).collect()[0].asDict()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its row count."""
    checkpointed = checkpoint(rows)
    return checkpointed, checkpointed.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern under a folder, or an empty list if it is missing."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def get_path_fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint a file or folder by its path, modification time and size, to detect rewrites."""
    file_system, path = _resolve(spark, location)
    mtime = file_system.getFileStatus(path).getModificationTime()
    return f"{location} {mtime} {get_folder_size_bytes(spark, location)}"


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, for clients without Spark's file system defaults."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve(spark, folder)
    return file_system.getContentSummary(path).getLength()


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Move a file or folder into another folder on the same file system."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, f"{folder}/{path.getName()}")[1]):
        raise OSError(f"could not move {source} into {folder}")


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def _plan_with_settings(rows: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Build the DataFrame's physical plan with temporary settings, which are reverted before execution."""
    with _PLANNING_LOCK.held, changed_settings(rows.sparkSession, settings):
        rows = rows.select("*")
        rows._jdf.queryExecution().executedPlan()
    return rows


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Resolve a location to a Hadoop file system and path, so any storage backend Spark supports works."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
