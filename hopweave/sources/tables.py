"""Versioned Parquet tables with atomic overwrites.

A table is a folder of numbered versions, and reads use the latest committed version. Readers
therefore never see a missing or partially written table during a rerun, and a job can merge into
the same table it reads from. This module never deletes data: ``obsolete_versions`` lists the
folders that the owner's retention job may remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopweave.session import in_parallel
from hopweave.sources.storage import list_paths


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the new version."""
    spark = rows.sparkSession
    folder = write_folder(
        rows, path, "version", table_version(spark, path) + 1, partition_by
    )
    if partition_by and not list_paths(spark, folder, "*=*"):
        # An empty partitioned write produces no data files, so add one for readers to infer the schema.
        rows.limit(0).write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite several named tables under one folder concurrently."""
    writes = (
        partial(write_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    )
    return dict(
        zip(tables, in_parallel(next(iter(tables.values())).sparkSession, *writes))
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, path))


def table_version(spark: SparkSession, path: str) -> int:
    """Return the latest committed version number, or 0 if there is none."""
    return max(list_committed_folders(spark, path, "version"), default=0)


def table_exists(spark: SparkSession, path: str) -> bool:
    return table_version(spark, path) > 0


def table_location(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's Parquet folder, which external readers can use directly."""
    versions = list_committed_folders(spark, path, "version")
    if not versions:
        raise FileNotFoundError(f"no finished table at {path}")
    return versions[max(versions)]


def obsolete_versions(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """List the version folders, committed or not, older than the latest ``keep`` committed versions."""
    if keep < 1:
        raise ValueError("the newest version is the table's content and must be kept")
    oldest_retained = min(
        sorted(list_committed_folders(spark, path, "version"))[-keep:], default=0
    )
    return [
        folder
        for folder in list_paths(spark, path, "version-[0-9]*-*")
        if _number(folder) < oldest_retained
    ]


def write_folder(
    rows: DataFrame,
    path: str,
    prefix: str,
    number: int,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> str:
    """Write a numbered folder under ``path`` and return its path. Each attempt gets a unique suffix."""
    folder = f"{path}/{prefix}-{number:08d}-{uuid.uuid4().hex[:12]}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).save(folder, file_format)
    return folder


def list_committed_folders(
    spark: SparkSession, path: str, prefix: str
) -> dict[int, str]:
    """Map each committed sequence number to one folder that has a ``_SUCCESS`` marker."""
    markers = list_paths(spark, path, f"{prefix}-[0-9]*-*/_SUCCESS")
    folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
    return {_number(folder): folder for folder in folders}


def _number(folder: str) -> int:
    return int(folder.rsplit("-", 2)[1])
