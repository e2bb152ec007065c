"""Parquet sinks with exactly-once semantics for micro-batches.

Each write attempt uses a separate folder, and readers select one committed folder per batch ID.
Retries after a failure are therefore idempotent, and partially written batches are never visible
to readers.

Every ``compact_every`` batches are compacted into one folder at the next level, recursively. The
number of folders a reader lists and opens therefore grows logarithmically with the batch count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopweave.sources.storage import list_paths
from hopweave.sources.tables import list_committed_folders, write_folder


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that stores the result of applying ``select`` to each micro-batch."""

    select: Callable[[DataFrame], DataFrame]
    _: KW_ONLY
    compact_every: int = 32

    def add(self, path: str, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        df = self.select(batch_df)
        level = 0
        index = batch_id
        while True:
            group_path = f"{path}/level-{level}/{index // self.compact_every}"
            write_folder(df, group_path, "batch", index)
            if (index + 1) % self.compact_every:
                return
            df = self._combined(
                spark,
                list_committed_folders(spark, group_path, "batch").values(),
                df.schema,
            )
            level = level + 1
            index = index // self.compact_every

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        folders, n_compacted = [], 0
        for level in reversed(range(len(list_paths(spark, path, "level-*")))):
            # Only the first group not yet compacted into the level above needs to be read.
            committed = list_committed_folders(
                spark, f"{path}/level-{level}/{n_compacted}", "batch"
            )
            folders += committed.values()
            n_compacted = n_compacted * self.compact_every + len(committed)
        return self._combined(spark, folders, schema)

    def _combined(
        self, spark: SparkSession, folders: Iterable[str], schema: StructType
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class MergeTable(AppendTable):
    """A merge-on-read table with one row per key, updated by each micro-batch.

    ``select`` reduces a batch to one row per key, and ``merge`` combines rows with the same key
    across batches. A batch writes only its own keys, so its cost is independent of the table size.
    Rows are merged both during compaction and on read.
    """

    merge: Callable[[DataFrame], DataFrame]

    def _combined(
        self, spark: SparkSession, folders: Iterable[str], schema: StructType
    ) -> DataFrame:
        return self.merge(super()._combined(spark, folders, schema))
