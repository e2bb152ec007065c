"""A streaming job that writes to one or more tables and can resume from its checkpoint."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopweave.session import in_parallel
from hopweave.sources.storage import cached
from hopweave.streaming.sinks import AppendTable


@dataclass(frozen=True)
class StreamJob:
    """Reads ``stream`` once and writes to every table. Tables and checkpoint are stored in ``folder``.

    A ``batch_number`` column holding the batch ID is added to each micro-batch passed to the tables.
    """

    stream: DataFrame
    folder: str
    tables: Mapping[str, AppendTable]

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.foreachBatch(self._add_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def read(self, name: str) -> DataFrame:
        """Return the current contents of the named table."""
        table = self.tables[name]
        schema = table.select(_with_batch_number(self.stream, 0)).schema
        return table.read(self.stream.sparkSession, f"{self.folder}/{name}", schema)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if len(self.tables) > 1 else nullcontext():
            numbered_df = _with_batch_number(batch_df, batch_id)
            write_tasks = (
                partial(table.add, f"{self.folder}/{name}", numbered_df, batch_id)
                for name, table in self.tables.items()
            )
            in_parallel(batch_df.sparkSession, *write_tasks)


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys`` across the stream's entire history, without a watermark.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first.
    Otherwise, a heavily duplicated key would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(keys)


def _with_batch_number(df: DataFrame, batch_id: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_id}L AS batch_number")
