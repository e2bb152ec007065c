"""Per-node columns that are written once and read by every task with an edge incident to the node.

A shuffle join would write a copy of a node's vector for nearly every one of its edges. Instead, nodes
are hash-partitioned into shards and each task writes its shard as an Arrow file in the shared folder.
Readers memory-map one file at a time and copy only the rows they need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopweave.columns import INVALID_GRAPH_MESSAGE
from hopweave.functions.matrices import chunks, from_packed, put_rows, to_record_batches
from hopweave.limits import EDGE_BYTES, TASK_BYTES, estimate_task_count
from hopweave.sources.shared_files import read_arrow, write_arrow
from hopweave.sources.storage import (
    collect_and_clean_shuffle,
    get_qualified_uri,
    session_folder,
)

SHARD_SCHEMA = "shard int, file string"

# A multiplicative hash that gives identical results in SQL and NumPy, without overflow.
_PRIME, _MULTIPLIER = 2**31 - 1, 1_327_217_885

# Joined rows are copied three times: when taken from their shards, concatenated and reordered.
_JOIN_MEMORY_FACTOR = 3


def shard_sql(node_id_sql: str, n_shards: int) -> str:
    """Return a SQL expression that hashes a node id to its shard."""
    return f"int(pmod(bigint({node_id_sql}), {_PRIME}) * {_MULTIPLIER} % {_PRIME} * {n_shards} DIV {_PRIME})"


def shard_of(node_ids: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each node id. This is the NumPy equivalent of ``shard_sql``."""
    return (
        node_ids.astype(np.int64) % _PRIME * _MULTIPLIER % _PRIME * n_shards // _PRIME
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with its indices in ascending order. Values must be small non-negative integers."""
    counts = np.bincount(values)
    order = np.argsort(values.astype(np.min_scalar_type(len(counts))), kind="stable")
    distinct = np.flatnonzero(counts)
    return zip(distinct.tolist(), np.split(order, np.cumsum(counts[distinct])))


def write_shard(folder: str, shard_id: int, nodes: pa.Table) -> pa.Table:
    """Write one shard sorted by node id and return a ``SHARD_SCHEMA`` row describing it."""
    node_ids = nodes["node_id"].to_numpy()
    if (node_ids[1:] < node_ids[:-1]).any():
        nodes = nodes.sort_by("node_id")
    return pa.table(
        {"shard": np.int32([shard_id]), "file": [write_arrow(folder, nodes)]}
    )


@dataclass(frozen=True)
class NodeFiles:
    """A manifest of the shard files of a table keyed by ``node_id``. Empty shards have no file."""

    folder: str
    names: Mapping[int, str]
    n_shards: int
    mapped: dict[int, pa.Table] | None = None

    @classmethod
    def write(
        cls,
        nodes: DataFrame,
        n_shards: int,
        folder: str,
        transform: Callable[[pa.Table], pa.Table] = lambda rows: rows,
        shard_expr: str | None = None,
    ) -> NodeFiles:
        """Write the rows with a non-null ``node_id``, applying ``transform`` to each shard.

        The SQL expression ``shard_expr`` overrides the hash partitioning, for readers that do their own lookups.
        """
        folder, shard_expr = get_qualified_uri(
            nodes.sparkSession, folder
        ), shard_expr or shard_sql("node_id", n_shards)

        def write_group(rows: pa.Table) -> pa.Table:
            return write_shard(
                folder,
                rows["_shard"][0].as_py(),
                transform(rows.drop_columns("_shard")),
            )

        sharded = nodes.filter("node_id IS NOT NULL").selectExpr(
            "*", f"{shard_expr} AS _shard"
        )
        manifest = (
            sharded.repartitionById(n_shards, "_shard")
            .groupBy("_shard")
            .applyInArrow(write_group, SHARD_SCHEMA)
        )
        return cls(folder, dict(collect_and_clean_shuffle(manifest)), n_shards)

    def derived(
        self,
        spark: SparkSession,
        folder: str,
        transform: Callable[[pa.Table], pa.Table],
    ) -> NodeFiles:
        """Apply ``transform`` to each shard and write the results, with one task per shard and no shuffle."""
        folder = get_qualified_uri(spark, folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                if shard_id in self.names:
                    yield from write_shard(
                        folder, shard_id, transform(self.shard(shard_id))
                    ).to_batches()

        manifest = spark.range(0, self.n_shards, 1, self.n_shards).mapInArrow(
            write_partition, SHARD_SCHEMA
        )
        return NodeFiles(folder, dict(manifest.collect()), self.n_shards)

    def kept_mapped(self) -> NodeFiles:
        """Return a copy that caches memory-mapped shards, so repeated reads map each file only once."""
        return replace(self, mapped={})

    def shard(self, shard_id: int) -> pa.Table:
        """Return one memory-mapped shard, sorted by node id. Pages are read only when accessed."""
        cache = {} if self.mapped is None else self.mapped
        if shard_id not in cache:
            cache[shard_id] = read_arrow(self.folder, self.names[shard_id])
        return cache[shard_id]

    def vectors(self, node_ids: np.ndarray, column: str, dtype: np.dtype) -> np.ndarray:
        """Read a packed column as a matrix with one row per id. Each id must match exactly one node."""
        matrix = None
        for request_indices, shard, row_indices in self._matches(node_ids, strict=True):
            shard_vectors = from_packed(shard[column], np.uint8)
            if matrix is None:
                matrix = np.empty((len(node_ids), shard_vectors.shape[1]), np.uint8)
            put_rows(matrix, request_indices, shard_vectors.take(row_indices, axis=0))
        return matrix.view(dtype)

    def rows(self, node_ids: np.ndarray) -> pa.Table:
        """Return the row for each id, in request order. Each id must match exactly one node."""
        parts = [
            (indices, shard.take(offsets))
            for indices, shard, offsets in self._matches(node_ids, strict=True)
        ]
        return _merge_in_request_order(parts)[1]

    def joined(self, rows: pa.Table, join_key: str) -> pa.Table | None:
        """Inner-join ``rows`` to the nodes on ``join_key``, preserving row order. Return ``None`` if none match."""
        rows = (
            rows.filter(rows[join_key].is_valid())
            if rows[join_key].null_count
            else rows
        )
        matches = self._matches(rows[join_key].to_numpy(), strict=False)
        parts = [
            (request_indices, shard.take(row_indices))
            for request_indices, shard, row_indices in matches
        ]
        if not parts:
            return None
        request_indices, nodes = _merge_in_request_order(parts)
        rows = rows.take(request_indices)
        nodes = nodes.drop_columns("node_id")
        return pa.table(
            [*rows.columns, *nodes.columns], [*rows.column_names, *nodes.column_names]
        )

    def _matches(
        self, node_ids: np.ndarray, strict: bool
    ) -> Iterator[tuple[np.ndarray, pa.Table, np.ndarray]]:
        """Yield (indices into ``node_ids``, shard, row indices in the shard) for each shard with matches."""
        for shard_id, indices in group_indices_by_value(
            shard_of(node_ids, self.n_shards)
        ):
            shard = self.shard(shard_id) if shard_id in self.names else None
            stored_ids = node_ids[:0] if shard is None else shard["node_id"].to_numpy()
            lookup_ids = node_ids[indices]
            starts = np.searchsorted(stored_ids, lookup_ids)
            if _all_match_once(stored_ids, lookup_ids, starts):
                yield indices, shard, starts
            elif strict:
                raise ValueError(INVALID_GRAPH_MESSAGE)
            elif (
                counts := np.searchsorted(stored_ids, lookup_ids, "right") - starts
            ).any():
                ends = np.cumsum(counts)
                yield np.repeat(indices, counts), shard, np.repeat(
                    starts + counts - ends, counts
                ) + np.arange(ends[-1])


def attach(
    df: DataFrame, lookup_df: DataFrame, join_key: str, max_nodes: int, value_bytes: int
) -> DataFrame:
    """Inner-join ``df``, without shuffling it, to a table keyed by ``node_id`` that is too large to broadcast."""
    spark = df.sparkSession
    row_bytes = EDGE_BYTES + value_bytes
    files = NodeFiles.write(
        lookup_df,
        estimate_task_count(spark, max_nodes * row_bytes),
        session_folder(spark, "nodes"),
    )
    chunk_rows = max(1, TASK_BYTES.of(spark) // (_JOIN_MEMORY_FACTOR * row_bytes))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_rows):
            if joined := files.joined(chunk, join_key):
                yield from to_record_batches(joined)

    return df.mapInArrow(
        join_partition,
        StructType([*df.schema, *lookup_df.drop("node_id").schema]).toNullable(),
    )


def _all_match_once(
    stored_ids: np.ndarray, lookup_ids: np.ndarray, starts: np.ndarray
) -> bool:
    """Check that each lookup id occurs exactly once in the sorted ``stored_ids``, given its left insertion point."""
    if starts.max() == len(stored_ids) or (stored_ids.take(starts) != lookup_ids).any():
        return False
    return not (
        (stored_ids.take(starts + 1, mode="clip") == lookup_ids)
        & (starts + 1 < len(stored_ids))
    ).any()


def _merge_in_request_order(
    parts: list[tuple[np.ndarray, pa.Table]],
) -> tuple[np.ndarray, pa.Table]:
    """Merge per-shard (request indices, rows) pairs into one pair sorted by request index."""
    if len(parts) == 1:
        return parts[0]
    request_indices = np.concatenate([indices for indices, _ in parts])
    order = np.argsort(request_indices)
    return request_indices[order], pa.concat_tables(rows for _, rows in parts).take(
        order
    )
