"""Uniform neighbour sampling without replacement, at a cost independent of node degree.

In-edges are indexed once as chunked adjacency lists. Sampling picks positions in a node's list and
joins only the chunks that contain them, so a high-degree node reached by every batch is never fully
scanned. The index is pre-partitioned for those joins, so only the requests are shuffled.
Each node is requested once per sub-batch, among thousands of others, so high-degree nodes cause no skew.
Lists that fit in the workers' page cache can also be stored as shared files, from which a task
computes the same multi-hop samples for its own seed nodes without shuffling between hops.
All randomness is hashed from the seed and the request, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hopweave.columns import DST, SRC, INVALID_GRAPH_MESSAGE
from hopweave.functions.matrices import to_contiguous_array
from hopweave.functions.randomness import extend_hash, random_subsets
from hopweave.limits import estimate_task_count
from hopweave.operators.graph import Graph
from hopweave.operators.node_files import (
    NodeFiles,
    group_indices_by_value,
    shard_of,
    shard_sql,
)
from hopweave.operators.skew import ROW_OVERHEAD_BYTES, stored_for_joins
from hopweave.operators.topology import adjacency_lists
from hopweave.session import in_parallel
from hopweave.sources.storage import checkpoint, session_folder

ALL_NEIGHBORS = -1

_CHUNK_SIZE = 256

# Select the neighbours at the sampled positions within a chunk. Empty positions select all of them.
_SAMPLED_NEIGHBORS_SQL = f"""CASE
    WHEN size(positions) = 0 THEN neighbors
    WHEN in_degree <= {_CHUNK_SIZE} THEN transform(positions, p -> neighbors[p])
    ELSE transform(filter(positions, p -> p DIV {_CHUNK_SIZE} = chunk_no), p -> neighbors[p % {_CHUNK_SIZE}])
    END"""

# The chunks that contain the sampled positions.
_REQUIRED_CHUNKS_SQL = f"""CASE
    WHEN in_degree <= {_CHUNK_SIZE} THEN array(0)
    WHEN size(positions) = 0 THEN sequence(0, int((in_degree - 1) DIV {_CHUNK_SIZE}))
    ELSE array_distinct(transform(positions, p -> int(p DIV {_CHUNK_SIZE})))
    END"""


@dataclass(frozen=True)
class SharedAdjacencyLists:
    """Adjacency lists stored as shared files. Each list's chunks are sharded round-robin to avoid skew."""

    files: NodeFiles

    @classmethod
    def write(
        cls, lists: DataFrame, n_shards: int, folder: str
    ) -> SharedAdjacencyLists:
        def sort_chunks(chunks: pa.Table) -> pa.Table:
            return chunks.sort_by(
                [("node_id", "ascending"), ("chunk_no", "ascending")]
            ).drop_columns("chunk_no")

        shard_expr = f"({shard_sql('node_id', n_shards)} + chunk_no) % {n_shards}"
        return cls(
            NodeFiles.write(
                lists, n_shards, folder, sort_chunks, shard_expr
            ).kept_mapped()
        )

    def draw(
        self, node_ids: np.ndarray, fan_out: int, layer_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample in-edges and return the per-node counts and flattened source ids, sorted within each node."""
        in_degrees = np.empty(len(node_ids), np.int64)
        for request_idx, shard, row_idx in self._chunks(
            node_ids, np.zeros_like(node_ids)
        ):
            in_degrees[request_idx] = shard["degree"].to_numpy()[row_idx]
        counts = np.minimum(in_degrees, fan_out)
        needs_sampling = in_degrees > fan_out
        positions = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        keys = extend_hash(np.int64([layer_key]), node_ids[needs_sampling])
        positions[np.repeat(needs_sampling, counts)] = random_subsets(
            keys, in_degrees[needs_sampling], fan_out
        ).ravel()
        return counts.astype(np.int32), self._entries(
            np.repeat(node_ids, counts), positions
        )

    def _entries(self, node_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the neighbours at the given positions. Consecutive requests for a chunk share one lookup."""
        sources = np.empty(len(positions), np.int64)
        chunk_nos = positions // _CHUNK_SIZE
        offsets_in_chunk = positions - chunk_nos * _CHUNK_SIZE
        starts = np.flatnonzero(
            np.append(
                True,
                (node_ids[1:] != node_ids[:-1]) | (chunk_nos[1:] != chunk_nos[:-1]),
            )
        )
        run_lengths = np.diff(starts, append=len(positions))
        for run_idx, shard, row_idx in self._chunks(
            node_ids[starts], chunk_nos[starts]
        ):
            neighbors = to_contiguous_array(shard["neighbors"])
            sizes = run_lengths[run_idx]
            request_idx = np.repeat(
                starts[run_idx] + sizes - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            chunk_starts = np.repeat(neighbors.offsets.to_numpy()[row_idx], sizes)
            sources[request_idx] = neighbors.values.to_numpy()[
                chunk_starts + offsets_in_chunk[request_idx]
            ]
        return sources

    def _chunks(
        self, node_ids: np.ndarray, chunk_nos: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Table, np.ndarray]]:
        """Yield the request indices, shard table and chunk row indices for each requested shard."""
        n_shards = self.files.n_shards
        for shard_id, request_idx in group_indices_by_value(
            (shard_of(node_ids, n_shards) + chunk_nos) % n_shards
        ):
            if shard_id not in self.files.names:
                raise ValueError(INVALID_GRAPH_MESSAGE)
            shard = self.files.shard(shard_id)
            requested_ids = node_ids[request_idx]
            stored_ids = shard["node_id"].to_numpy()
            row_idx = (
                np.searchsorted(stored_ids, requested_ids)
                + chunk_nos[request_idx] // n_shards
            )
            if (stored_ids.take(row_idx, mode="clip") != requested_ids).any():
                raise ValueError(INVALID_GRAPH_MESSAGE)
            yield request_idx, shard, row_idx


@dataclass(frozen=True)
class NeighborSampler:
    """Reusable in-edge sampler for a single graph."""

    graph: Graph
    lists: DataFrame
    seed: int

    @classmethod
    def of(cls, graph: Graph, seed: int = 42) -> NeighborSampler:
        lists = adjacency_lists(graph, ["in"], _CHUNK_SIZE).drop("direction")
        return cls(graph, checkpoint(lists), seed)

    def in_degrees(self) -> DataFrame:
        return self.lists.filter("chunk_no = 0").selectExpr(
            "node_id", "degree AS in_degree"
        )

    def sample_edges(self, fan_out: int, layer: int = 0) -> DataFrame:
        """Return an edge table with ``min(fan_out, in-degree)`` sampled in-edges per node."""
        sampled = self._draw_for_all(fan_out, layer)
        return sampled.selectExpr(f"explode(sources) AS {SRC}", f"node_id AS {DST}")

    def sample_sources(self, fan_out: int) -> DataFrame:
        """Return each node's ``in_degree`` and the sorted ``sources`` of its sampled in-edges."""
        grouped = self._draw_for_all(fan_out, 0).groupBy("node_id", "in_degree")
        return grouped.agg(
            expr("sort_array(flatten(collect_list(sources))) AS sources")
        )

    def draw_blocks(self, seeds: DataFrame, fan_outs: Sequence[int]) -> DataFrame:
        """Sample each layer's edges for all batches at once, expanding outward from the seed nodes.

        ``seeds`` has ``epoch``, ``batch_id`` and ``node_id``. Any other column splits a batch into
        sub-batches that sample identically but are expanded independently. The result adds ``layer``
        and the sorted ``sources`` sampled from chunk ``chunk_no`` of the node's adjacency list.
        """
        group_cols = [name for name in seeds.columns if name != "node_id"]
        blocks, frontier = [], seeds
        for layer in reversed(range(len(fan_outs))):
            sampled = self._draw(frontier, fan_outs[layer], _batch_keys(layer))
            if layer:
                # Checkpoint because both the result and the next frontier use this sample.
                sampled = checkpoint(sampled)
            blocks.append(sampled.selectExpr(f"{layer} AS layer", "*"))
            frontier_expr = "explode(concat(sources, array(node_id))) AS node_id"
            frontier = sampled.selectExpr(*group_cols, frontier_expr).distinct()
        return reduce(DataFrame.unionByName, blocks)

    def layer_keys(self, n_layers: int) -> str:
        """Build SQL for the per-layer sampling keys of ``shared_lists``, from ``epoch`` and ``batch_id``."""
        return f"array({', '.join(self._hash(_batch_keys(layer)) for layer in range(n_layers))})"

    @cached_property
    def shared_lists(self) -> SharedAdjacencyLists:
        spark = self.graph.spark
        return SharedAdjacencyLists.write(
            self.lists,
            estimate_task_count(spark, self.list_bytes),
            session_folder(spark, "lists"),
        )

    @property
    def list_bytes(self) -> int:
        n_edges = self.graph.profile.max_edges
        return (
            self._degree_bytes
            + 8 * n_edges
            + ROW_OVERHEAD_BYTES * n_edges // _CHUNK_SIZE
        )

    @property
    def _degree_bytes(self) -> int:
        return self.graph.profile.max_nodes * (ROW_OVERHEAD_BYTES + 8)

    @cached_property
    def _index(self) -> list[DataFrame]:
        """Lookup tables: in-degrees keyed by node, and adjacency lists keyed by node and chunk."""
        return in_parallel(
            self.graph.spark,
            partial(
                stored_for_joins, self.in_degrees(), ["node_id"], self._degree_bytes
            ),
            partial(
                stored_for_joins,
                self.lists.drop("degree"),
                ["node_id", "chunk_no"],
                self.list_bytes,
            ),
        )

    def _draw(
        self, requests: DataFrame, fan_out: int, keys: Sequence[str]
    ) -> DataFrame:
        in_degrees, chunks = self._index
        return (
            self._with_positions(requests.join(in_degrees, "node_id"), fan_out, keys)
            .selectExpr("*", f"explode({_REQUIRED_CHUNKS_SQL}) AS chunk_no")
            .join(chunks, ["node_id", "chunk_no"])
            .selectExpr(
                *requests.columns, "chunk_no", f"{_SAMPLED_NEIGHBORS_SQL} AS sources"
            )
        )

    def _draw_for_all(self, fan_out: int, layer: int) -> DataFrame:
        """Sample in-edges for all nodes, recomputing the positions for each chunk to avoid a join."""
        chunks = self.lists.withColumnRenamed("degree", "in_degree")
        sampled = self._with_positions(chunks, fan_out, [str(layer)])
        return sampled.selectExpr(
            "node_id",
            "in_degree",
            f"nullif({_SAMPLED_NEIGHBORS_SQL}, array()) AS sources",
        )

    def _with_positions(
        self, df: DataFrame, fan_out: int, keys: Sequence[str]
    ) -> DataFrame:
        """Add the sorted ``positions`` of the sampled edges. An empty array means all edges are kept."""
        if fan_out == ALL_NEIGHBORS:
            return df.selectExpr("*", "CAST(array() AS array<bigint>) AS positions")
        if fan_out < 1:
            raise ValueError(
                f"a fan-out must be positive or ALL_NEIGHBORS, not {fan_out}"
            )

        # A vectorised UDF is several times faster than the equivalent SQL higher-order function.
        @arrow_udf("array<bigint>")
        def sample_positions(key: pa.Array, in_degree: pa.Array) -> pa.Array:
            needs_sampling = in_degree.to_numpy() > fan_out
            positions = random_subsets(
                key.to_numpy()[needs_sampling],
                in_degree.to_numpy()[needs_sampling],
                fan_out,
            )
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(needs_sampling)) * fan_out, positions.ravel()
            )

        return df.withColumn(
            "positions",
            sample_positions(expr(self._hash([*keys, "node_id"])), "in_degree"),
        )

    def _hash(self, keys: Sequence[str]) -> str:
        return f"xxhash64({self.seed}L, {', '.join(keys)})"


def _batch_keys(layer: int) -> list[str]:
    return ["bigint(epoch)", "batch_id", str(layer)]


def collect_blocks(sampled: DataFrame) -> DataFrame:
    """Aggregate to one row per batch and layer, with ``n_dst`` and aligned ``src_ids`` and ``dst_ids``.

    Edges are ordered by destination, then source. Row size is bounded by the batch size and fan-outs.
    A node that appears in several sub-batches has identical samples, which are deduplicated.
    """
    return (
        sampled.groupBy("batch_id", "layer")
        .agg(
            expr(
                "sort_array(collect_list(struct(node_id, chunk_no, sources))) AS draws"
            )
        )
        .withColumn(
            "draws",
            expr("filter(draws, (draw, i) -> draw IS DISTINCT FROM get(draws, i - 1))"),
        )
        .selectExpr(
            "batch_id",
            "layer",
            "size(array_distinct(draws.node_id)) AS n_dst",
            "flatten(draws.sources) AS src_ids",
            "flatten(transform(draws, d -> array_repeat(d.node_id, size(d.sources)))) AS dst_ids",
        )
    )
