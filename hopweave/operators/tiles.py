"""Full-graph message passing over bounded-size edge partitions (tiles).

Edges are shuffled once, by destination, and each hub's edges are salted across several tiles. They
are not shuffled again. A node's vector is written once regardless of its degree, and each tile
reads the vectors of its own sources, one bounded chunk of destinations (a strip) at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.columns import DST, SRC
from hopweave.functions.matrices import (
    chunks,
    from_packed,
    to_record_batches,
    to_lists,
    to_packed,
)
from hopweave.limits import EDGE_BYTES, HOT_KEY_ROWS, TASK_BYTES, estimate_task_count
from hopweave.model.block import Block, assign_local_ids
from hopweave.model.network import Network
from hopweave.operators.graph import Graph
from hopweave.operators.node_files import (
    SHARD_SCHEMA,
    NodeFiles,
    group_indices_by_value,
    shard_of,
    shard_sql,
    write_shard,
)
from hopweave.operators.skew import HotKeys
from hopweave.sources.storage import checkpoint, get_qualified_uri

_TILE_SCHEMA = (
    "tile int, is_home boolean, destinations array<bigint>, in_degrees array<bigint>, "
    "others binary, src binary, degrees binary, copies binary"
)

_PARTIAL_SCHEMA = "tile int, node_id bigint, result binary"


@dataclass(frozen=True)
class Tile:
    """Distinct (source, destination) pairs within a task. ``node_ids`` maps the block's local ids to global ids."""

    number: int
    is_home: bool
    node_ids: np.ndarray
    block: Block

    @property
    def destinations(self) -> np.ndarray:
        return self.node_ids[: len(self.block.degrees)]

    def pairs(self) -> pa.Table:
        """Return source, destination and the parallel edge count ``n_edges``, ordered by destination."""
        block, ids = self.block, self.node_ids
        return pa.table(
            {
                SRC: ids[block.src],
                DST: ids[block.dst],
                "n_edges": block.copies.astype(np.int64),
            }
        )

    def strips(self, max_edges: int, dtype: np.dtype) -> Iterator[Tile]:
        """Yield strips of about ``max_edges`` pairs, split between destinations, with edge counts cast to ``dtype``."""
        block = self.block
        strip_starts = np.flatnonzero(np.diff(block.starts // max_edges, prepend=-1))
        for start, stop in zip(strip_starts, [*strip_starts[1:], len(block.degrees)]):
            edges = slice(
                block.starts[start], block.starts[stop - 1] + block.degrees[stop - 1]
            )
            is_source_only = np.zeros(len(self.node_ids), bool)
            is_source_only[block.src[edges]] = True
            is_source_only[start:stop] = False
            node_indices = np.concatenate(
                [np.arange(start, stop), np.flatnonzero(is_source_only)]
            )
            local_ids = np.empty(len(self.node_ids), np.int32)
            local_ids[node_indices] = np.arange(len(node_indices))
            strip = Block(
                local_ids[block.src[edges]],
                block.degrees[start:stop],
                block.copies[edges].astype(dtype),
            )
            yield Tile(self.number, self.is_home, self.node_ids[node_indices], strip)


@dataclass(frozen=True)
class EdgeStep:
    """The edge aggregation stage of an exchange, run per strip. ``result`` names its output column.

    ``apply(strip)`` reads ``width`` values per source and returns one row per destination.
    ``merge(rows, starts)`` combines each node's consecutive partial results from different tiles.
    """

    result: str
    dtype: np.dtype
    width: int
    apply: Callable[[Tile], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NodeStep:
    """The node update after an exchange: ``apply(tile, nodes)`` receives a home tile's node ids and results."""

    schema: str
    apply: Callable[[int, pa.Table], pa.Table]


@dataclass(frozen=True)
class Tiles:
    """A graph's edges, partitioned into tiles once and reused across layers and passes.

    A node's results are merged in its *home* tile, which is determined by its id. For each tile, ``edges``
    has one row for its home destinations and one for the salted edges of hubs from other home tiles.
    """

    edges: DataFrame
    n_tiles: int
    hubs: HotKeys
    source: DataFrame

    @classmethod
    def of(
        cls,
        graph: Graph,
        *networks: Network,
        max_edges: int | None = None,
        split_hubs: bool = True,
    ) -> Tiles:
        """Partition the edges into tiles sized for the widest layer of the given networks.

        For a subset of the edges, ``max_edges`` can give a tighter bound than the graph's profile,
        and ``split_hubs`` can be turned off if the in-degrees are bounded.
        """
        for network in networks:
            network.architecture.require_inputs(graph.feature_width)
        profile = graph.profile
        n_edges = (
            profile.max_edges
            if max_edges is None
            else min(max_edges, profile.max_edges)
        )
        n_nodes = min(profile.max_nodes, 2 * n_edges)
        layers = [
            (shape, net.values.itemsize)
            for net in networks
            for shape in net.architecture.shapes
        ]
        state_bytes = max(
            (
                (shape.n_inputs + shape.n_outputs) * itemsize
                for shape, itemsize in layers
            ),
            default=0,
        )
        hubs = profile.hubs if split_hubs else HotKeys()
        return cls.cut(
            graph.edges,
            estimate_task_count(
                graph.spark, n_edges * EDGE_BYTES + n_nodes * state_bytes
            ),
            hubs,
        )

    @classmethod
    def cut(cls, edges: DataFrame, n_tiles: int, hubs: HotKeys) -> Tiles:
        """Partition ``edges`` into ``n_tiles`` tiles. Every hub must have a self-loop in ``edges``."""
        chunk_rows = max(1, TASK_BYTES.of(edges.sparkSession) // EDGE_BYTES)
        # Self-loops get salt 0 so that they stay in the home tile.
        salted = hubs.with_piece(
            edges, DST, f"if({SRC} = {DST}, 0, hash({SRC}))"
        ).selectExpr(f"bigint({SRC}) AS {SRC}", f"bigint({DST}) AS {DST}", "piece")
        buckets = salted.mapInArrow(
            partial(_bucket_edges_by_tile, n_tiles=n_tiles, chunk_rows=chunk_rows),
            "tile int, pairs binary",
        )
        by_tile = buckets.repartitionById(n_tiles, "tile").groupBy("tile")
        packed = by_tile.applyInArrow(
            lambda rows: _pack_tile(rows, n_tiles), _TILE_SCHEMA
        )
        return cls(checkpoint(packed, free_shuffles=True), n_tiles, hubs, edges)

    @cached_property
    def reversed(self) -> Tiles:
        """The tiles of the reversed graph, in which a node's home tile holds its out-edges."""
        reversed_edges = self.source.selectExpr(f"{DST} AS {SRC}", f"{SRC} AS {DST}")
        return Tiles.cut(reversed_edges, self.n_tiles, self.hubs)

    @property
    def routes(self) -> DataFrame:
        """The routing table: each ``tile`` a node appears in, and whether it is a destination there (``is_dst``)."""

        def build_routes(tile: Tile) -> Iterator[pa.Table]:
            is_dst = np.arange(len(tile.node_ids)) < len(tile.destinations)
            tile_ids = np.full(len(is_dst), tile.number, np.int32)
            yield pa.table(
                {"node_id": tile.node_ids, "tile": tile_ids, "is_dst": is_dst}
            )

        return _map_tiles(
            self.edges, build_routes, "node_id bigint, tile int, is_dst boolean"
        )

    def in_degrees(self) -> DataFrame:
        """Return each destination's ``in_degree`` without another pass over the edges."""
        partials = self.edges.selectExpr(
            "inline(arrays_zip(destinations, in_degrees)) AS (node_id, in_degree)"
        )
        return partials.groupBy("node_id").agg(expr("sum(in_degree) AS in_degree"))

    def pairs(self) -> DataFrame:
        """Return one row per distinct (source, destination) pair, with its parallel edge count ``n_edges``."""
        return self.map(Tile.pairs, f"{SRC} bigint, {DST} bigint, n_edges bigint")

    def map(
        self, func: Callable[[Tile], pa.Table], schema: str, value_bytes: int = 0
    ) -> DataFrame:
        """Apply ``func`` to each strip. Strips are sized for an extra ``value_bytes`` bytes per pair."""
        max_edges = self._strip_edges(value_bytes)
        return _map_tiles(
            self.edges,
            lambda tile: map(func, tile.strips(max_edges, np.dtype(np.int64))),
            schema,
        )

    def reduce(
        self,
        func: Callable[[Tile, Iterator[Tile]], pa.Table],
        schema: str,
        dtype: np.dtype,
        width: int,
    ) -> DataFrame:
        """Apply ``func`` to each tile and its strips. Strips are sized for reading ``width`` values per source."""
        max_edges = self._strip_edges(width * dtype.itemsize)
        return _map_tiles(
            self.edges, lambda tile: [func(tile, tile.strips(max_edges, dtype))], schema
        )

    def exchange(
        self, edge_step: EdgeStep, node_step: NodeStep, folder: str
    ) -> DataFrame:
        """Run ``edge_step``, merge its results by destination, and apply ``node_step`` to them.

        A hub's partial results from other tiles are merged first and staged in ``folder`` for its home tile.
        """
        run_edges = partial(
            _run_edge_step,
            edge_step,
            self._strip_edges(edge_step.width * edge_step.dtype.itemsize),
        )
        hub_partials = self._from_other_tiles(
            run_edges, edge_step, get_qualified_uri(self.edges.sparkSession, folder)
        )

        def process_home_tile(tile: Tile) -> Iterator[pa.Table]:
            rows = run_edges(tile)
            if tile.number in hub_partials.names:
                rows = _merge_partials(
                    edge_step, pa.concat_tables([rows, hub_partials.shard(tile.number)])
                )
            yield node_step.apply(
                tile.number,
                pa.table(
                    {"node_id": rows["node_id"], edge_step.result: rows["result"]}
                ),
            )

        return _map_tiles(
            self.edges.filter("is_home"), process_home_tile, node_step.schema
        )

    def exchange_to_files(
        self,
        edge_step: EdgeStep,
        transform: Callable[[pa.Table], pa.Table],
        folder: str,
    ) -> NodeFiles:
        """Run ``exchange``, apply ``transform`` to the results, and write them for the next exchange to read."""
        folder = get_qualified_uri(self.edges.sparkSession, folder)
        write_step = NodeStep(
            SHARD_SCHEMA,
            lambda tile, nodes: write_shard(folder, tile, transform(nodes)),
        )
        return NodeFiles(
            folder,
            dict(self.exchange(edge_step, write_step, folder).collect()),
            self.n_tiles,
        )

    def _strip_edges(self, value_bytes: int) -> int:
        return max(
            1, TASK_BYTES.of(self.edges.sparkSession) // (EDGE_BYTES + value_bytes)
        )

    def _from_other_tiles(
        self, run_edges: Callable[[Tile], pa.Table], step: EdgeStep, folder: str
    ) -> NodeFiles:
        if not self.hubs:
            return NodeFiles(folder, {}, self.n_tiles)
        spark = self.edges.sparkSession
        partials = _map_tiles(
            self.edges.filter("NOT is_home"),
            lambda tile: [run_edges(tile)],
            _PARTIAL_SCHEMA,
        )
        fan_in = HOT_KEY_ROWS.of(spark)
        if self.n_tiles > fan_in:
            # A hub can have a partial result in every tile, so pre-aggregate over groups of tiles.
            grouped = partials.withColumn(
                "tile", expr(f"int(tile DIV {fan_in})")
            ).groupBy("tile", "node_id")
            partials = grouped.applyInArrow(
                lambda rows: _merge_partials(step, rows), _PARTIAL_SCHEMA
            )

        def merge_and_write(rows: pa.Table) -> pa.Table:
            return write_shard(
                folder, rows["tile"][0].as_py(), _merge_partials(step, rows)
            )

        by_home_tile = partials.withColumn(
            "tile", expr(shard_sql("node_id", self.n_tiles))
        ).groupBy("tile")
        return NodeFiles(
            folder,
            dict(by_home_tile.applyInArrow(merge_and_write, SHARD_SCHEMA).collect()),
            self.n_tiles,
        )


def _map_tiles(
    edges: DataFrame, func: Callable[[Tile], Iterable[pa.Table]], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for table in func(_unpack_tile(batch.slice(row_index, 1))):
                    yield from to_record_batches(table)

    return edges.drop("in_degrees").mapInArrow(process_partition, schema)


def _bucket_edges_by_tile(
    batches: Iterator[pa.RecordBatch], n_tiles: int, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per edge chunk and tile. Parallel edges are pre-aggregated so no pair can overload a tile."""
    for chunk in chunks(batches, chunk_rows):
        counts = chunk.group_by([SRC, DST, "piece"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        pairs = np.array([counts[name].to_numpy() for name in (SRC, DST, "count_all")])
        for tile, indices in group_indices_by_value(
            (shard_of(pairs[1], n_tiles) + counts["piece"].to_numpy()) % n_tiles
        ):
            yield pa.record_batch(
                {
                    "tile": np.int32([tile]),
                    "pairs": to_packed(pairs.take(indices, axis=1)[None]),
                }
            )


def _pack_tile(buckets: pa.Table, n_tiles: int) -> pa.Table:
    tile = buckets["tile"][0].as_py()
    pairs = np.hstack(
        [
            np.frombuffer(bucket.as_buffer(), np.int64).reshape(3, -1)
            for bucket in buckets["pairs"]
        ]
    )
    home_mask = shard_of(pairs[1], n_tiles) == tile
    groups = [
        (is_home, mask)
        for is_home, mask in ((True, home_mask), (False, ~home_mask))
        if mask.any()
    ]
    return pa.concat_tables(
        _pack_row(tile, is_home, *pairs.compress(mask, axis=1))
        for is_home, mask in groups
    )


def _pack_row(
    tile: int, is_home: bool, src: np.ndarray, dst: np.ndarray, n_edges: np.ndarray
) -> pa.Table:
    """Serialize edges into one row using local ids, sorted so the result does not depend on input order."""
    destinations, dst = np.unique(dst, return_inverse=True)
    node_ids, src = assign_local_ids(destinations, src)
    pair_keys, pair_indices = np.unique(dst * len(node_ids) + src, return_inverse=True)
    dst, src = np.divmod(pair_keys, len(node_ids))
    edge_counts = np.bincount(pair_indices, n_edges).astype(np.int64)
    return pa.table(
        {
            "tile": np.int32([tile]),
            "is_home": [is_home],
            "destinations": to_lists(destinations[None]),
            "in_degrees": to_lists(np.int64([np.bincount(dst, edge_counts)])),
            "others": pa.array([node_ids[len(destinations) :].tobytes()]),
            "src": to_packed(np.int32([src])),
            "degrees": to_packed(np.int32([np.bincount(dst)])),
            "copies": to_packed(
                edge_counts.astype(np.min_scalar_type(edge_counts.max()))[None]
            ),
        }
    )


def _unpack_tile(row: pa.RecordBatch) -> Tile:
    other_ids, src, degrees, edge_counts = (
        row[name][0].as_py() for name in ("others", "src", "degrees", "copies")
    )
    src = np.frombuffer(src, np.int32)
    degrees = np.frombuffer(degrees, np.int32)
    node_ids = np.concatenate(
        [row["destinations"][0].values.to_numpy(), np.frombuffer(other_ids, np.int64)]
    )
    block = Block(
        src, degrees, np.frombuffer(edge_counts, f"u{len(edge_counts) // len(src)}")
    )
    return Tile(row["tile"][0].as_py(), row["is_home"][0].as_py(), node_ids, block)


def _run_edge_step(step: EdgeStep, max_edges: int, tile: Tile) -> pa.Table:
    results = np.vstack(
        [step.apply(strip) for strip in tile.strips(max_edges, step.dtype)]
    )
    return _make_partials_table(tile.number, tile.destinations, results)


def _merge_partials(step: EdgeStep, partials: pa.Table) -> pa.Table:
    """Merge partial results into one row per node, sorted by ascending id."""
    ordered = partials.sort_by([("node_id", "ascending"), ("result", "ascending")])
    node_ids, starts = np.unique(ordered["node_id"].to_numpy(), return_index=True)
    results = step.merge(from_packed(ordered["result"], step.dtype), starts)
    return _make_partials_table(partials["tile"][0].as_py(), node_ids, results)


def _make_partials_table(
    tile: int, node_ids: np.ndarray, results: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "tile": np.full(len(node_ids), tile, np.int32),
            "node_id": node_ids,
            "result": to_packed(results),
        }
    )
