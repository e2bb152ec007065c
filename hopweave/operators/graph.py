"""Attributed graphs stored as node and edge DataFrames, and their preprocessing steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, least, xxhash64

from hopweave.columns import DST, MASKS, NO_LABEL, NODE_COLUMNS, SPLITS, SRC
from hopweave.functions.vectors import (
    all_finite,
    is_valid_label,
    is_finite_vector,
    is_set,
)
from hopweave.limits import (
    EDGE_BYTES,
    HOT_KEY_ROWS,
    TASK_BYTES,
    ceil_div,
    estimate_task_count,
)
from hopweave.operators.node_files import attach
from hopweave.operators.sizes import resolve_sizes, summarize_feature_widths
from hopweave.operators.skew import (
    ROW_OVERHEAD_BYTES,
    HotKeys,
    repartition_by_keys,
    fits_broadcast,
    with_join_hint,
)
from hopweave.session import in_parallel
from hopweave.sources.storage import checkpoint_with_count

# Alternative column names accepted for node features and labels.
COLUMN_ALIASES = {"feat": "features", "labels": "label"}


class GraphProfile:
    """Upper bounds on a graph's size, and its hubs. Both are computed lazily and cached.

    The statistics come from the unfiltered input tables, so they remain valid for any subgraph.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self._nodes = nodes
        self._edges = edges

    @property
    def max_nodes(self) -> int:
        return self._measured[0]["n_nodes"]

    @property
    def max_edges(self) -> int:
        """The number of input edges plus one self-loop per node."""
        return self._measured[0]["n_rows"]

    @property
    def hubs(self) -> HotKeys:
        """The hot keys: nodes with too many incident edges for one task."""
        return self._measured[1]

    @property
    def edge_tasks(self) -> int | None:
        """The number of tasks needed for a table with one row per edge, or ``None`` if it fits in one task."""
        spark = self._edges.sparkSession
        n_bytes = self.max_edges * EDGE_BYTES
        return (
            estimate_task_count(spark, n_bytes)
            if n_bytes > TASK_BYTES.of(spark)
            else None
        )

    @cached_property
    def _measured(self) -> list:
        df = self._nodes.selectExpr("true AS is_node").union(
            self._edges.selectExpr("false")
        )
        counts = df.selectExpr("count_if(is_node) AS n_nodes", "count(*) AS n_rows")
        return in_parallel(
            df.sparkSession,
            lambda: counts.collect()[0],
            lambda: HotKeys.find(self._edges, SRC, DST),
        )

    def per_node(self, table: DataFrame, value_bytes: int) -> DataFrame:
        """Add a join hint to a table with at most one row per node. The other side must have no hot keys."""
        return with_join_hint(table, self._table_bytes(value_bytes))

    def join(
        self,
        edges: DataFrame,
        table: DataFrame,
        join_key: str,
        how: str = "inner",
        value_bytes: int = 8,
        salt_by: Sequence[str] = (SRC, DST),
    ) -> DataFrame:
        """Join edges on one endpoint to a table with at most one row per ``node_id``.

        The table is broadcast if the node count guarantees that it fits. Otherwise hot keys are salted.
        """
        table = table.withColumnRenamed("node_id", join_key)
        if fits_broadcast(table, self._table_bytes(value_bytes)):
            return edges.join(table.hint("broadcast"), join_key, how)
        return self.hubs.join(edges, table, join_key, how, salt_by, self.edge_tasks)

    def attach(
        self, df: DataFrame, table: DataFrame, join_key: str, value_bytes: int
    ) -> DataFrame:
        """Inner ``join`` without shuffling ``df``. A table too large to broadcast is read from shared files."""
        if fits_broadcast(table, self._table_bytes(value_bytes)):
            return self.join(df, table, join_key, value_bytes=value_bytes)
        return attach(df, table, join_key, self.max_nodes, value_bytes)

    def by_source(self, edges: DataFrame, group_col: str, agg_expr: str) -> DataFrame:
        """Aggregate edges by ``group_col`` and source, with a bounded number of groups per task.

        Only hub edges are pre-aggregated before the shuffle, since the others would benefit little.
        """

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(group_col, SRC).agg(expr(agg_expr))

        if not (self.hubs and self.edge_tasks):
            return aggregate(
                repartition_by_keys(edges, self.edge_tasks, group_col, SRC)
            )
        non_hub_edges, hub_edges = self.hubs.divide(edges, SRC)
        return aggregate(
            repartition_by_keys(non_hub_edges, self.edge_tasks, group_col, SRC)
        ).union(aggregate(hub_edges))

    def flag_ends(
        self, edges: DataFrame, nodes: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        """Add ``src_flag`` and ``dst_flag``: a SQL predicate on each endpoint's node, or null if it is missing."""
        for endpoint, flag_col in ((SRC, "src_flag"), (DST, "dst_flag")):
            edges = self.join(
                edges,
                nodes.selectExpr("node_id", f"{predicate} AS {flag_col}"),
                endpoint,
                "left",
            )
        return edges

    def _table_bytes(self, value_bytes: int) -> int:
        return self.max_nodes * (ROW_OVERHEAD_BYTES + value_bytes)


class NodeSet:
    """A subset of a graph's nodes, used to filter edges.

    If there are too many ids to broadcast, they are packed into a bitmap with 64 consecutive ids per word.
    The edges are shuffled only if the bitmap is also too large to broadcast.
    """

    def __init__(self, profile: GraphProfile, nodes: DataFrame):
        self._profile = profile
        self._ids = nodes.select("node_id")
        self._words = None
        row_bytes = ROW_OVERHEAD_BYTES + 8
        id_bytes = profile.max_nodes * row_bytes
        dense_bitmap_bytes = ceil_div(profile.max_nodes, 64) * row_bytes
        if not fits_broadcast(nodes, id_bytes) and fits_broadcast(
            nodes, dense_bitmap_bytes
        ):
            bitmap, n_words = checkpoint_with_count(
                _build_id_bitmap(self._ids, "node_id")
            )
            self._words = bitmap if fits_broadcast(nodes, n_words * row_bytes) else None

    def sift(
        self, edges: DataFrame, endpoint: str, how: str = "left_semi"
    ) -> DataFrame:
        """Filter to edges whose ``endpoint`` is in the set, or not in the set with ``left_anti``."""
        if self._words is None:
            return self._profile.join(edges, self._ids, endpoint, how)
        is_member = expr(
            f"shiftright(bigint({endpoint}), 6) = _word AND bit_get(_bits, int({endpoint} & 63)) = 1"
        )
        return edges.join(self._words.hint("broadcast"), is_member, how)

    def among(self, nodes: DataFrame) -> DataFrame:
        """Filter to rows whose ``node_id`` is in the set."""
        if self._words is None:
            return nodes.join(
                self._profile.per_node(self._ids, 0), "node_id", "left_semi"
            )
        return self.sift(nodes, "node_id")


def distinct_nodes(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct ids as ``node_id``. Ids are packed into a bitmap to reduce shuffle size."""
    bits = _build_id_bitmap(df, column).selectExpr(
        "*", "explode(sequence(0, 63)) AS _bit"
    )
    return bits.filter("bit_get(_bits, _bit) = 1").selectExpr(
        "shiftleft(_word, 6) + _bit AS node_id"
    )


def _build_id_bitmap(df: DataFrame, column: str) -> DataFrame:
    by_word = df.groupBy(expr(f"shiftright(bigint({column}), 6) AS _word"))
    return by_word.agg(expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS _bits"))


@dataclass(frozen=True)
class Graph:
    """A directed multigraph that is ready for sampling, training and scoring.

    ``nodes`` has a unique ``node_id``, finite ``features``, a ``label`` and three boolean masks.
    ``edges`` has ``src_node_id`` and ``dst_node_id``, both referencing ``nodes``, and one self-loop per node.
    ``unchecked_edges``, if set, is the unvalidated table that ``edges`` is filtered from on each use.
    """

    nodes: DataFrame
    edges: DataFrame
    feature_width: int
    n_classes: int
    profile: GraphProfile
    unchecked_edges: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.nodes.sparkSession

    @property
    def pairs(self) -> DataFrame:
        """One row per distinct (source, destination) pair, with its parallel edge count in ``n_edges``."""
        return count_parallel_edges(self.edges)

    def members(self, split: str) -> DataFrame:
        return split_members(self.nodes, split, self.n_classes)

    def edges_at(self, endpoint: str, selected_nodes: DataFrame) -> DataFrame:
        """Return edges whose ``endpoint`` is among the given distinct ``node_id`` values, validating only those edges."""
        ids = selected_nodes.select("node_id")
        if self.unchecked_edges is None:
            return (
                NodeSet(self.profile, ids).sift(self.edges, endpoint).select(SRC, DST)
            )
        ids = self.nodes.select("node_id").join(
            self.profile.per_node(ids, 0), "node_id", "left_semi"
        )
        return _edges_between(
            self.profile, self.unchecked_edges, endpoint, ids, self.nodes
        )

    def with_edges(self, edges: DataFrame) -> Graph:
        """Return a graph with the same nodes and the given subset of edges."""
        return replace(self, edges=edges, unchecked_edges=None)

    def loops_only(self) -> Graph:
        """Return a graph with the same nodes and only their self-loops."""
        loops = self_loops(self.nodes)
        return replace(
            self.with_edges(loops), profile=GraphProfile(self.nodes, loops.limit(0))
        )

    def fingerprint(self) -> str:
        """Compute an order-independent checksum of all nodes and edges. Requires one full scan."""
        hashes = self.nodes.select(xxhash64(*NODE_COLUMNS)).union(
            self.edges.select(xxhash64(SRC, DST))
        )
        return str(
            hashes.toDF("hash").selectExpr("sum(CAST(hash AS decimal(28)))").first()[0]
        )


def build_graph(
    nodes: DataFrame,
    edges: DataFrame,
    feature_width: int | None = None,
    n_classes: int | None = None,
) -> Graph:
    """Build a graph from the valid nodes and the edges between them, with exactly one self-loop per node.

    Omitted sizes are inferred from the nodes. Node ids must be unique. The operation is idempotent:
    rebuilding from a graph's own tables gives the same graph.
    """
    feature_width, n_classes = resolve_sizes(
        summarize_feature_widths(normalize_nodes(nodes)), feature_width, n_classes
    )
    profile = GraphProfile(nodes, edges)
    valid_nodes = usable_nodes(nodes, feature_width)
    valid_edges = _edges_between(profile, edges, SRC, valid_nodes, valid_nodes)
    return Graph(valid_nodes, valid_edges, feature_width, n_classes, profile, edges)


def _edges_between(
    profile: GraphProfile,
    edges: DataFrame,
    endpoint: str,
    selected_nodes: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Keep edges with ``endpoint`` in ``selected_nodes`` and the other in ``nodes``, with one self-loop per selected node."""
    selected_set = NodeSet(profile, selected_nodes)
    full_set = selected_set if nodes is selected_nodes else NodeSet(profile, nodes)
    selected_edges = selected_set.sift(
        remove_self_loops(edges.select(SRC, DST)), endpoint
    )
    return replace_self_loops(
        full_set.sift(selected_edges, DST if endpoint == SRC else SRC), selected_nodes
    )


def normalize_nodes(nodes: DataFrame) -> DataFrame:
    """Cast nodes to the standard schema with boolean masks, accepting ``feat`` and ``labels`` as aliases."""
    return nodes.withColumnsRenamed(COLUMN_ALIASES).selectExpr(
        "bigint(node_id) AS node_id",
        "CAST(features AS array<float>) AS features",
        "int(label) AS label",
        *(f"{is_set(mask)} AS {mask}" for mask in MASKS),
    )


def usable_nodes(nodes: DataFrame, feature_width: int) -> DataFrame:
    """Return the nodes with exactly ``feature_width`` features, all finite, in the standard schema."""
    return normalize_nodes(nodes).filter(is_valid_node(feature_width))


def is_valid_node(feature_width: int) -> str:
    """Return a SQL predicate that checks whether a row in the standard schema is a valid node."""
    return f"(node_id IS NOT NULL AND {is_finite_vector('features', feature_width)})"


def feature_error_reason(features: str, feature_width: int) -> str:
    """Return a SQL expression giving the reason a feature vector is invalid, or null if it is valid."""
    return f"""CASE
        WHEN {features} IS NULL THEN 'null_feat'
        WHEN size({features}) <> {feature_width} THEN 'wrong_width'
        WHEN NOT {all_finite(features)} THEN 'bad_value' END"""


def split_members(nodes: DataFrame, split: str, n_classes: int) -> DataFrame:
    """Return the nodes in a split that have a valid label."""
    return nodes.filter(
        f"{is_set(f'{split}_mask')} AND {is_valid_label('label', n_classes)}"
    )


def training_label(n_classes: int) -> str:
    """Return SQL over the standard schema giving a training node's valid label, or ``NO_LABEL`` otherwise."""
    return f"if(train_mask AND {is_valid_label('label', n_classes)}, label, {NO_LABEL})"


def explode_splits(nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per split whose mask is set, with the split name in ``split``."""
    split_exprs = ", ".join(
        f"if({is_set(mask)}, '{split}', NULL)" for split, mask in zip(SPLITS, MASKS)
    )
    return nodes.selectExpr(f"explode(array({split_exprs})) AS split", "*").filter(
        "split IS NOT NULL"
    )


def self_loops(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(f"node_id AS {SRC}", f"node_id AS {DST}")


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint."""
    return edges.filter(f"{SRC} IS NOT NULL AND {DST} IS NOT NULL")


def remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter(f"{SRC} <> {DST}")


def add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop incomplete edges and append one self-loop per node, flagged as ``added``."""
    original_edges = drop_incomplete_edges(edges).selectExpr(SRC, DST, "false AS added")
    return original_edges.unionByName(
        self_loops(nodes).selectExpr("*", "true AS added")
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Drop incomplete edges and append reverse edges, flagged as ``added``, to make each pair's edge counts symmetric."""
    net_count = expr(f"sum(if({SRC} < {DST}, 1, -1)) AS upward")
    pairs = remove_self_loops(edges).groupBy(
        least(SRC, DST).alias("low"), greatest(SRC, DST).alias("high")
    )
    endpoint_exprs = (
        f"if(upward > 0, high, low) AS {SRC}",
        f"if(upward > 0, low, high) AS {DST}",
    )
    missing = (
        pairs.agg(net_count)
        .filter("upward <> 0")
        .selectExpr(*endpoint_exprs, "abs(upward) AS n_edges")
    )
    original_edges = drop_incomplete_edges(edges).selectExpr(SRC, DST, "false AS added")
    return original_edges.union(
        expand_parallel_edges(missing).selectExpr(SRC, DST, "true AS added")
    )


def replace_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace existing self-loops with exactly one per node."""
    return self_loops(nodes).unionByName(remove_self_loops(edges))


def count_parallel_edges(edges: DataFrame, *group_cols: str) -> DataFrame:
    return edges.groupBy(SRC, DST, *group_cols).agg(expr("count(*) AS n_edges"))


def expand_parallel_edges(pairs: DataFrame) -> DataFrame:
    """Invert ``count_parallel_edges``: return one row per edge, with a zero-based ``dup`` index per pair.

    Pairs with very high edge counts are exploded in chunks across tasks to avoid skew.
    """
    chunk_rows = HOT_KEY_ROWS.of(pairs.sparkSession)
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    overflow_chunks = (
        pairs.filter(f"n_edges > {chunk_rows}")
        .selectExpr(
            "*",
            f"explode(sequence({chunk_rows}L, n_edges - 1, {chunk_rows}L)) AS _first",
        )
        .repartition(n_partitions, SRC, DST, "_first")
    )
    return (
        pairs.selectExpr("*", "0L AS _first")
        .unionByName(overflow_chunks)
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {chunk_rows}, n_edges) - 1)) AS dup",
        )
        .drop("_first", "n_edges")
    )
