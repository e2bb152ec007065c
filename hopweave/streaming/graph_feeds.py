"""Streaming jobs that ingest and update graph tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.columns import DST, NODE_COLUMNS, SRC
from hopweave.operators.graph import (
    count_parallel_edges,
    expand_parallel_edges,
    remove_self_loops,
)
from hopweave.operators.topology import degrees
from hopweave.operators.updates import (
    filter_valid_updates,
    latest_versions,
    rejected_updates,
)
from hopweave.sources.csv_export import (
    DEFAULT_N_FEATURES,
    OK,
    malformed,
    parse_edge_lines,
    parse_node_lines,
    filter_well_formed,
)
from hopweave.streaming.job import StreamJob, deduplicate_stream
from hopweave.streaming.sinks import AppendTable, MergeTable


def node_ingest(
    lines: DataFrame, folder: str, n_features: int = DEFAULT_N_FEATURES
) -> StreamJob:
    """Deduplicate well-formed lines and append them to ``nodes``, storing one digest per line as state.

    Malformed lines are deduplicated per source file and written to ``rejected_lines``.
    """
    parsed_df = parse_node_lines(lines, n_features).selectExpr(
        "unhex(sha2(raw_line, 256)) AS digest",
        f"if(status = '{OK}', '', file_path) AS file_path",
        f"if(status = '{OK}', NULL, raw_line) AS raw_line",
        "status",
        *NODE_COLUMNS,
    )
    tables = {
        "nodes": AppendTable(
            lambda batch_df: filter_well_formed(batch_df).select(*NODE_COLUMNS)
        ),
        "rejected_lines": AppendTable(malformed),
    }
    return StreamJob(
        deduplicate_stream(parsed_df, ["digest", "file_path"]), folder, tables
    )


def edge_ingest(lines: DataFrame, folder: str) -> StreamJob:
    """Append to ``edges`` and ``rejected_lines``, and update ``degrees`` incrementally.

    Self-loops are counted in ``n_loops`` and excluded from ``in_degree`` and ``out_degree``.
    """
    count_cols = ("in_degree", "out_degree", "n_loops")

    def compute_degree_deltas(batch_df: DataFrame) -> DataFrame:
        degree_exprs = (f"{name} - n_loops AS {name}" for name in count_cols[:2])
        return degrees(filter_well_formed(batch_df)).selectExpr(
            "node_id", *degree_exprs, "n_loops"
        )

    def sum_degree_deltas(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("node_id").agg(
            *(expr(f"sum({name}) AS {name}") for name in count_cols)
        )

    tables = {
        "edges": AppendTable(
            lambda batch_df: filter_well_formed(batch_df).select(SRC, DST)
        ),
        "degrees": MergeTable(compute_degree_deltas, sum_degree_deltas),
        "rejected_lines": AppendTable(malformed),
    }
    return StreamJob(parse_edge_lines(lines), folder, tables)


def node_upsert(updates: DataFrame, folder: str, feature_width: int) -> StreamJob:
    """Upsert each updated node's latest version and distinct update count into ``nodes``.

    Late updates are always counted, but never overwrite a newer version. Updates with invalid
    features are written to ``rejected_updates``.
    """

    def get_latest_valid_updates(batch_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_updates(batch_df, feature_width)
        return latest_versions(valid_df.selectExpr(*updates.columns, "1L AS n_updates"))

    tables = {
        "nodes": MergeTable(get_latest_valid_updates, latest_versions),
        "rejected_updates": AppendTable(
            lambda batch_df: rejected_updates(batch_df, feature_width)
        ),
    }
    return StreamJob(deduplicate_stream(updates, ["update_id"]), folder, tables)


def neighbor_sample(
    edges: DataFrame, folder: str, size: int, seed: int = 42
) -> StreamJob:
    """Maintain a uniform sample of each node's in-edges, excluding self-loops, in ``samples``.

    Uses bottom-k sampling: the ``size`` edges with the lowest hash priorities are retained. These
    samples merge exactly, so an edge's inclusion probability is independent of its arrival time.
    Use ``sampled_sources`` to extract the source IDs from the table.
    """

    def sample_batch(batch_df: DataFrame) -> DataFrame:
        edge_counts_df = count_parallel_edges(
            remove_self_loops(batch_df), "batch_number"
        )
        priority_expr = (
            f"xxhash64({seed}L, batch_number, {SRC}, {DST}, dup) AS priority"
        )
        # Spark applies the limit per partition before the shuffle, so high-degree nodes do not cause skew.
        rank_expr = (
            f"row_number() OVER (PARTITION BY {DST} ORDER BY priority, {SRC}) AS place"
        )
        samples_df = (
            expand_parallel_edges(edge_counts_df)
            .selectExpr(SRC, DST, priority_expr)
            .selectExpr("*", rank_expr)
            .filter(f"place <= {size}")
            .groupBy(DST)
            .agg(expr(f"collect_list(struct(priority, {SRC})) AS sample"))
        )
        in_degrees_df = edge_counts_df.groupBy(DST).agg(
            expr("sum(n_edges) AS in_degree")
        )
        return samples_df.join(in_degrees_df, DST).withColumnRenamed(DST, "node_id")

    def merge_samples(samples_df: DataFrame) -> DataFrame:
        return samples_df.groupBy("node_id").agg(
            expr(
                f"slice(sort_array(flatten(collect_list(sample))), 1, {size}) AS sample"
            ),
            expr("sum(in_degree) AS in_degree"),
        )

    return StreamJob(
        edges, folder, {"samples": MergeTable(sample_batch, merge_samples)}
    )


def sampled_sources(samples_df: DataFrame) -> DataFrame:
    """Convert each sample in the ``neighbor_sample`` table to an ascending ``sources`` array."""
    return samples_df.selectExpr(
        "node_id",
        "in_degree",
        "size(sample) AS n_sampled",
        f"sort_array(sample.{SRC}) AS sources",
    )
