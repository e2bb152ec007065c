"""Graph profiling and data quality reports to review before training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.columns import DST, MASKS, SPLITS, SRC
from hopweave.functions.vectors import all_finite, is_valid_label, is_set
from hopweave.operators.graph import (
    COLUMN_ALIASES,
    Graph,
    GraphProfile,
    count_parallel_edges,
)
from hopweave.operators.topology import degrees, in_degrees

# The percentile sketch's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def preview(nodes: DataFrame, n_rows: int = 8) -> DataFrame:
    """Return the first ``n_rows`` rows by node id, with the total row count added as ``n_nodes``."""
    node_count = nodes.selectExpr("count(*)").scalar()
    return nodes.orderBy("node_id").limit(n_rows).withColumn("n_nodes", node_count)


def graph_stats(graph: Graph) -> DataFrame:
    """Return one row with the node, edge, feature, class and split counts needed to configure a model."""
    is_labelled = is_valid_label("label", graph.n_classes)
    nodes = graph.nodes.selectExpr("size(features) AS width", "label", *MASKS)
    combined = nodes.unionByName(
        in_degrees(graph.edges).drop("node_id"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "count(width) AS n_nodes",
        "nvl(sum(in_degree), 0) AS n_edges",
        "max(width) AS feature_width",
        f"nvl(max(if({is_labelled}, label + 1, 0)), 0) AS n_classes",
        *(
            f"count_if({mask} AND {is_labelled}) AS n_{split}"
            for split, mask in zip(SPLITS, MASKS)
        ),
        "max(in_degree) AS max_in_degree",
    )


def validate_graph_tables(
    nodes: DataFrame, edges: DataFrame, feature_width: int, n_classes: int
) -> DataFrame:
    """Validate the raw node and edge tables, returning the number of violating and checked rows per rule."""
    n_splits = " + ".join(f"int({is_set(mask)})" for mask in MASKS)
    node_rules = {
        "null_feat": "features IS NULL",
        "wrong_width": f"array_size(features) <> {feature_width}",
        "bad_value": f"array_size(features) > 0 AND NOT {all_finite('features')}",
        "label_out_of_range": f"label IS NOT NULL AND NOT {is_valid_label('label', n_classes)}",
        "split_without_class": f"{n_splits} > 0 AND NOT {is_valid_label('label', n_classes)}",
        "several_splits": f"{n_splits} > 1",
        "null_mask": " OR ".join(f"{mask} IS NULL" for mask in MASKS),
    }
    has_endpoints = f"{SRC} IS NOT NULL AND {DST} IS NOT NULL"
    edge_violations = {
        "null_end": f"if({has_endpoints}, 0, n_edges)",
        "unknown_end": f"if({has_endpoints} AND (src_flag IS NULL OR dst_flag IS NULL), n_edges, 0)",
        "self_loop": f"if({SRC} = {DST}, n_edges, 0)",
        "repeated_edge": f"if({has_endpoints}, n_edges - 1, 0)",
    }
    node_violations = {name: f"if({rule}, 1, 0)" for name, rule in node_rules.items()}
    pairs = GraphProfile(nodes, edges).flag_ends(count_parallel_edges(edges), nodes)
    node_report = _count_rule_violations(
        nodes.withColumnsRenamed(COLUMN_ALIASES), node_violations, "1"
    )
    return node_report.union(_count_rule_violations(pairs, edge_violations, "n_edges"))


def split_label_counts(nodes: DataFrame, n_classes: int) -> DataFrame:
    """Return the class distribution for each combination of splits. Missing or invalid labels count as class -1."""
    flags = [f"in_{split}" for split in SPLITS]
    class_share_sql = (
        f"n_nodes / sum(n_nodes) OVER (PARTITION BY {', '.join(flags)}) AS class_share"
    )
    return (
        nodes.selectExpr(
            *(f"{is_set(mask)} AS {flag}" for mask, flag in zip(MASKS, flags)),
            f"if({is_valid_label('label', n_classes)}, label, -1) AS class_id",
        )
        .groupBy(*flags, "class_id")
        .agg(F.expr("count(*) AS n_nodes"))
        .selectExpr("*", class_share_sql)
    )


def fan_out_coverage(graph: Graph, fan_outs: Sequence[int]) -> DataFrame:
    """Report the truncated nodes, retained edges and expected self-loop retention rate for each fan-out."""
    struct_exprs = (
        f"""named_struct(
            'fan_out', {k},
            'n_nodes', count(*),
            'n_truncated', count_if(in_degree > {k}),
            'n_edges', nvl(sum(in_degree), 0),
            'n_kept', nvl(sum(least(in_degree, {k})), 0),
            'loop_kept_share', avg(least(in_degree, {k}) / in_degree))"""
        for k in fan_outs
    )
    summary = in_degrees(graph.edges).selectExpr(
        f"array({', '.join(struct_exprs)}) AS report"
    )
    return summary.selectExpr("inline(report)")


def degree_quantiles(
    graph: Graph, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate in-degree and out-degree percentiles, with the exact node count and maximum degree."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        degrees(graph.edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction")
        .agg(
            F.expr(
                f"approx_percentile(degree, array({fractions}), {_PERCENTILE_ACCURACY}) AS found"
            ),
            F.expr("count(*) AS n_nodes"),
            F.expr("max(degree) AS max_degree"),
        )
        .selectExpr(
            "direction",
            f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), found)) AS (pct, degree)",
            "n_nodes",
            "max_degree",
        )
    )


def _count_rule_violations(
    df: DataFrame, violation_exprs: Mapping[str, str], checked_sql: str
) -> DataFrame:
    entries = ", ".join(
        f"'{name}', nvl(sum({expr}), 0)" for name, expr in violation_exprs.items()
    )
    totals = df.selectExpr(
        f"map({entries}) AS counts", f"nvl(sum({checked_sql}), 0) AS n_checked"
    )
    return totals.selectExpr("explode(counts) AS (rule_name, n_rows)", "n_checked")
