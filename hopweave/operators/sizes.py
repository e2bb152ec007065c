"""Infer model dimensions from the data: the feature width and the number of classes.

Both are derived from a table of each row's ``label`` and feature ``width``. The width is null for
rows with invalid features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.functions.vectors import all_finite


def summarize_feature_widths(nodes: DataFrame) -> DataFrame:
    """Return ``width`` and ``label`` for standard-schema nodes. Valid features are non-empty and all finite."""
    return nodes.selectExpr(
        f"if({all_finite('features')}, size(features), NULL) AS width", "label"
    )


def infer_data_sizes(widths: DataFrame) -> DataFrame:
    """Return one row with the most common ``feature_width`` (smallest on ties) and statistics for its rows.

    ``n_classes`` is their maximum label plus one and ``n_classes_seen`` is their distinct label count;
    negative labels are ignored. If there are no valid rows, the width is null and both counts are 0.
    """
    by_label = widths.groupBy(
        "width", expr("if(label >= 0, label, NULL) AS class")
    ).count()
    by_width = by_label.groupBy("width").agg(
        expr("sum(count) AS n_rows"),
        expr("max(class) + 1L AS n_classes"),
        expr("count(class) AS n_seen"),
    )
    most_common_expr = "max_by(struct(*), struct(n_rows, -width)) FILTER (WHERE width IS NOT NULL) AS best"
    return by_width.selectExpr(
        most_common_expr, "nvl(sum(n_rows), 0) AS n_all"
    ).selectExpr(
        "best.width AS feature_width",
        "nvl(best.n_rows, 0) AS n_usable",
        "n_all - n_usable AS n_unusable",
        "nvl(best.n_classes, 0) AS n_classes",
        "nvl(best.n_seen, 0) AS n_classes_seen",
    )


def resolve_sizes(
    widths: DataFrame, feature_width: int | None = None, n_classes: int | None = None
) -> tuple[int, int]:
    """Return ``(feature_width, n_classes)``, reading the data only if either is not provided."""
    if feature_width is not None and n_classes is not None:
        return feature_width, n_classes
    inferred = infer_data_sizes(
        widths if feature_width is None else widths.filter(f"width = {feature_width}")
    ).first()
    if feature_width is None and inferred.feature_width is None:
        raise ValueError(
            "no usable node: no row has finite features from which to take their number"
        )
    return feature_width or inferred.feature_width, (
        inferred.n_classes if n_classes is None else n_classes
    )


def parameter_count_sql(n_inputs: str, n_heads: int, widths: Sequence[str]) -> str:
    """Build SQL to count model parameters from SQL dimensions. A layer has three matrices and three vectors."""
    terms = []
    for width in widths:
        n_outputs = f"{n_heads}L * {width}"
        terms.append(f"3 * ({n_inputs} + 1L) * {n_outputs}")
        n_inputs = n_outputs
    return " + ".join(terms)
