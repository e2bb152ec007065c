"""Operators on the feature vectors of a node table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopweave.functions.vectors import apply_dropout, dropout_mask


def feature_dropout(
    nodes: DataFrame, rate: float, seed: int = 42, training: bool = True
) -> DataFrame:
    """Add ``kept``, the per-feature dropout mask, and ``dropped``, the vector after dropout.

    The mask is determined by the seed, node id and feature index. When ``training`` is false,
    the mask is all true and the vector is unchanged.
    """
    if not 0 <= rate < 1:
        raise ValueError(f"the dropout rate must lie in [0, 1), not {rate}")
    rate = rate if training else 0.0
    mask_expr = dropout_mask("features", rate, [f"{seed}L", "node_id"])
    with_mask = nodes.selectExpr("*", f"{mask_expr} AS kept")
    return with_mask.selectExpr(
        "*", f"{apply_dropout('features', 'kept', rate)} AS dropped"
    )
