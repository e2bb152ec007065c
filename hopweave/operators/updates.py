"""Validate and upsert node updates: full rows with an ``update_id`` and a ``changed_at`` timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.functions.vectors import is_finite_vector
from hopweave.operators.graph import feature_error_reason


def filter_valid_updates(updates: DataFrame, feature_width: int) -> DataFrame:
    return updates.filter(is_finite_vector("feat", feature_width))


def rejected_updates(updates: DataFrame, feature_width: int) -> DataFrame:
    """Return the updates with invalid features, along with the rejection ``reason``."""
    rejected = updates.filter(f"NOT {is_finite_vector('feat', feature_width)}")
    return rejected.selectExpr(
        "*", f"{feature_error_reason('feat', feature_width)} AS reason"
    )


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update per node by ``changed_at``, breaking ties by highest ``update_id``.

    The ``n_updates`` column is summed if present. This uses an aggregate rather than a window,
    so rows for frequently updated nodes are reduced before the shuffle.
    """
    version_cols = ", ".join(
        name for name in updates.columns if name not in ("node_id", "n_updates")
    )
    count_cols = [name for name in updates.columns if name == "n_updates"]
    latest = updates.groupBy("node_id").agg(
        expr(
            f"max_by(struct({version_cols}), struct(changed_at, update_id)) AS version"
        ),
        *(expr(f"sum({name}) AS {name}") for name in count_cols),
    )
    return latest.select("node_id", "version.*", *count_cols)


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``node_id``, replacing existing nodes and inserting new ones."""
    return target.join(source.select("node_id"), "node_id", "left_anti").unionByName(
        source
    )


def apply_updates(
    nodes: DataFrame, updates: DataFrame, feature_width: int
) -> DataFrame:
    """Merge each node's latest valid update into the node table.

    The result keeps each row's ``update_id`` and ``changed_at``, which are null for rows that were
    never updated. Replaying updates or applying stale ones is therefore a no-op. Only the updated
    nodes are aggregated; the others pass through.
    """
    valid_updates = filter_valid_updates(updates, feature_width)
    updated_ids = valid_updates.select("node_id").distinct()
    existing = nodes.join(updated_ids, "node_id", "left_semi")
    latest = latest_versions(
        existing.unionByName(valid_updates, allowMissingColumns=True)
    )
    unchanged = nodes.join(updated_ids, "node_id", "left_anti")
    return unchanged.unionByName(latest, allowMissingColumns=True)
