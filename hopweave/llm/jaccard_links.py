"""Find links between the profiles of the grouped prefix join, one bounded tile pair at a time.

Each prefix shingle is assigned to a *cell*, keyed by the minimum ID of the groups that contain it. A
group is routed once to each of its cells, where group pairs are filtered on their prefixes alone.
Groups that still have a candidate pair are expanded, and their members are verified on their full
shingle sets. Pairs are materialized only inside tasks, which return link counts and a spanning
forest. A skewed cell is split into tiles, and each task processes one pair of tiles.

A cluster of near-duplicates has quadratically many links, but only a few are needed to connect it. So
when only connected components are required, all members of a skewed cell are first compared with a
one-tile sample. Those that end up in the cell's largest component are marked *settled*, and further
comparisons between them are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first, lit

from hopweave.llm.jaccard_cells import filter_groups, verify_members
from hopweave.operators.components import component_labels
from hopweave.operators.skew import ROW_OVERHEAD_BYTES, join_lookup
from hopweave.sources.storage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# Tile capacity in shingles. Each member adds a fixed overhead, which also bounds the number of pairs.
_TILE_SHINGLES = 1 << 19
_MEMBER_SHINGLES = 1 << 10

LOOKUP_ROW_BYTES = ROW_OVERHEAD_BYTES + 24


@dataclass(frozen=True)
class LinkSearch:
    """Jaccard similarity search over stored profiles.

    Results have one row per tile pair and linked ``profile``, with ``n_links``, the number of links to
    documents found in that tile pair, and a ``partner`` in the same connected component.
    """

    profiles: DataFrame
    n_postings: int  # the total length of the profiles' prefixes
    threshold: Fraction

    def all_links(self) -> DataFrame:
        """Find all links, counting each exactly once."""
        return self._remaining_links(self._routes(), None)

    def connecting_links(self) -> DataFrame:
        """Find a subset of links that yields the same connected components as the full set."""
        routes = checkpoint(self._routes())
        n_tiles = expr(f"ceil(sum(load) / {_TILE_SHINGLES}) AS n_shares")
        skewed_cells, n_skewed = checkpoint_with_count(
            routes.groupBy("cell").agg(n_tiles).filter("n_shares > 1")
        )
        if not n_skewed:
            return self._remaining_links(routes, None)

        members = checkpoint(
            self._members(
                join_lookup(routes, skewed_cells, "cell", n_skewed * LOOKUP_ROW_BYTES)
            )
        )
        sample_links = self._verified(
            members.selectExpr("*", "pmod(xxhash64(profile), n_shares) > 0 AS settled")
        )
        labels = component_labels(sample_links, "profile", "partner").withColumnRenamed(
            "node_id", "profile"
        )
        labelled = checkpoint(
            members.drop("own").join(labels.hint("merge"), "profile", "left")
        )
        component_sizes = (
            labelled.filter("component IS NOT NULL")
            .groupBy("cell", "component")
            .count()
        )
        largest = component_sizes.groupBy("cell").agg(
            expr("max(struct(count, component)).component AS largest")
        )
        settled_flags = join_lookup(
            labelled, largest, "cell", n_skewed * LOOKUP_ROW_BYTES, "left"
        ).selectExpr(
            "cell",
            "group_id",
            "profile",
            "coalesce(component = largest, false) AS settled",
        )
        return sample_links.union(
            self._remaining_links(routes, checkpoint(settled_flags))
        )

    def _remaining_links(
        self, routes: DataFrame, settled_flags: DataFrame | None
    ) -> DataFrame:
        """Find all links except those whose members are both settled in the pair's cell."""

        def add_settled_flag(df: DataFrame, unit: str) -> DataFrame:
            if settled_flags is None:
                return df.withColumn("settled", lit(False))
            unit_flags = settled_flags.groupBy("cell", unit).agg(
                expr("bool_and(settled) AS settled")
            )
            return df.join(unit_flags.hint("merge"), ["cell", unit], "left").fillna(
                False, "settled"
            )

        candidate_groups = self._filtered(add_settled_flag(routes, "group_id"))
        return self._verified(
            add_settled_flag(self._members(candidate_groups), "profile")
        )

    def _groups(self) -> DataFrame:
        common_columns = (first(name).alias(name) for name in ("n_shingles", "prefix"))
        load = expr(f"sum({_tile_load_sql('size(shared)')}) AS load")
        return self.profiles.groupBy("group_id").agg(
            *common_columns, expr("count(*) AS n_members"), load
        )

    def _routes(self) -> DataFrame:
        """Map each group to its cells, with ``own`` listing its prefix shingles assigned to that cell."""
        postings = self._groups().selectExpr(
            "group_id",
            "n_members",
            "load",
            "size(prefix) AS weight",
            "explode(prefix) AS shingle",
        )
        shingle_cells = (
            postings.groupBy("shingle")
            .agg(expr("min(group_id) AS cell"), expr("sum(n_members) AS n_holders"))
            .filter("n_holders > 1")
        )
        routed = join_lookup(
            postings, shingle_cells, "shingle", self.n_postings // 2 * LOOKUP_ROW_BYTES
        )
        return routed.groupBy("cell", "group_id", "load", "weight").agg(
            expr("collect_list(shingle) AS own")
        )

    def _filtered(self, routes: DataFrame) -> DataFrame:
        """Keep only the routes where the group has a candidate pair to verify."""
        threshold = self.threshold
        schema = routes.select("cell", "group_id", "own").schema
        tile_pairs = _in_tile_pairs(routes, "group_id").join(
            self._groups().hint("merge"), "group_id"
        )
        filtered = tile_pairs.groupBy("cell", "tiles").applyInArrow(
            lambda rows: filter_groups(rows, threshold), schema
        )
        return filtered.dropDuplicates(["cell", "group_id"])

    def _members(self, routes: DataFrame) -> DataFrame:
        """Expand each group route into one route per member profile."""
        size_sql = f"sum({2 * LOOKUP_ROW_BYTES} + 8L * size(own))"
        routes, metrics = checkpoint_with_metrics(
            routes.drop("load", "weight"), n_bytes=size_sql
        )
        members = self.profiles.selectExpr(
            "group_id", "profile", "size(shared) AS weight"
        )
        return join_lookup(members, routes, "group_id", metrics["n_bytes"] or 0)

    def _verified(self, members: DataFrame) -> DataFrame:
        threshold = self.threshold
        schema = "profile bigint, partner bigint, n_links bigint"
        tile_pairs = _in_tile_pairs(members, "profile").join(
            self.profiles.hint("merge"), "profile"
        )
        links = tile_pairs.groupBy("cell", "tiles").applyInArrow(
            lambda rows: verify_members(rows, threshold), schema
        )
        return checkpoint(links, free_shuffles=True)


def _in_tile_pairs(routes: DataFrame, unit: str) -> DataFrame:
    """Assign each unit in a cell to a ``tile`` and emit one row per tile pair (``tiles``) that includes it.

    Open (unsettled) units go in the first tiles and settled units in the rest. Settled tiles are never
    paired with each other.
    """

    def tile_count_sql(condition: str) -> str:
        return f"ceil(sum(if({condition}, {_tile_load_sql('weight')}, 0)) / {_TILE_SHINGLES})"

    routes = checkpoint(routes)
    counts = expr(f"{tile_count_sql('NOT settled')} AS n_open"), expr(
        f"{tile_count_sql('settled')} AS n_settled"
    )
    tiled, n_tiled = checkpoint_with_count(
        routes.groupBy("cell").agg(*counts).filter("n_open > 1 OR n_settled > 0")
    )
    return (
        join_lookup(routes, tiled, "cell", n_tiled * LOOKUP_ROW_BYTES, "left")
        .fillna({"n_open": 1, "n_settled": 0})
        .filter("n_open > 0")
        .selectExpr(
            "*",
            f"if(settled, n_open + pmod({unit}, n_settled), pmod({unit}, n_open)) AS tile",
            "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1)) AS other",
        )
        .selectExpr(
            *("cell", unit, "own", "tile"),
            "shiftleft(least(tile, other), 32) + greatest(tile, other) AS tiles",
            "tile = other AS diagonal",
        )
    )


def _tile_load_sql(n_shingles: str) -> str:
    """Return SQL for a unit's tile load, capped so that even the longest text counts as one tile."""
    return f"least({n_shingles} + {_MEMBER_SHINGLES}, {_TILE_SHINGLES})"
