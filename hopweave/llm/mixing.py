"""Mix sources to target weights using balanced sampling.

If a source's target is 1.3 times its size, each document is included once, plus a second time with
probability 0.3. With independent sampling, a few long documents could push the total off target.
The cube method (``cube``) instead matches each source's target word and document counts.

Each source is hash-partitioned into cells of bounded size. The flight phase runs independently per
cell and leaves a few documents undecided. These are merged into progressively fewer cells, and the
landing phase runs on the source's final cell (Chauvet, 2009). Only ids and sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, least, lit, pmod, when

from hopweave.limits import ceil_div
from hopweave.llm.cube import LANDING_SIZE, run_flight_phase, run_landing_phase
from hopweave.llm.documents import document_key, join_document_results
from hopweave.llm.words import Words, apply_text_udf
from hopweave.operators.ordering import number_rows
from hopweave.operators.skew import ROW_OVERHEAD_BYTES, join_lookup, repeat_rows
from hopweave.sources.storage import checkpoint, checkpoint_with_metrics

# Null-safe join key for the source column.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"


@dataclass(frozen=True)
class MixSettings:
    """Output size and sampling parameters for a mix."""

    share: float = 1.0  # target word count as a fraction of the corpus word count
    max_repeats: int = 3  # maximum upsampling factor for any source or document
    seed: int = 42
    cell_documents: int = 4096

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_repeats < 1
            or self.cell_documents < 2 * LANDING_SIZE
        ):
            raise ValueError(f"these settings allow no mix: {self}")


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each document's copy count so that source word counts are proportional to their weights.

    ``weights`` has columns ``source`` and ``weight``; sources missing from it are excluded. Each target
    is capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.
    Returns one row per input row with ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the
    source's ``target``, ``copies``, ``taken`` (sampled words) and the ``document`` key. The result is
    deterministic for given rows and settings, regardless of row order or partitioning.

    Null or empty texts have size 0, and long texts are not truncated. A null source is treated as its
    own source. Rows with null ids, equal sizes or duplicates are sampled individually like any other
    row. Empty input produces an empty result. Other columns are ignored.
    """
    word_count = apply_text_udf(
        lambda texts: pa.array(Words.of(texts).counts), "bigint"
    )
    doc_sizes = docs.select(
        document_key("source").alias("document"), "source", word_count.alias("size")
    )
    row_counts = doc_sizes.groupBy(doc_sizes.columns).agg(expr("count(*) AS n_rows"))
    distinct_docs, max_counts = checkpoint_with_metrics(
        row_counts, n_rows="nvl(max(n_rows), 0)"
    )
    sources, source_stats = checkpoint_with_metrics(
        _aggregate_source_sizes(distinct_docs, weights, settings),
        n_words="sum(source_size)",
        n_cells="max(n_cells)",
        n_bytes=f"sum({2 * ROW_OVERHEAD_BYTES} + 2 * octet_length(source_key))",
    )
    targets = _with_targets(
        sources, settings.share * (source_stats["n_words"] or 0), settings.max_repeats
    )
    rate_sql = (
        f"least(coalesce(try_divide(target, source_size), 0), {settings.max_repeats})"
    )
    joined = join_lookup(
        distinct_docs.selectExpr("*", _SOURCE_KEY),
        targets,
        "source_key",
        source_stats["n_bytes"] or 0,
    )
    units = (
        repeat_rows(
            joined.selectExpr("*", "n_rows AS repeat", f"{rate_sql} AS rate"),
            "repeat",
            max_counts["n_rows"],
        )
        .selectExpr(
            "*",
            f"xxhash64({settings.seed}, document, repeat) AS draw",
            "rate - floor(rate) AS chance",
        )
        .drop("source_key", "n_rows", "repeat")
    )
    return _draw(units, source_stats["n_cells"] or 1, settings).selectExpr(
        "document.doc_id",
        *("source", "size", "source_size", "target"),
        "floor(rate) + bigint(chance) AS copies",
        "copies * size AS taken",
        "document",
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate documents according to ``plan_mix``, adding a zero-based ``copy`` index.

    All other columns pass through. Rows with the same id, source and text are replicated from a
    single representative row.
    """
    plan = plan_mix(docs, weights, settings).filter("copies > 0")
    aggregated = plan.groupBy("document").agg(expr("sum(copies) AS copy"))
    copy_counts, max_counts = checkpoint_with_metrics(
        aggregated, copies="nvl(max(copy), 0)"
    )
    return repeat_rows(
        join_document_results(docs, copy_counts, document_key("source")),
        "copy",
        max_counts["copies"],
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.selectExpr("source IS NULL AS is_null", "source").distinct()
    numbered, _ = number_rows(checkpoint(sources), ["is_null", "source"], "number")
    weight = lit([float(value) for value in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _aggregate_source_sizes(
    distinct_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    doc_sizes = distinct_docs.selectExpr(_SOURCE_KEY, "size", "n_rows")
    return (
        doc_sizes.unionByName(
            weights.selectExpr(_SOURCE_KEY, "double(weight) AS weight"),
            allowMissingColumns=True,
        )
        .groupBy("source_key")
        .agg(
            expr("sum(size * n_rows) AS source_size"),
            expr(f"ceil(sum(n_rows) / {settings.cell_documents}) AS n_cells"),
            expr("greatest(max(weight), 0) AS weight"),
        )
        .filter("n_cells > 0")
    )


def _with_targets(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Compute ``target`` by water-filling: uncapped sources share the remaining budget by weight."""
    max_words = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        agg_exprs = F.sum(when(is_capped, max_words)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        next_estimate = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = next_estimate


def _draw(units: DataFrame, max_cells: int, settings: MixSettings) -> DataFrame:
    """Round each sampling unit's inclusion probability (``chance``) to 0 or 1 with the cube method."""
    merge_factor = settings.cell_documents // LANDING_SIZE
    decided_dfs = []
    while True:
        cells = units.withColumn("cell", pmod("draw", "n_cells"))
        units = cells.groupBy("source", "cell").applyInArrow(
            _balance_cell, cells.schema
        )
        if max_cells == 1:
            return reduce(DataFrame.unionByName, decided_dfs, units)
        units = checkpoint(units)
        decided_dfs.append(units.filter("chance IN (0, 1)"))
        units = units.filter("chance NOT IN (0, 1)").withColumn(
            "n_cells", ceil(col("n_cells") / merge_factor)
        )
        max_cells = ceil_div(max_cells, merge_factor)


def _balance_cell(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("draw")
    rng = np.random.default_rng(cell["draw"].to_numpy().view(np.uint64).sum())
    sizes = cell["size"].to_numpy()
    probabilities = run_flight_phase(cell["chance"].to_numpy(), sizes, rng)
    if cell["n_cells"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, sizes, rng)
    return cell.set_column(
        cell.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )
