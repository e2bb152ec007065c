"""Corpus-wide aggregation over document shingles or windows, without exploding them into rows.

Documents are shuffled once into blocks of bounded size. Each block pre-aggregates its keys and
sends each distinct key once, batched in arrays, to the bucket for its hash range. The bucket merges
the partial aggregates and returns updates only where the global value differs from a block's local
value. Even a hot key found in a third of all documents therefore has just one entry per block, and
keys that occur in a single block, as most do, produce no update.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from hopweave.limits import TASK_BYTES, ceil_div
from hopweave.llm.arrays import (
    run_start_mask,
    flatten_lists,
    hash_range_index,
    lists,
    concat_ranges,
)
from hopweave.llm.documents import document_key
from hopweave.operators.skew import ROW_OVERHEAD_BYTES, join_lookup
from hopweave.sources.storage import checkpoint

# Peak array memory per byte of text in a block, and the per-row overhead added to the text size.
_BYTES_PER_TEXT_BYTE, _ROW_BYTES = 32, 64

# For small inputs, partitions may shrink by up to this factor to use more cores.
_MIN_PARTITION_DIVISOR = 64

# Each block sends a row to every other block and produces a file, so exceed this only when block size requires it.
_BLOCKS_PER_CORE = 2


def estimate_partition_count(
    spark: SparkSession, working_bytes: int, max_per_core: int | None = None
) -> int:
    """Return how many partitions to split ``working_bytes`` into so that each fits the task memory limit.

    Smaller inputs use up to the shuffle partition count, capped at ``max_per_core`` per core.
    """
    limit = TASK_BYTES.of(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if max_per_core:
        n_partitions = min(
            n_partitions, max_per_core * spark.sparkContext.defaultParallelism
        )
    return max(
        ceil_div(working_bytes, limit),
        min(n_partitions, ceil_div(working_bytes * _MIN_PARTITION_DIVISOR, limit)),
        1,
    )


@dataclass(frozen=True)
class Postings:
    """The distinct (document, key) pairs in a block, sorted by document and key."""

    keys: np.ndarray  # distinct hashes in ascending order
    owners: np.ndarray
    places: np.ndarray  # each pair's index into ``keys``

    @classmethod
    def of(cls, hashes: np.ndarray, doc_indices: np.ndarray) -> Postings:
        keys, key_indices = np.unique(hashes, return_inverse=True)
        pairs = np.sort(doc_indices << 32 | key_indices)
        pairs = pairs[run_start_mask(pairs)]
        return cls(keys, pairs >> 32, pairs & 0xFFFFFFFF)

    def holders(self) -> np.ndarray:
        """Return the document frequency of each key within the block."""
        return np.bincount(self.places, minlength=len(self.keys))


@dataclass(frozen=True)
class BlockUpdate:
    """Sparse updates that replace a block's local values with the corpus-wide aggregates."""

    rows: pa.Table

    def applied_to(self, local_values: np.ndarray) -> np.ndarray:
        values = local_values.copy()
        values[flatten_lists(self.rows["places"])[0]] = flatten_lists(
            self.rows["results"]
        )[0]
        return values


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks, each an Arrow table of ``document`` (the key) and ``text``.

    All ``visit`` calls in a query reuse one shuffle of the texts. The input must not change between reads.
    """

    rows: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBlocks:
        spark = docs.sparkSession
        keyed_docs = docs.select(document_key().alias("document"), "text")
        working_bytes = expr(
            f"sum(nvl(octet_length(text), 0) + {_ROW_BYTES}L) * {_BYTES_PER_TEXT_BYTE} AS load"
        )
        is_hot = f"n_rows > 1 AND load > {TASK_BYTES.of(spark)}"
        key_stats = keyed_docs.groupBy("document").agg(
            expr("count(*) AS n_rows"), working_bytes
        )
        ((total_bytes, n_hot_keys),) = key_stats.selectExpr(
            "nvl(sum(load), 0)", f"count_if({is_hot})"
        ).collect()
        if n_hot_keys:
            keyed_docs = _salt_hot_keys(
                keyed_docs,
                checkpoint(key_stats.filter(is_hot).select("document")),
                n_hot_keys,
            )
        n_blocks = estimate_partition_count(spark, total_bytes, _BLOCKS_PER_CORE)
        block_expr = f"pmod(xxhash64(* EXCEPT (text)), {n_blocks}) AS block"
        return cls(keyed_docs.selectExpr("document", "text", block_expr), n_blocks)

    def visit(
        self, func: Callable[..., pa.Table], schema: str, *aggregates: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block and its ``BlockUpdate`` from each aggregate returned by ``tally``."""
        blocks = self.rows.groupBy("block")
        if not aggregates:
            return blocks.applyInArrow(lambda block: func(block), schema)
        aggregate_ids = range(len(aggregates))

        def apply_with_updates(block: pa.Table, rows: pa.Table) -> pa.Table:
            return func(
                block,
                *(
                    BlockUpdate(rows.filter(pc.equal(rows["tally"], i)))
                    for i in aggregate_ids
                ),
            )

        updates = reduce(
            DataFrame.union,
            (aggregates[i].withColumn("tally", lit(i)) for i in aggregate_ids),
        )
        return blocks.cogroup(updates.groupBy("block")).applyInArrow(
            apply_with_updates, schema
        )

    def tally(
        self,
        func: Callable[..., tuple[np.ndarray, np.ndarray]],
        reducer: np.ufunc,
        *aggregates: DataFrame,
        short_keys: bool = False,
    ) -> DataFrame:
        """Aggregate values by key across all blocks, for use in a later ``visit`` call.

        ``func`` is called as in ``visit`` and returns a block's sorted distinct hashes and their
        values. ``short_keys`` shuffles only 32 bits of each hash. About one key in 4,000 then collides
        with another, consistently across blocks, so use it for counts that tolerate overestimates.
        """
        n_buckets = self.n_blocks
        key_type, key_dtype = ("int", np.int32) if short_keys else ("bigint", np.int64)

        def compute_partials(block: pa.Table, *updates: BlockUpdate) -> pa.Table:
            keys, values = func(block, *updates)
            buckets = hash_range_index(keys, n_buckets)
            bucket_starts = np.flatnonzero(run_start_mask(buckets))
            offsets = np.append(bucket_starts, len(keys))
            return pa.table(
                {
                    "bucket": buckets[bucket_starts],
                    "sender": np.full(len(bucket_starts), block["block"][0].as_py()),
                    "first_place": bucket_starts,
                    "keys": lists(offsets, keys.astype(key_dtype)),
                    "own_values": lists(offsets, values),
                }
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            keys, lengths = flatten_lists(partials["keys"])
            values, _ = flatten_lists(partials["own_values"])
            order = np.argsort(keys)
            is_first = run_start_mask(keys[order])
            results = np.empty_like(values)
            results[order] = reducer.reduceat(values[order], np.flatnonzero(is_first))[
                np.cumsum(is_first) - 1
            ]
            changed_indices = np.flatnonzero(results != values)
            offsets = np.append(0, np.searchsorted(changed_indices, np.cumsum(lengths)))
            key_indices = concat_ranges(partials["first_place"].to_numpy(), lengths)[
                changed_indices
            ].astype(np.int32)
            columns = [
                partials["sender"],
                lists(offsets, key_indices),
                lists(offsets, results[changed_indices]),
            ]
            return pa.table(columns, ["block", "places", "results"]).filter(
                np.diff(offsets) > 0
            )

        schema = f"bucket bigint, sender bigint, first_place bigint, keys array<{key_type}>, own_values array<bigint>"
        by_bucket = self.visit(compute_partials, schema, *aggregates).groupBy("bucket")
        return by_bucket.applyInArrow(
            merge_partials, "block bigint, places array<int>, results array<bigint>"
        )


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame, n_hot_keys: int) -> DataFrame:
    """Salt duplicate rows that would overflow a block. Checkpointing keeps each row's ``salt`` stable."""
    flagged = join_lookup(
        df,
        hot_keys.withColumn("is_hot", lit(True)),
        "document",
        n_hot_keys * 2 * ROW_OVERHEAD_BYTES,
        "left",
    )
    salted = checkpoint(
        flagged.filter("is_hot").withColumn("salt", monotonically_increasing_id())
    )
    return salted.unionByName(
        flagged.filter("is_hot IS NULL"), allowMissingColumns=True
    ).drop("is_hot")
