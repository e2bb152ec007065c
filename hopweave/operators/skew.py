"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr

from hopweave.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from hopweave.sources.storage import checkpoint, checkpoint_by, checkpoint_with_count

# Per-row overhead in a join's hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48

# Expected number of sampled rows for a key at the hot-key threshold. This sets the sampling rate.
_SAMPLES_AT_THRESHOLD = 200

# Maximum number of hot keys to broadcast, hottest first. Each remaining key has under a millionth
# of the rows, so the rest of the list can be shuffle-joined.
_MAX_BROADCAST_KEYS = 1_000_000


def fits_broadcast(table: DataFrame, max_bytes: int) -> bool:
    return max_bytes <= BROADCAST_BYTES.of(table.sparkSession)


def with_join_hint(table: DataFrame, max_bytes: int) -> DataFrame:
    """Add a join hint based on an upper bound on the table size: broadcast if small, else sort-merge.

    An explicit hint is needed because Spark underestimates the output size of ``explode`` and Python UDFs.
    """
    return table.hint("broadcast" if fits_broadcast(table, max_bytes) else "merge")


def stored_for_joins(
    table: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Checkpoint a table for repeated joins on ``keys``, so each join shuffles only the other side."""
    checkpointed = (
        checkpoint(table)
        if fits_broadcast(table, max_bytes)
        else checkpoint_by(table, keys)
    )
    return with_join_hint(checkpointed, max_bytes)


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, max_bytes: int, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of at most ``max_bytes`` with no hot keys."""
    if fits_broadcast(table, max_bytes):
        return df.join(table.hint("broadcast"), key, how)
    return HotKeys.find(df, key).join(df, table, key, how)


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run an inner shuffle join where either side may be skewed, salting the side on which a key is hot."""
    hot_left = HotKeys.find(left, key)
    hot_right = HotKeys.find(right, key)
    (left_rest, left_matches), (right_rest, right_skewed) = (
        hot_right.divide(side, key) for side in (left, right)
    )
    joined = hot_left.join(left_rest, right_rest, key, "inner")
    return joined.unionByName(hot_right.join(right_skewed, left_matches, key, "inner"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_by_keys(
    df: DataFrame, n_partitions: int | None, *keys: str
) -> DataFrame:
    """Set the partition count for the next join or aggregation on ``keys``; ``None`` uses the session default."""
    return df.repartition(n_partitions, *keys) if n_partitions else df


def repeat_rows(df: DataFrame, column: str, max_count: int) -> DataFrame:
    """Repeat each row by the positive count in ``column``, replacing the count with a zero-based index.

    Counts too large for one task are split into ranges and repartitioned before being exploded.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    if max_count <= threshold:
        return df.withColumn(column, expr(f"explode(sequence(0L, {column} - 1))"))
    range_expr = f"first -> named_struct('first', first, 'last', least(first + {threshold}, {column}) - 1)"
    return repeat_rows(df.filter(f"{column} <= {threshold}"), column, threshold).union(
        df.filter(f"{column} > {threshold}")
        .withColumn(
            column,
            expr(
                f"explode(transform(sequence(0L, {column} - 1, {threshold}), {range_expr}))"
            ),
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(column, expr(f"explode(sequence({column}.first, {column}.last))"))
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each.

    The set of keys affects only a job's load balancing, never its result.
    """

    table: DataFrame | None = None
    overflow: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Estimate the hot keys in ``columns`` from a sample, which is used only for this estimate."""
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        samples_per_bucket = min(threshold, _SAMPLES_AT_THRESHOLD)
        hot_keys, n_hot_keys = checkpoint_with_count(
            df.sample(fraction=samples_per_bucket / threshold, seed=0)
            .selectExpr(f"explode(array({', '.join(columns)})) AS _hot_key")
            .groupBy("_hot_key")
            .agg(expr(f"ceil(count(_hot_key) / {samples_per_bucket}) AS _n_pieces"))
            .filter("_n_pieces > 1")
        )
        if n_hot_keys <= _MAX_BROADCAST_KEYS:
            return cls(hot_keys if n_hot_keys else None)
        top_keys = checkpoint(
            hot_keys.orderBy(desc("_n_pieces")).limit(_MAX_BROADCAST_KEYS)
        )
        return cls(
            top_keys,
            checkpoint(
                hot_keys.join(top_keys.hint("broadcast"), "_hot_key", "left_anti")
            ),
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def with_piece(self, df: DataFrame, key: str, salt: str) -> DataFrame:
        """Add the salt bucket ``piece``: the integer ``salt`` modulo the bucket count for hot keys, else 0."""
        with_counts = self._with_piece_count(df, key)
        return with_counts.selectExpr("*", f"pmod({salt}, _n_pieces) AS piece").drop(
            "_n_pieces"
        )

    def divide(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        with_counts = self._with_piece_count(df, key)
        regular_df = with_counts.filter("_n_pieces = 1")
        hot_df = with_counts.filter("_n_pieces > 1")
        return regular_df.drop("_n_pieces"), hot_df.drop("_n_pieces")

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        key: str,
        how: str,
        salt_by: Sequence[str] = ("*",),
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Run a salted shuffle join against a table with few rows per key, replicated per salt bucket.

        The salt is hashed from the ``salt_by`` columns and the input partition id, so even identical
        rows are spread across buckets. Rows with a null key match nothing and are spread over all tasks.
        """
        salt = f"xxhash64(xxhash64({', '.join(salt_by)}), spark_partition_id())"
        salted = self._with_piece_count(df, key).selectExpr(
            "*", f"pmod({salt}, if({key} IS NULL, {2**31}, _n_pieces)) AS _piece"
        )
        replicated = self._with_piece_count(table, key).selectExpr(
            "*", "explode(sequence(0L, _n_pieces - 1)) AS _piece"
        )
        salted, replicated = (
            repartition_by_keys(side, n_partitions, key, "_piece")
            for side in (salted, replicated)
        )
        return salted.join(replicated.hint("merge"), [key, "_piece"], how).drop(
            "_n_pieces", "_piece"
        )

    def _with_piece_count(self, df: DataFrame, key: str) -> DataFrame:
        if not self:
            return df.selectExpr("*", "1L AS _n_pieces")
        df = df.join(self.table.toDF(key, "_n_pieces").hint("broadcast"), key, "left")
        if self.overflow is not None:
            # Salt rows that need no overflow lookup by partition id, so they avoid skew and match nothing.
            is_resolved = f"_n_pieces IS NOT NULL OR {key} IS NULL"
            overflow_keys = self.overflow.selectExpr(
                f"_hot_key AS {key}", "-1 AS _lane", "_n_pieces AS _n_other"
            )
            df = (
                df.selectExpr(
                    "*", f"if({is_resolved}, spark_partition_id(), -1) AS _lane"
                )
                .join(overflow_keys.hint("merge"), [key, "_lane"], "left")
                .withColumn("_n_pieces", coalesce("_n_pieces", "_n_other"))
                .drop("_lane", "_n_other")
            )
        return df.fillna(1, "_n_pieces")
