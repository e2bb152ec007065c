"""Row numbers, batches and running sums computed without moving a whole table or group into one task.

Rows are range-partitioned, sorted and checkpointed, which fixes each row's partition and offset even
if an executor is lost. Only the per-partition totals are then accumulated, in a separate small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.skew import repartition_by_keys
from hopweave.sources.storage import checkpoint, checkpoint_with_metrics

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers and return the result with its row count.

    Tied rows get consecutive numbers. An empty ``order_by`` skips the shuffle.
    """
    return _assign_row_numbers(_place(df, order_by), output_col)


def number_scanned_rows(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Like ``number_rows``, but in arbitrary order and without a checkpoint: rows are counted, then rescanned.

    Partition sizes must be stable across scans, as they are for file sources. Otherwise reading the result fails.
    """
    return _assign_row_numbers(_with_partition_offsets(df), output_col)


def assign_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int
) -> tuple[DataFrame, int]:
    """Add ``batch_id`` and ``pos`` for consecutive batches and return the result with its row count."""
    numbered, n_rows = number_rows(df, order_by, "_number")
    return (
        numbered.selectExpr("*", *batch_position_sql("_number", batch_size)).drop(
            "_number"
        ),
        n_rows,
    )


def batch_position_sql(row_number_sql: str, batch_size: int) -> list[str]:
    """Return SQL expressions that derive ``batch_id`` and ``pos`` from a row number."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    return [
        f"({row_number_sql}) DIV {batch_size} AS batch_id",
        f"int(({row_number_sql}) % {batch_size}) AS pos",
    ]


def batch_length_sql(n_rows: int, batch_size: int) -> str:
    """Return a SQL expression for the number of rows in batch ``batch_id``."""
    return f"int(least({batch_size}, {n_rows} - batch_id * {batch_size}))"


def prefix_sums(
    df: DataFrame, order_by: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer SQL expression in ``exprs``."""
    partitioned = _place(df, order_by)
    offsets, _ = _compute_range_offsets(partitioned, exprs)
    joined = partitioned.join(offsets, "_range").selectExpr(
        "*", *(f"bigint({exprs[name]}) AS {name}" for name in exprs)
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the prefix sums of one partition, which holds a single sorted range."""
        running_sums = {}
        for batch in filter(len, batches):
            for name in exprs:
                sums = np.cumsum(
                    np.append(
                        running_sums.get(name, batch[f"_before_{name}"][0].as_py()),
                        batch[name],
                    )
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(sums[:-1])
                )
                running_sums[name] = sums[-1]
            yield batch

    return joined.mapInArrow(accumulate, joined.schema.toNullable()).select(
        *df.columns, *exprs
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum, grouped by ``keys``, for each named non-null SQL expression in ``exprs``.

    ``<name>_total`` holds the sum over the whole group. A large group spans many range partitions.
    If ``n_tasks`` is omitted, the session determines the partition count.
    """
    partitioned = _place(df, [*keys, *order_by], n_tasks)
    group_window = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.expr(f"sum({expr}) AS _{name}") for name, expr in exprs.items()))
        .selectExpr(
            *keys,
            "_range",
            *(
                f"coalesce(sum(_{name}) OVER ({preceding_window}), 0) AS _before_{name}"
                for name in exprs
            ),
            *(f"sum(_{name}) OVER ({group_window}) AS {name}_total" for name in exprs),
        )
    )
    local_window = f"{group_window}, _range ORDER BY _place ROWS UNBOUNDED PRECEDING"
    partitioned, offsets = (
        repartition_by_keys(side, n_tasks, *keys, "_range")
        for side in (partitioned, offsets)
    )
    return partitioned.join(offsets.hint("merge"), [*keys, "_range"]).selectExpr(
        *df.columns,
        *(
            f"_before_{name} + sum({expr}) OVER ({local_window}) AS {name}"
            for name, expr in exprs.items()
        ),
        *(f"{name}_total" for name in exprs),
    )


def _place(
    df: DataFrame, order_by: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    if order_by:
        # Break ties by input partition id, so rows with equal sort keys can also span ranges.
        df = (
            df.selectExpr("*", "spark_partition_id() AS _origin")
            .repartitionByRange(*([n_tasks] if n_tasks else []), *order_by, "_origin")
            .sortWithinPartitions(*order_by)
            .drop("_origin")
        )
    return checkpoint(_with_partition_offsets(df), free_shuffles=True)


def _with_partition_offsets(df: DataFrame) -> DataFrame:
    offset_sql = f"monotonically_increasing_id() & {2**_ROW_OFFSET_BITS - 1} AS _place"
    return df.selectExpr("*", "spark_partition_id() AS _range", offset_sql)


def _assign_row_numbers(
    partitioned: DataFrame, output_col: str
) -> tuple[DataFrame, int]:
    offsets, totals = _compute_range_offsets(partitioned, {"count": "1"})
    row_number = "if(_place < _own_count, _before_count + _place, raise_error('the rows changed while being numbered'))"
    numbered = partitioned.join(offsets, "_range", "left").selectExpr(
        "*", f"{row_number} AS {output_col}"
    )
    return numbered.drop("_place", *offsets.columns), totals["count"]


def _compute_range_offsets(
    partitioned: DataFrame, exprs: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return a table of each expression's sum within and before each range, along with the grand totals.

    The table is safe to broadcast: a few numbers per partition is less than Spark's own scheduling metadata.
    """
    range_sums = partitioned.groupBy("_range").agg(
        *(F.expr(f"sum({exprs[name]}) AS _own_{name}") for name in exprs)
    )
    # All ranges form one small window. The always-true key avoids Spark's unpartitioned window warning.
    window = "PARTITION BY _range >= 0 ORDER BY _range"
    offset_exprs = (
        f"sum(_own_{name}) OVER ({window}) - _own_{name} AS _before_{name}"
        for name in exprs
    )
    total_exprs = {name: f"nvl(sum(_own_{name}), 0)" for name in exprs}
    offsets, totals = checkpoint_with_metrics(
        range_sums.coalesce(1).selectExpr("*", *offset_exprs), **total_exprs
    )
    return offsets.hint("broadcast"), totals
