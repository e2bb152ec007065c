"""Sharded datasets: tables with ``shard_id``, ``batch_id`` and ``pos`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hopweave.columns import MASKS
from hopweave.functions.matrices import to_contiguous_array, from_lists, to_lists
from hopweave.operators.ordering import batch_position_sql, number_scanned_rows
from hopweave.sources.csv_export import column_name, column_names
from hopweave.sources.tables import read_table, write_table

POSITION_COLUMNS = ("shard_id", "batch_id", "pos")
_BATCH_KEY = POSITION_COLUMNS[:2]


def assign_shards(
    df: DataFrame, n_shards: int = 3, batch_size: int = 1024
) -> DataFrame:
    """Assign rows to shards round-robin and split each shard into batches.

    Shard sizes differ by at most one row. No data is shuffled or copied, and every task contributes to
    every shard, so the shard count does not limit parallelism. The input is scanned twice, first only
    to count rows; checkpoint it beforehand if it is the output of a shuffle.
    """
    if n_shards < 1:
        raise ValueError(f"the number of shards must be positive, not {n_shards}")
    numbered, _ = number_scanned_rows(df, "_number")
    position_exprs = batch_position_sql(f"_number DIV {n_shards}", batch_size)
    return numbered.selectExpr(
        f"int(_number % {n_shards}) AS shard_id", *position_exprs, "* EXCEPT (_number)"
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int = 3, batch_size: int = 1024
) -> DataFrame:
    """Overwrite the dataset at ``path``, partitioned by shard, then read it back and return it."""
    return write_table(assign_shards(df, n_shards, batch_size), path, ["shard_id"])


def read_shards(
    spark: SparkSession, path: str, shard_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all shards, or only ``shard_ids`` using partition pruning."""
    df = read_table(spark, path)
    return df if shard_ids is None else df.filter(col("shard_id").isin(list(shard_ids)))


def rebatch(sharded: DataFrame, batch_size: int, new_batch_size: int) -> DataFrame:
    """Add ``new_batch_id`` and ``new_pos``. Rows keep their shard and their order within it."""
    if new_batch_size < 1:
        raise ValueError(f"the new batch size must be positive, not {new_batch_size}")
    row_index = f"(batch_id * {batch_size} + pos)"
    return sharded.selectExpr(
        "*",
        f"{row_index} DIV {new_batch_size} AS new_batch_id",
        f"{row_index} % {new_batch_size} AS new_pos",
    )


def pack_batches(
    df: DataFrame, keys: Sequence[str], vector_cols: Mapping[str, str]
) -> DataFrame:
    """Aggregate each batch into one row with ``n_rows`` and arrays of column values ordered by ``pos``.

    ``vector_cols`` maps output names to input columns. Nulls are preserved, so the arrays stay aligned.
    """
    entry_expr = f"struct(pos, {', '.join(vector_cols.values())})"
    return (
        df.groupBy(*keys)
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS entries"))
        .selectExpr(
            *keys,
            "size(entries) AS n_rows",
            *(f"entries.{column} AS {name}" for name, column in vector_cols.items()),
        )
    )


def take_batches(
    sharded: DataFrame, n_batches: int, vector_cols: Mapping[str, str]
) -> DataFrame:
    """Pack the first ``n_batches`` batches by ``batch_id``, then ``shard_id``. The scan skips later ones."""
    packed = pack_batches(
        sharded.filter(f"batch_id < {n_batches}"), _BATCH_KEY, vector_cols
    )
    return packed.orderBy("batch_id", "shard_id").limit(n_batches)


def to_column_vectors(sharded_nodes: DataFrame) -> DataFrame:
    """Transpose each batch of nodes into one vector per column of the CSV layout.

    Feature vectors are stored in ``floats``. The id, label and mask vectors are stored in ``integers``
    so that ids do not lose precision.
    """
    schema = (
        "shard_id int, batch_id bigint, col_index int, col_name string, "
        "integers array<bigint>, floats array<float>"
    )
    return sharded_nodes.groupBy(*_BATCH_KEY).applyInArrow(_transpose_batch, schema)


def control_totals(vectors: DataFrame, n_features: int) -> DataFrame:
    """Compute the count, null count, range and sum of absolute values per ``to_column_vectors`` column."""
    all_columns = vectors.sparkSession.range(
        0, len(column_names(n_features)), 1, 1
    ).selectExpr(
        "int(id) AS col_index", f"{column_name('int(id)', n_features)} AS col_name"
    )
    values_expr = "nvl(CAST(integers AS array<double>), CAST(floats AS array<double>))"
    totals = (
        vectors.selectExpr("col_index", f"explode({values_expr}) AS entry")
        .groupBy("col_index")
        .agg(
            expr("count(*) AS n_values"),
            expr("count_if(entry IS NULL) AS n_null"),
            expr("min(entry) AS min_value"),
            expr("max(entry) AS max_value"),
            expr("sum(abs(entry)) AS abs_sum"),
        )
    )
    return all_columns.join(totals, "col_index", "left").fillna(
        0, ["n_values", "n_null"]
    )


def _transpose_batch(batch: pa.Table) -> pa.Table:
    batch = batch.sort_by("pos")
    floats = to_lists(from_lists(batch["features"]).T)
    int_arrays = [
        to_contiguous_array(batch[name]).cast(pa.int64())
        for name in ("node_id", "label", *MASKS)
    ]
    integers = pa.ListArray.from_arrays(
        np.arange(len(int_arrays) + 1) * len(batch), pa.concat_arrays(int_arrays)
    )
    null_integers = pa.nulls(len(floats), integers.type)
    null_floats = pa.nulls(len(integers), floats.type)
    names = column_names(len(floats))
    return pa.table(
        {
            **{key: pa.repeat(batch[key][0], len(names)) for key in _BATCH_KEY},
            "col_index": np.arange(len(names), dtype=np.int32),
            "col_name": names,
            "integers": pa.concat_arrays([integers[:1], null_integers, integers[1:]]),
            "floats": pa.concat_arrays([null_floats[:1], floats, null_floats[1:]]),
        }
    )
