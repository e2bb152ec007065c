"""Broadcast model weights to tasks and aggregate their gradient vectors back to the driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from hopweave.functions.matrices import from_packed, to_packed
from hopweave.limits import BROADCAST_BYTES, ceil_div
from hopweave.model.network import Network

VECTOR_SCHEMA = "number bigint, vector binary"

# PySpark automatically broadcasts task closures of 1 MiB or more, and the caller cannot destroy that broadcast.
_INLINE_BYTES = 960 << 10


class BroadcastNetwork:
    """A broadcast network. Its size depends on the architecture, not on the data."""

    def __init__(self, spark: SparkSession, network: Network):
        self.architecture = network.architecture
        self.dtype = network.values.dtype
        self._values = spark.sparkContext.broadcast(network.values)

    def get(self) -> Network:
        return Network(self.architecture, self._values.value)

    def __enter__(self) -> BroadcastNetwork:
        return self

    def __exit__(self, *_: object) -> None:
        self._values.destroy()


class BroadcastFunction:
    """A broadcast function for a series of short jobs.

    Its code and data are pickled once rather than per job, and reused workers cache the unpickled function.
    """

    def __init__(self, spark: SparkSession, function: Callable):
        self._context = spark.sparkContext
        self._function = self._context.broadcast(_CloudpickleWrapper(function))

    @contextmanager
    def given(self, *args: object) -> Iterator[Callable]:
        """Yield a task function with the picklable ``args`` bound as its leading arguments.

        The function is only valid inside the ``with`` block.
        """
        function = self._function
        pickled_args = pickle.dumps(args)
        if len(pickled_args) <= _INLINE_BYTES:
            yield lambda rows: function.value(*pickle.loads(pickled_args), rows)
            return
        broadcast_args = self._context.broadcast(pickled_args)
        try:
            yield lambda rows: function.value(*pickle.loads(broadcast_args.value), rows)
        finally:
            broadcast_args.destroy()

    def __enter__(self) -> BroadcastFunction:
        return self

    def __exit__(self, *_: object) -> None:
        self._function.destroy()


class _CloudpickleWrapper:
    """Unpickles to the wrapped value. A plain broadcast would pickle functions by reference, not by value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def make_vector_row(index: int, vector: np.ndarray) -> pa.Table:
    return pa.table({"number": np.int64([index]), "vector": to_packed(vector[None])})


def sum_vector_groups(
    vectors: DataFrame | RDD, group_size: int, dtype: np.dtype
) -> DataFrame | RDD:
    """Sum each group of ``group_size`` consecutively indexed vectors on the executors."""
    if isinstance(vectors, RDD):
        n_tasks = ceil_div(vectors.getNumPartitions(), group_size)
        return vectors.groupBy(lambda pair: pair[0] // group_size, n_tasks).mapValues(
            _sum_pairs_in_order
        )

    def sum_group(group: pa.Table) -> pa.Table:
        return make_vector_row(group["group"][0].as_py(), _total(group, dtype))

    grouped = vectors.selectExpr("*", f"number DIV {group_size} AS group").groupBy(
        "group"
    )
    return grouped.applyInArrow(sum_group, VECTOR_SCHEMA)


def sum_vectors(
    vectors: DataFrame | RDD,
    n_vectors: int,
    length: int,
    dtype: np.dtype,
    spark: SparkSession | None = None,
) -> np.ndarray:
    """Sum vectors whose indices are below ``n_vectors``. The result is bitwise reproducible across runs.

    ``vectors`` is a DataFrame with ``VECTOR_SCHEMA`` or an RDD of (index, vector) pairs from the session
    ``spark``. An RDD avoids query planning, which suits many short jobs.
    A tree reduction runs until the partial sums are small enough to collect.
    """
    max_bytes = BROADCAST_BYTES.of(spark or vectors.sparkSession)
    group_size = max(4, max_bytes // (length * np.dtype(dtype).itemsize))
    while n_vectors > group_size:
        vectors = sum_vector_groups(vectors, group_size, dtype)
        n_vectors = ceil_div(n_vectors, group_size)
    if isinstance(vectors, RDD):
        return _sum_pairs_in_order(vectors.collect() or [(0, np.zeros(length, dtype))])
    partial_sums = vectors.toArrow()
    return _total(partial_sums, dtype) if len(partial_sums) else np.zeros(length, dtype)


def _sum_pairs_in_order(pairs: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return reduce(
        np.add, (vector for _, vector in sorted(pairs, key=lambda pair: pair[0]))
    )


def _total(vectors: pa.Table, dtype: np.dtype) -> np.ndarray:
    return from_packed(vectors.sort_by("number")["vector"], dtype).sum(axis=0)
