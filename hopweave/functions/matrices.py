"""Conversions between Arrow columns of equal-length vectors and NumPy matrices.

Vectors that are only passed between Python stages are packed as ``binary``. Spark copies binary
values in bulk, whereas it converts lists element by element and takes quadratic time on
consecutive null lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BATCH_BYTES = 8 << 20

# Rows at least this wide are gathered as fast from a strided array as from a contiguous one.
_WIDE_ROW_BYTES = 1024


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def from_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix with one row per list."""
    return to_contiguous_array(column).flatten().to_numpy().reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to one list per row, with a nesting level for each additional dimension."""
    column = pa.array(matrix.ravel())
    for width in reversed(matrix.shape[1:]):
        column = pa.ListArray.from_arrays(np.arange(0, len(column) + 1, width), column)
    return column


def from_packed(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Return a read-only matrix view of a column produced by ``to_packed``."""
    packed = to_contiguous_array(column).cast(pa.large_binary())
    _, offset_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(packed) + 1, 8 * packed.offset)
    return np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype).reshape(
        len(packed), -1
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack each row into a single ``binary`` value."""
    matrix = np.ascontiguousarray(matrix)
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * matrix[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def prepare_for_gather(rows: np.ndarray) -> np.ndarray:
    """Make the array contiguous to speed up ``take_rows``, unless each row is already wide and contiguous."""
    return (
        rows
        if rows[:1].nbytes >= _WIDE_ROW_BYTES and rows[0].flags.c_contiguous
        else np.ascontiguousarray(rows)
    )


def take_rows(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``rows[indices]``. ``take`` is faster, but would first copy a non-contiguous array in full."""
    return rows.take(indices, axis=0) if rows.flags.c_contiguous else rows[indices]


def put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``matrix[indices] = rows`` with one bulk copy per row. The matrix must be contiguous."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(
        indices, np.ascontiguousarray(rows, matrix.dtype).view(row_dtype)
    )


def chunks(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``chunk_rows`` rows. The last may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def to_record_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """Split a table into record batches of a few megabytes to return to Spark."""
    return table.to_batches(max(1, len(table) * _BATCH_BYTES // max(1, table.nbytes)))
