"""NumPy and Arrow helpers for segmented arrays, such as the words of each text in a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hopweave.functions.matrices import to_contiguous_array
from hopweave.functions.randomness import random_uint64


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers without collisions."""
    return random_uint64(values, np.ones(1, np.int64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each hash to one of ``n_ranges`` equal-width, ascending ranges."""
    return ((hashes >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of non-negative integers, nearly as fast as a plain sort.

    Each value's high bits and index are packed into a 64-bit sort key. The few values that differ
    only in their truncated low bits are then reordered by an adaptive stable sort.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    sort_keys = values.astype(np.uint64)
    sort_keys >>= truncated_bits
    sort_keys <<= index_bits
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    order = sort_keys.view(np.int64) & ((1 << index_bits) - 1)
    if truncated_bits:
        sort_keys >>= index_bits
        is_tied = ~run_start_mask(sort_keys)
        is_tied[:-1] |= is_tied[1:]
        tied_indices = order[is_tied]
        tied_values = values[tied_indices]
        if (tied_values[1:] < tied_values[:-1]).any():
            order[is_tied] = tied_indices[np.argsort(tied_values, kind="stable")]
    return order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's index into them, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def window_coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by any window of ``length`` words. ``starts`` must be distinct."""
    deltas = np.zeros(n_words + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    column = to_contiguous_array(column)
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))
