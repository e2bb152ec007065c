"""Vectorised word tokenisation and sliding windows over the UTF-8 bytes of a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and windows are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hopweave.functions.randomness import random_uint64
from hopweave.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    hash_int64,
)

# Process texts in slices of about this size so the working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Base of the polynomial window hash: an odd constant with well-mixed bits.
_BASE = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed across the whole batch. A null text has no words."""

    data: np.ndarray  # concatenated text bytes, with a newline after each text
    text_starts: (
        np.ndarray
    )  # start byte offset of each text, followed by the total length
    starts: np.ndarray  # start byte offset of each word
    ends: np.ndarray  # exclusive end byte offset of each word
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_starts = text_bytes(texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def lowered(self) -> Words:
        """Return a copy with only the ASCII letters A to Z lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return replace(self, data=self.data | is_upper * np.uint8(32))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the newline-terminated texts, and each text's offset."""
    empty, newline = pa.array([b"", b"\n"], pa.large_binary())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window, indexed by its start. Windows may cross text boundaries."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    return sequence_hashes(
        hashes[offset : offset + n_windows] for offset in range(window_size)
    )


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length columns of hashes into one hash per row. Column order matters."""
    columns = iter(columns)
    combined = next(columns) + _BASE
    for column in columns:
        combined *= _BASE
        combined += column
    return hash_int64(combined)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range by summing the hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(
        chunk_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        return random_uint64(uint64_view[chunk_starts] << excess_bits, remaining_bytes)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) >> 3
    chunk_starts = np.repeat(starts[long_indices], n_extra_chunks) + 8 * concat_ranges(
        np.ones_like(n_extra_chunks), n_extra_chunks
    )
    extra_hashes = hash_chunks(
        chunk_starts, np.repeat(ends[long_indices], n_extra_chunks) - chunk_starts
    )
    hashes[long_indices] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash the given words the same way as ``Words.hashes``."""
    return Words.of(pa.array([" ".join(words)])).hashes()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    )
    for start, end in pairwise([0, *slice_starts[1:], len(texts)]):
        yield texts[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply, result_type)(column)
