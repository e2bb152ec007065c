"""Cross-document substring deduplication using seed and extend.

1. Seed. In every window of ``min_words`` words, winnowing selects the n-gram of ``anchor_words``
   words with the minimum hash. The choice depends only on the window, so documents that share a
   window share its anchor. Documents are joined on anchors; an anchor found in several is a seed.
2. Extend. Each seed is extended left and right to every window of ``min_words`` words that it
   anchors. Extensions are matched by fingerprint against the earliest document that contains them,
   so the number of comparisons is linear, not quadratic, in the number of documents that share a
   passage.
3. Overlapping or adjacent matches are merged into maximal duplicate spans, which are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopweave.functions.matrices import to_contiguous_array
from hopweave.llm.arrays import (
    run_start_mask,
    lists,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_struct_array,
)
from hopweave.llm.blocks import BlockUpdate, DocumentBlocks, Postings
from hopweave.llm.words import Words, sequence_hashes, window_hashes

_REPEAT_TYPE = "struct<start: bigint, end: bigint, first_id: bigint>"
_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, repeats array<{_REPEAT_TYPE}>"
_MAX_ID = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, the original ``n_words``,
    ``n_removed`` and ``repeats``. Each repeat has zero-based word offsets ``start`` and exclusive
    ``end``, and ``first_id``, the earliest document containing any of its windows. Words are compared
    without normalisation using 64-bit fingerprints, and windows are matched against the original
    input. A repeat is removed with its trailing whitespace. ``anchor_words`` affects only performance.

    Null text has no words and is returned as an empty string; long texts are never truncated. Repeats
    within one document or between rows with the same id, such as duplicate rows, are preserved. Null
    ids sort last. Empty input gives an empty result. Other columns are ignored.
    """
    anchor_words = anchor_words or (min_words + 1) // 2
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"an anchor must have from 1 to {min_words} words, not {anchor_words}"
        )

    def count_docs_per_anchor(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        postings = _AnchoredBlock.of(block, min_words, anchor_words).postings()
        return postings.keys, postings.holders()

    def find_min_doc_ids(
        block: pa.Table, seeds: BlockUpdate
    ) -> tuple[np.ndarray, np.ndarray]:
        extensions = _AnchoredBlock.of(block, min_words, anchor_words).extend(seeds)
        return extensions.keys, extensions.earliest()

    def deduplicate_block(
        block: pa.Table, seeds: BlockUpdate, min_doc_ids: BlockUpdate
    ) -> pa.Table:
        anchored = _AnchoredBlock.of(block, min_words, anchor_words)
        repeats = anchored.extend(seeds).maximal_repeats(min_doc_ids)
        return pa.table(
            {"doc_id": anchored.doc_ids, **_remove_spans(anchored.words, *repeats)}
        )

    blocks = DocumentBlocks.of(docs)
    seeds = blocks.tally(count_docs_per_anchor, np.add, short_keys=True)
    min_doc_ids = blocks.tally(find_min_doc_ids, np.minimum, seeds)
    return blocks.visit(deduplicate_block, _SCHEMA, seeds, min_doc_ids)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & 0xFFFFFFFF).view(np.int64)


@dataclass(frozen=True)
class _SeedExtensions:
    """Candidate duplicate windows obtained by extending a block's seeds."""

    length: int
    starts: np.ndarray
    owners: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray  # distinct fingerprints
    places: np.ndarray  # each window's index into ``keys``

    def earliest(self) -> np.ndarray:
        """Return the minimum document id for each fingerprint in this block."""
        min_doc_ids = np.full(len(self.keys), _MAX_ID)
        np.minimum.at(min_doc_ids, self.places, self.doc_ids)
        return min_doc_ids

    def maximal_repeats(
        self, min_doc_ids: BlockUpdate
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge windows that occur under a smaller id in any block; return each span's start, end and earliest id."""
        first_ids = min_doc_ids.applied_to(self.earliest())[self.places]
        is_duplicate = first_ids < self.doc_ids
        starts = self.starts[is_duplicate]
        span_offsets = np.flatnonzero(
            run_start_mask(self.owners[is_duplicate])
            | (np.diff(starts, prepend=0) > self.length)
        )
        ends = np.maximum.reduceat(starts, span_offsets) + self.length
        return (
            starts[span_offsets],
            ends,
            np.minimum.reduceat(first_ids[is_duplicate], span_offsets),
        )


@dataclass(frozen=True)
class _AnchoredBlock:
    """A block's words and their anchors. Consecutive windows usually share an anchor."""

    doc_ids: pa.Array
    words: Words
    hashes: np.ndarray
    min_words: int
    anchors: np.ndarray  # hash of each anchor
    first_windows: np.ndarray  # start index of each anchor's leftmost window
    n_windows: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, min_words: int, anchor_words: int) -> _AnchoredBlock:
        words = Words.of(to_contiguous_array(block["text"]))
        hashes = words.hashes()
        ngram_hashes = window_hashes(hashes, anchor_words)
        starts = words.window_starts(min_words)
        anchor_indices = winnow(ngram_hashes, min_words - anchor_words + 1)[starts]
        run_starts = np.flatnonzero(run_start_mask(anchor_indices))
        doc_ids = to_contiguous_array(block["document"]).field("doc_id")
        n_windows = np.diff(run_starts, append=len(starts))
        return cls(
            doc_ids,
            words,
            hashes,
            min_words,
            ngram_hashes[anchor_indices[run_starts]],
            starts[run_starts],
            n_windows,
        )

    def postings(self) -> Postings:
        return Postings.of(self.anchors, self.words.owners()[self.first_windows])

    def extend(self, seeds: BlockUpdate) -> _SeedExtensions:
        postings = self.postings()
        is_seed = (
            seeds.applied_to(postings.holders())[
                np.searchsorted(postings.keys, self.anchors)
            ]
            > 1
        )
        starts = concat_ranges(self.first_windows[is_seed], self.n_windows[is_seed])
        fingerprints = sequence_hashes(
            self.hashes[starts + offset] for offset in range(self.min_words)
        )
        text_indices = self.words.owners()[starts]
        doc_ids = self.doc_ids.fill_null(_MAX_ID).to_numpy()[text_indices]
        return _SeedExtensions(
            self.min_words,
            starts,
            text_indices,
            doc_ids,
            *np.unique(fingerprints, return_inverse=True),
        )


def _remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, first_ids: np.ndarray
) -> dict[str, pa.Array]:
    """Remove the spans, given as block-level word offsets, and return the output columns."""
    text_indices = words.owners()[starts]
    bounds = np.searchsorted(starts, words.bounds)

    newline_offsets = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends],
            newline_offsets[text_indices],
        )
        - byte_starts
    )
    deltas = np.zeros(len(words.data), np.int8)
    deltas[byte_starts], deltas[byte_starts + n_bytes] = 1, -1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[newline_offsets] = False
    offsets = lengths_to_offsets(
        np.diff(words.text_starts) - 1 - segment_sums(n_bytes, bounds)
    ).astype(np.int32)
    repeats = to_struct_array(
        start=starts - words.bounds[text_indices],
        end=ends - words.bounds[text_indices],
        first_id=first_ids,
    )
    return {
        "text": pa.StringArray.from_buffers(
            len(newline_offsets),
            pa.py_buffer(offsets),
            pa.py_buffer(words.data[keep_mask]),
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, bounds),
        "repeats": lists(bounds, repeats),
    }
