"""Secret detection and redaction: known formats by regex signature, all others by randomness.

Every long token is scored by ``randomness_tests``. A corpus has so many long words that any fixed
threshold would produce false positives, so the threshold is calibrated with the Benjamini-Hochberg
procedure over all tokens in the corpus, stratified by encoding and length band. The first pass
builds a fixed-size histogram; the second finds the spans.

Null and empty texts have no secrets, and null texts stay null. Texts are never truncated. Duplicate
rows get identical results and each count towards the histogram. Empty input gives an empty result.
Other columns pass through, including nulls; output columns overwrite those of the same name.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import erfc, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.randomness_tests import ENCODINGS, score_tokens
from hopweave.llm.words import apply_text_udf, iter_text_slices, text_bytes


@dataclass(frozen=True)
class Signature:
    """A known secret format. The value (the last capture group) must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    Signature("access", r"(AKIA[A-Z0-9]+)", 18),
    Signature("hex", r"([0-9a-f]{16,})", 16),
)
RANDOM_KIND = "random"
MASK = "[REDACTED]"

# Minimum token length of each band. The tests have no statistical power below the first.
LENGTH_BANDS = (16, 20, 24, 32, 48, 64)

# Bins of the evidence histogram; the last bin has no upper bound.
_BIN_WIDTH, _N_BINS = 0.02, 500
_N_STRATA = len(ENCODINGS) * len(LENGTH_BANDS)

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)
_SECRETS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)

_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_TOKEN = _ALPHANUMERIC | np.isin(np.arange(256), list(b"+/-_"))


class Span(NamedTuple):
    """A detected secret, in code point offsets. The sensitive value runs from ``value_start`` to ``end``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` in code points of ``text``.

    An assignment span starts at the key name, and ``value_start`` is the offset of the secret itself.
    Spans are sorted by start, then by kind in ``SIGNATURES`` order. Signature matches may overlap. A
    ``random`` token is omitted if another span contains it.
    """
    thresholds = calibrate_thresholds(docs, false_discovery_rate)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secret_spans(texts, thresholds)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            _SECRETS_ARROW_TYPE,
        )

    return docs.withColumn("secrets", apply_text_udf(scan_batch, _SECRETS_TYPE))


def redact_secrets(
    docs: DataFrame, mask: str = MASK, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace every secret value in ``text`` with ``mask``; overlapping values get a single mask."""
    thresholds = calibrate_thresholds(docs, false_discovery_rate)

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secret_spans(texts, thresholds)
        redacted = [
            _redact_spans(_text_at(texts, row), spans_by_row[row], mask)
            for row in sorted(spans_by_row)
        ]
        has_secrets = pa.array(np.isin(np.arange(len(texts)), list(spans_by_row)))
        return pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))

    return docs.withColumn("text", apply_text_udf(redact_batch, "string"))


def calibrate_thresholds(docs: DataFrame, false_discovery_rate: float) -> np.ndarray:
    """Return the lowest significant evidence bin for each token stratum."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_STRATA * _N_BINS, np.int64)
        for texts in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            _, _, strata, bins = _extract_scored_tokens(text_bytes(texts)[0])
            np.add.at(counts, strata * _N_BINS + bins, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n_tokens": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        build_histogram, "cell bigint, n_tokens bigint"
    )
    histogram = np.zeros((_N_STRATA, _N_BINS), np.int64)
    for cell, n_tokens in (
        partial_counts.groupBy("cell").agg(F.sum("n_tokens")).collect()
    ):
        histogram.flat[cell] = n_tokens
    return discovery_thresholds(histogram, false_discovery_rate)


def discovery_thresholds(
    histogram: np.ndarray, false_discovery_rate: float
) -> np.ndarray:
    """Apply Benjamini-Hochberg to each row of the evidence histogram. Return the lowest threshold
    bin that satisfies the false discovery rate, or the number of bins if none does."""
    n_bins = histogram.shape[1]
    p_values = np.array(
        [1.0, *(erfc(i * _BIN_WIDTH / sqrt(2)) / 2 for i in range(1, n_bins))]
    )
    tail_counts = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    meets_fdr = (tail_counts > 0) & (
        tail_counts[:, :1] * p_values <= false_discovery_rate * tail_counts
    )
    return np.where(meets_fdr.any(axis=1), meets_fdr.argmax(axis=1), n_bins)


def _find_secret_spans(
    texts: pa.Array, thresholds: np.ndarray
) -> dict[int, list[Span]]:
    """Return secret spans keyed by row index, omitting rows without secrets."""
    spans_by_row: dict[int, list[Span]] = {}
    for row, span in (
        *_find_signature_spans(texts),
        *_find_random_token_spans(texts, thresholds),
    ):
        spans_by_row.setdefault(row, []).append(span)
    return {row: _sort_and_prune_spans(spans) for row, spans in spans_by_row.items()}


def _find_signature_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for signature in SIGNATURES:
        pattern = re.compile(signature.pattern, re.ASCII)
        # Prefilter with Arrow: it returns no match offsets, but finds the few matching rows much faster.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, signature.pattern)
        ).to_pylist():
            for match in pattern.finditer(_text_at(texts, row)):
                if len(match[pattern.groups]) >= signature.min_length:
                    yield row, Span(
                        signature.kind, *match.span(), match.start(pattern.groups)
                    )


def _find_random_token_spans(
    texts: pa.Array, thresholds: np.ndarray
) -> Iterator[tuple[int, Span]]:
    data, text_starts = text_bytes(texts)
    starts, ends, strata, bins = _extract_scored_tokens(data)
    is_significant = bins >= thresholds[strata]
    if not is_significant.any():
        return
    starts, lengths = starts[is_significant], (ends - starts)[is_significant]
    rows = np.searchsorted(text_starts, starts, side="right") - 1
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    token_char_starts, text_char_starts = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (starts, text_starts[rows])
    )
    for row, start, length in zip(
        rows.tolist(), (token_char_starts - text_char_starts).tolist(), lengths.tolist()
    ):
        yield row, Span(RANDOM_KIND, start, start + length, start)


def _extract_scored_tokens(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end, stratum and evidence bin of each long token with a known encoding.

    The alphanumeric parts of a token with symbols are also scored, since a key may be one segment of a path.
    """
    token_ranges = []
    for charset in (_TOKEN, _ALPHANUMERIC):
        ranges = np.flatnonzero(np.diff(charset[data], prepend=False)).reshape(-1, 2)
        token_ranges.append(ranges[ranges[:, 1] - ranges[:, 0] >= LENGTH_BANDS[0]])
    starts, ends = np.unique(np.concatenate(token_ranges), axis=0).T
    encoding_ids, evidence = score_tokens(data, starts, ends)
    bands = np.searchsorted(LENGTH_BANDS, ends - starts, side="right") - 1
    bins = np.minimum(evidence / _BIN_WIDTH, _N_BINS - 1).astype(np.int64)
    has_encoding = encoding_ids >= 0
    return (
        starts[has_encoding],
        ends[has_encoding],
        (encoding_ids * len(LENGTH_BANDS) + bands)[has_encoding],
        bins[has_encoding],
    )


def _sort_and_prune_spans(spans: list[Span]) -> list[Span]:
    """Sort spans and drop random tokens that are contained in another span."""
    kind_order = [*(signature.kind for signature in SIGNATURES), RANDOM_KIND]
    retained_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, kind_order.index(span.kind), -span.end)
    ):
        if span.kind != RANDOM_KIND or span.end > max_end:
            retained_spans.append(span)
        max_end = max(max_end, span.end)
    return retained_spans


def _redact_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join(parts) + text[position:]


def _text_at(texts: pa.Array, row: int) -> str:
    return texts[row].as_buffer().to_pybytes().decode(errors="replace")
