"""Text metrics used by the quality rules, computed in a single pass over each text."""

from __future__ import annotations

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hopweave.functions.randomness import random_uint64
from hopweave.llm.arrays import window_coverage_mask, segment_sums, to_struct_array
from hopweave.llm.words import (
    Words,
    hash_bytes,
    hash_words,
    apply_text_udf,
    window_hashes,
)

REPEAT_WINDOW = 8

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of # * $ % & | < >",
    "n_digits": "characters 0 to 9",
    "n_capitals": "characters A to Z",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_letter_words": "words with such a letter",
    "n_stop_words": "function words, in either case and with or without a closing punctuation mark",
    "n_blocked_words": "words of the block list, matched likewise",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_dup_line_words": "words in those lines",
    "n_bullet_lines": "lines whose first word is a bullet",
    "n_ellipsis_lines": "lines that trail off in three dots",
    "n_closed_lines": "lines that end in a full stop, a question or exclamation mark, or a quote",
}

_BULLETS = ("-", "*", "+", "•", "·", "–", "‣", "▪")

# Character classes by UTF-8 byte. The leading byte of a non-ASCII character counts as a letter;
# continuation bytes and whitespace are not counted.
_UNCOUNTED, _OTHER, _SYMBOL, _DIGIT, _CAPITAL, _LETTER = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _UNCOUNTED
_BYTE_CLASSES[list(b"#*$%&|<>")] = _SYMBOL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0xC0, 0x100)]] = _LETTER


def compute_metrics(
    stop_words: Collection[str], blocked_words: Collection[str]
) -> Column:
    """Return a struct of all ``METRICS`` for the ``text`` column. All are 0 for null or empty text."""
    stop_hashes = hash_words(stop_words)
    blocked_hashes = hash_words(blocked_words)

    def compute_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        hashes = words.hashes()
        normalized_hashes = _normalized_word_hashes(words)
        metrics = {
            **_character_metrics(words),
            **_repetition_metrics(words, hashes),
            **_line_metrics(words, hashes),
            "n_stop_words": segment_sums(
                np.isin(normalized_hashes, stop_hashes), words.bounds
            ),
            "n_blocked_words": segment_sums(
                np.isin(normalized_hashes, blocked_hashes), words.bounds
            ),
        }
        return to_struct_array(**{name: metrics[name] for name in METRICS})

    return apply_text_udf(
        compute_batch, f"struct<{', '.join(f'{name}: bigint' for name in METRICS)}>"
    )


def _character_metrics(words: Words) -> dict[str, np.ndarray]:
    classes = _BYTE_CLASSES[words.data]
    n_texts = len(words.counts)
    n_classes = _LETTER + 1
    bin_idx = (
        np.repeat(np.arange(n_texts) * n_classes, np.diff(words.text_starts)) + classes
    )
    counts = np.bincount(bin_idx, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    return {
        "n_words": words.counts,
        "word_chars": counts[:, _OTHER:].sum(axis=1),
        "n_symbols": counts[:, _SYMBOL],
        "n_digits": counts[:, _DIGIT],
        "n_capitals": counts[:, _CAPITAL],
        "n_letters": counts[:, _CAPITAL:].sum(axis=1),
        "n_letter_words": segment_sums(
            np.maximum.reduceat(classes, words.starts) >= _CAPITAL, words.bounds
        ),
    }


def _repetition_metrics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    text_idx = words.owners()
    frequencies = _frequencies(hashes, text_idx)
    max_freq = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_freq, text_idx, frequencies)
    n_distinct = (
        np.bincount(text_idx, 1 / frequencies, len(max_freq)).round().astype(np.int64)
    )

    starts = words.window_starts(REPEAT_WINDOW)
    is_repeated = (
        _frequencies(window_hashes(hashes, REPEAT_WINDOW)[starts], text_idx[starts]) > 1
    )
    repeat_mask = window_coverage_mask(starts[is_repeated], REPEAT_WINDOW, len(hashes))
    return {
        "n_distinct_words": n_distinct,
        "top_word_count": max_freq,
        "n_repeat_words": segment_sums(repeat_mask, words.bounds),
    }


def _line_metrics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    first_words, end_words = np.searchsorted(words.starts, [starts, ends])
    non_blank = end_words > first_words
    starts = starts[non_blank]
    ends = ends[non_blank]
    first_words = first_words[non_blank]
    end_words = end_words[non_blank]

    bounds = np.searchsorted(starts, words.text_starts)
    text_idx = np.repeat(np.arange(len(words.counts)), np.diff(bounds))
    _, first_idx = np.unique(
        random_uint64(hash_bytes(words.data, starts, ends), text_idx), return_index=True
    )
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[first_idx] = False

    suffixes = words.data.take(
        words.ends[end_words - 1, None] + np.arange(-3, 0), mode="wrap"
    )
    has_ellipsis = (suffixes == list(b"...")).all(axis=1) | (
        suffixes == list("…".encode())
    ).all(axis=1)
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": segment_sums(is_duplicate, bounds),
        "n_dup_line_words": segment_sums(
            is_duplicate * (end_words - first_words), bounds
        ),
        "n_bullet_lines": segment_sums(
            np.isin(hashes[first_words], hash_words(_BULLETS)), bounds
        ),
        "n_ellipsis_lines": segment_sums(has_ellipsis, bounds),
        "n_closed_lines": segment_sums(
            np.isin(suffixes[:, -1], list(b".?!\"'")), bounds
        ),
    }


def _normalized_word_hashes(words: Words) -> np.ndarray:
    """Hash each word after lowercasing it and stripping one trailing punctuation mark."""
    has_trailing_punct = np.isin(words.data[words.ends - 1], list(b".,;:?!")) & (
        words.ends - words.starts > 1
    )
    return hash_bytes(
        words.lowered().data, words.starts, words.ends - has_trailing_punct
    )


def _frequencies(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the frequency of each hash within its own text."""
    _, inverse, counts = np.unique(
        random_uint64(hashes, text_idx), return_inverse=True, return_counts=True
    )
    return counts[inverse]
