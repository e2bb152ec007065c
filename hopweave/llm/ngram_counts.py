"""Count all n-grams in a corpus for Kneser-Ney smoothing, using one shuffle per order.

Words are encoded as token ids by frequency rank. Each task counts the highest-order n-grams in its
partition. The partial counts are sharded by the hash of the full n-gram, so frequent words and
contexts cause no skew. Each shard sums and writes its counts, then emits two updates for the next
lower order: a continuation count for each n-gram's suffix and successor counts for its prefix.

Each n-gram stores its own count. Below the highest order, it also stores the total count of its
successors and the number of successors with count 1, 2, and 3 or more. No pruning is applied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hopweave.limits import TASK_BYTES, ceil_div
from hopweave.llm.arrays import (
    run_start_mask,
    factorize,
    hash_range_index,
    downcast_integers,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)
from hopweave.llm.blocks import estimate_partition_count
from hopweave.llm.hash_arrays import HashTable, write_shard
from hopweave.llm.words import Words, sequence_hashes, iter_text_slices
from hopweave.operators.ordering import number_rows
from hopweave.sources.storage import checkpoint

# The vocabulary is stored as order 0. Its two count columns hold each word's frequency and token id.
VOCABULARY, VOCABULARY_WIDTH = 0, 2

# Number of count columns for n-grams below the highest order, which also serve as contexts.
CONTEXT_WIDTH = 5

# Out-of-vocabulary words have token id 0. The end-of-text token is a word with a fixed hash.
_START_NUMBER, _FIRST_WORD_NUMBER = 1, 2
_END_HASH = 0x5851F42D4C957F2D

# Task working memory per byte of input text when counting, and per shard entry when aggregating.
_BYTES_PER_TEXT_BYTE, _BYTES_PER_ENTRY = 24, 192

# Each row holds either packed counts for a shard or a manifest entry for a written file. Manifest rows
# have a negative ``route`` and pass through the remaining orders, so all orders run in a single job.
_ROW_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "n_grams": pa.int64(),
        "widths": pa.binary(),
        "packed": pa.binary(),
        "gram_order": pa.int64(),
        "shard": pa.int64(),
        "n_shards": pa.int64(),
        "file": pa.string(),
        "total": pa.int64(),
        "n_by_count": pa.list_(pa.int64()),
    }
)
_MANIFEST_COLUMNS = _ROW_SCHEMA.names[4:]


@dataclass(frozen=True)
class Tokens:
    """Texts encoded as token ids: start tokens padding the first context, the words, and an end token."""

    numbers: np.ndarray
    counts: np.ndarray  # training frequency of each predicted token
    predicted: np.ndarray  # indices of all tokens except the start padding
    lengths: np.ndarray  # number of predicted tokens per text

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashTable, order: int) -> Tokens:
        hashes, lengths = _token_hashes(texts)
        unique_hashes, inverse = factorize(hashes)
        counts, vocab_ids = vocabulary.find(unique_hashes).T
        offsets = lengths_to_offsets(lengths + order - 1)
        predicted_idx = concat_ranges(offsets[:-1] + order - 1, lengths)
        token_ids = np.full(offsets[-1], _START_NUMBER, np.uint64)
        token_ids[predicted_idx] = vocab_ids[inverse]
        return cls(token_ids, counts[inverse], predicted_idx, lengths)


def store_vocabulary(docs: DataFrame, output_dir: str) -> DataFrame:
    """Count and rank all words. Return a lazy file manifest that writes the shards when evaluated."""

    def count_words(text_batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in text_batches:
            hashes, counts = np.unique(_token_hashes(texts)[0], return_counts=True)
            yield pa.record_batch({"word": hashes.view(np.int64), "n": counts})

    partial_counts = _map_texts(docs, count_words, "word bigint, n bigint")
    totals = checkpoint(
        partial_counts.groupBy("word").agg(expr("-sum(n) AS rarity")),
        free_shuffles=True,
    )
    ranked, n_words = number_rows(totals, ["rarity", "word"], "rank")
    n_shards = estimate_partition_count(docs.sparkSession, n_words * _BYTES_PER_ENTRY)

    def write_vocab(words: pa.Table) -> pa.Table:
        columns = np.array(
            [-words["rarity"].to_numpy(), words["rank"].to_numpy() + _FIRST_WORD_NUMBER]
        )
        manifest_row = _write_count_shard(
            output_dir,
            VOCABULARY,
            n_shards,
            words["word"].to_numpy().view(np.uint64),
            columns,
        )
        return pa.Table.from_pylist([manifest_row], _ROW_SCHEMA)

    shards = ranked.selectExpr(
        "*", f"shiftright(shiftrightunsigned(word, 32) * {n_shards}, 32) AS shard"
    )
    return (
        shards.groupBy("shard")
        .applyInArrow(write_vocab, from_arrow_schema(_ROW_SCHEMA))
        .select(_MANIFEST_COLUMNS)
    )


def store_ngrams(
    docs: DataFrame,
    output_dir: str,
    order: int,
    n_tokens: int,
    open_vocabulary: Callable[[], HashTable],
) -> DataFrame:
    """Count n-grams of all orders. Return a lazy file manifest that writes the shards when evaluated."""
    n_shards = estimate_partition_count(docs.sparkSession, n_tokens * _BYTES_PER_ENTRY)

    def count_ngrams(text_batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        vocabulary = open_vocabulary()
        for texts in text_batches:
            tokens = Tokens.of(texts, vocabulary, order)
            token_ids = downcast_integers(tokens.numbers)[
                tokens.predicted + np.arange(1 - order, 1)[:, None]
            ]
            ngrams, _ = _NGrams(
                token_ids, np.ones((1, len(tokens.predicted)), np.uint8)
            ).merged()
            yield pa.RecordBatch.from_pylist(ngrams.packed(n_shards), _ROW_SCHEMA)

    def make_reducer(ngram_order: int) -> Callable[[pa.Table], pa.Table]:
        def reduce_shard(rows: pa.Table) -> pa.Table:
            if rows["route"][0].as_py() < 0:
                return rows
            ngrams, hashes = _NGrams.unpacked(rows, ngram_order).merged()
            manifest_row = _write_count_shard(
                output_dir, ngram_order, n_shards, hashes, ngrams.counts
            )
            lower_order_rows = (
                ngrams.next_lower().merged()[0].packed(n_shards)
                if ngram_order > 1
                else []
            )
            return pa.Table.from_pylist([manifest_row, *lower_order_rows], _ROW_SCHEMA)

        return reduce_shard

    df = _map_texts(docs, count_ngrams, from_arrow_schema(_ROW_SCHEMA))
    for ngram_order in range(order, 0, -1):
        df = df.groupBy("route").applyInArrow(make_reducer(ngram_order), df.schema)
    return df.select(_MANIFEST_COLUMNS)


@dataclass(frozen=True)
class _NGrams:
    """N-grams stored one per column: ``words`` has a row per position, ``counts`` a row per statistic."""

    words: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return sequence_hashes(token_ids.astype(np.uint64) for token_ids in self.words)

    def merged(self) -> tuple[_NGrams, np.ndarray]:
        """Return the distinct n-grams with their counts summed, along with their hashes."""
        hashes = self.hashes()
        sort_idx = stable_argsort(hashes)
        hashes = hashes[sort_idx]
        counts = self.counts.take(sort_idx, axis=1)
        is_first = run_start_mask(hashes)
        first_idx = np.flatnonzero(is_first)
        duplicate_idx = np.flatnonzero(~is_first)
        # Most n-grams occur once, so start from the first occurrences and add only the duplicates.
        group_idx = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)

        def sum_counts(column: np.ndarray) -> np.ndarray:
            totals = column[first_idx].astype(np.int64)
            np.add.at(totals, group_idx, column[duplicate_idx].astype(np.int64))
            return downcast_integers(totals)

        return (
            _NGrams(
                self.words.take(sort_idx[first_idx], axis=1),
                np.array([*map(sum_counts, counts)]),
            ),
            hashes[first_idx],
        )

    def next_lower(self) -> _NGrams:
        """Return suffix continuation counts and prefix successor counts. The n-grams must be distinct."""
        is_observed = self.counts[0] > 0
        token_ids = self.words.compress(is_observed, axis=1)
        ngram_counts = self.counts[0][is_observed]
        lower_counts = np.zeros(
            (CONTEXT_WIDTH, 2 * len(ngram_counts)), ngram_counts.dtype
        )
        lower_counts[0, : len(ngram_counts)] = 1
        lower_counts[1:, len(ngram_counts) :] = (
            ngram_counts,
            ngram_counts == 1,
            ngram_counts == 2,
            ngram_counts >= 3,
        )
        return _NGrams(np.hstack([token_ids[1:], token_ids[:-1]]), lower_counts)

    def packed(self, n_shards: int) -> list[dict]:
        """Serialize the n-grams into one compressed row per shard.

        Delta-encoding the sorted first words and splitting all columns into byte planes lets an
        n-gram and its counts compress to about four bytes.
        """
        shard_ids = downcast_integers(hash_range_index(self.hashes(), n_shards))
        second_words = self.words[min(1, len(self.words) - 1)]
        sort_idx = stable_argsort(
            self.words[0].astype(np.uint64) << int(second_words.max()).bit_length()
            | second_words
        )
        sort_idx = sort_idx[np.argsort(shard_ids[sort_idx], kind="stable")]
        starts = np.flatnonzero(run_start_mask(shard_ids[sort_idx]))
        first_words = downcast_integers(self.words[0])[sort_idx]
        deltas = np.diff(first_words, prepend=first_words[0])
        deltas[starts] = first_words[starts]
        columns = [
            deltas,
            *(
                downcast_integers(column)[sort_idx]
                for column in (*self.words[1:], *self.counts)
            ),
        ]
        planes = np.array(
            [
                plane
                for column in columns
                for plane in column.view(np.uint8).reshape(len(sort_idx), -1).T
            ]
        )
        widths = bytes(column.itemsize for column in columns)
        codec = pa.Codec("zstd")
        return [
            {
                "route": shard_ids[sort_idx[start]],
                "n_grams": end - start,
                "widths": widths,
                "packed": codec.compress(
                    planes[:, start:end].copy().tobytes(), asbytes=True
                ),
                "n_by_count": [],
            }
            for start, end in pairwise([*starts, len(sort_idx)])
        ]

    @classmethod
    def unpacked(cls, rows: pa.Table, order: int) -> _NGrams:
        chunks = rows.select(["n_grams", "widths", "packed"]).to_pylist()
        max_width = max(max(chunk["widths"]) for chunk in chunks)
        offsets = lengths_to_offsets(rows["n_grams"].to_numpy())
        buffer = np.zeros((len(chunks[0]["widths"]), offsets[-1], max_width), np.uint8)
        columns = buffer.view(f"<u{max_width}")[:, :, 0]
        for chunk, (start, end) in zip(chunks, pairwise(offsets)):
            data = pa.decompress(
                chunk["packed"], chunk["n_grams"] * sum(chunk["widths"]), "zstd"
            )
            planes = iter(np.frombuffer(data, np.uint8).reshape(-1, chunk["n_grams"]))
            for column_idx, n_bytes in enumerate(chunk["widths"]):
                for byte_idx in range(n_bytes):
                    buffer[column_idx, start:end, byte_idx] = next(planes)
            columns[0, start:end] = np.cumsum(columns[0, start:end])
        return cls(columns[:order], columns[order:])


def _write_count_shard(
    output_dir: str, order: int, n_shards: int, hashes: np.ndarray, counts: np.ndarray
) -> dict:
    """Write a shard and return its manifest row, including counts of counts for 1, 2, 3, 4 and 5+."""
    shard_id = int(hash_range_index(hashes[:1], n_shards)[0])
    return {
        "route": -1 - shard_id,
        "gram_order": order,
        "shard": shard_id,
        "n_shards": n_shards,
        "file": write_shard(
            output_dir, hashes, counts, np.uint64 if order == VOCABULARY else np.uint32
        ),
        "total": int(counts[0].sum()),
        "n_by_count": np.bincount(
            np.minimum(counts[0], 5).astype(np.uint8), minlength=6
        )[1:],
    }


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the token count per text, both including the end-of-text token."""
    words = Words.of(texts).lowered()
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), words.counts + 1


def _map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's texts, in batches sized to the task memory budget."""
    max_batch_bytes = ceil_div(TASK_BYTES.of(docs.sparkSession), _BYTES_PER_TEXT_BYTE)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            texts
            for batch in batches
            for texts in iter_text_slices(batch["text"], max_batch_bytes)
        )

    return docs.select("text").mapInArrow(map_partition, schema)
