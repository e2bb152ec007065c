"""Train and apply an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts the n-grams (``ngram_counts``) and its tasks store them as sorted hash arrays in a shared
folder (``hash_arrays``). For scoring, workers memory-map those files, so all tasks on a machine share
one copy in the page cache and the documents are not shuffled. Only the file manifest and a few totals
per file are collected to the driver.

A text is tokenized into its words, with ASCII letters lowercased, plus one end token. Each order's
distribution sums to 1 over the training vocabulary plus one token for all out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from hopweave.limits import TASK_BYTES, ceil_div
from hopweave.llm.arrays import lengths_to_offsets, to_struct_array
from hopweave.llm.hash_arrays import HashTable
from hopweave.llm.ngram_counts import (
    CONTEXT_WIDTH,
    VOCABULARY,
    VOCABULARY_WIDTH,
    Tokens,
    store_ngrams,
    store_vocabulary,
)
from hopweave.llm.words import iter_text_slices, window_hashes
from hopweave.sources.storage import checkpoint, get_qualified_uri
from hopweave.sources.tables import read_table, table_version, write_table

# Fallback discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Task working memory needed per byte of text in the slice being scored.
_BYTES_PER_TEXT_BYTE = 64

_SCORES = "struct<n_tokens: bigint, n_known: bigint, unigram_score: double, score: double, perplexity: double>"


@dataclass(frozen=True)
class StoredCounts:
    """Shard locations and count statistics for the vocabulary or for one n-gram order."""

    locations: dict[int, str]
    n_shards: int
    width: int
    total: int
    n_by_count: tuple[int, ...]  # number of entries with a count of 1, 2, 3, 4 and 5+

    @classmethod
    def listed(cls, folder: str, manifest: Sequence[Row], width: int) -> StoredCounts:
        return cls(
            {row.shard: f"{folder}/{row.subfolder}/{row.file}" for row in manifest},
            max((row.n_shards for row in manifest), default=1),
            width,
            sum(row.total for row in manifest),
            tuple(sum(row.n_by_count[i] for row in manifest) for i in range(5)),
        )

    def open(self) -> HashTable:
        return HashTable(self.locations, self.n_shards, self.width)

    def discounts(self) -> np.ndarray:
        """Estimate the discounts for counts of 0, 1, 2 and 3+ using Chen and Goodman's formula."""
        n = np.array(self.n_by_count[:4], float)
        if n.all():
            counts = np.arange(1, 4)
            estimate = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            if (estimate > 0).all():
                return np.append(0, estimate)
        return np.array(_DEFAULT_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``orders`` starts with the unigrams, and is empty if there was no training data."""

    vocabulary: StoredCounts
    orders: tuple[StoredCounts, ...]

    @property
    def n_training_tokens(self) -> int:
        return self.vocabulary.total

    def score(self, docs: DataFrame) -> DataFrame:
        """Score ``text`` and add the results as the struct column ``lm``.

        Its fields are ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens), ``score`` (the
        log10 probability), the per-token ``perplexity``, and the baseline ``unigram_score`` (the
        log10 probability under a unigram model with add-one smoothing).

        Null or empty text is a single end token; long text is not truncated. Rows are scored
        independently, so duplicates are preserved and empty input gives empty output. Other columns
        pass through unchanged, including nulls; an existing ``lm`` column is replaced.
        """
        max_bytes = ceil_div(TASK_BYTES.of(docs.sparkSession), _BYTES_PER_TEXT_BYTE)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = self.vocabulary.open()
            tables = [order.open() for order in self.orders]
            for batch in batches:
                yield pa.concat_arrays(
                    [
                        self._scores(texts, vocabulary, tables)
                        for texts in iter_text_slices(batch, max_bytes)
                    ]
                )

        return docs.withColumn("lm", arrow_udf(score_batches, _SCORES)("text"))

    def _scores(
        self, texts: pa.Array, vocabulary: HashTable, tables: list[HashTable]
    ) -> pa.Array:
        tokens = Tokens.of(texts, vocabulary, max(len(tables), 1))
        start_offsets = lengths_to_offsets(tokens.lengths)[:-1]
        vocab_size = sum(self.vocabulary.n_by_count) + 1
        unigram_probabilities = (tokens.counts + 1.0) / (
            self.n_training_tokens + vocab_size
        )
        scores = np.add.reduceat(
            np.log10(self._probabilities(tokens, tables, vocab_size)), start_offsets
        )
        return to_struct_array(
            n_tokens=tokens.lengths,
            n_known=np.add.reduceat(tokens.counts > 0, start_offsets, dtype=np.int64),
            unigram_score=np.add.reduceat(
                np.log10(unigram_probabilities), start_offsets
            ),
            score=scores,
            perplexity=10 ** (-scores / tokens.lengths),
        )

    def _probabilities(
        self, tokens: Tokens, tables: list[HashTable], vocab_size: int
    ) -> np.ndarray:
        """Compute token probabilities, interpolating each order with the one below, from a uniform base."""
        probabilities = np.full(len(tokens.predicted), 1 / vocab_size)
        if not self.orders:
            return probabilities
        n1, n2, *n3_plus = self.orders[0].n_by_count
        context_stats = np.array([[self.orders[0].total, n1, n2, sum(n3_plus)]])
        for order, (stored_counts, table) in enumerate(
            zip(self.orders, tables), start=1
        ):
            ngram_stats, discounts = (
                table.find(window_hashes(tokens.numbers, order)),
                stored_counts.discounts(),
            )
            counts = ngram_stats[tokens.predicted - order + 1, 0]
            backoff_mass = sum(
                context_stats[:, count] * discounts[count] for count in (1, 2, 3)
            )
            mass = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(
                mass,
                context_stats[:, 0],
                out=probabilities,
                where=context_stats[:, 0] > 0,
            )
            # The n-gram that ends just before a token is its context in the next order.
            context_stats = ngram_stats.take(tokens.predicted - order, axis=0)[:, 1:]
        return probabilities


def train_language_model(docs: DataFrame, folder: str, order: int = 3) -> LanguageModel:
    """Count all n-grams in ``text`` and save the model, replacing any existing model in ``folder``.

    ``folder`` must be accessible to all executors. Its ``files`` table is the manifest of the arrays
    and is written last, so a failed run leaves the previous model intact. Null or empty text is a
    single end token, long text is not truncated, and rows are not deduplicated. If the input is empty,
    every token has probability 1.
    """
    if order < 1:
        raise ValueError(f"the order must be positive, not {order}")
    spark = docs.sparkSession
    folder = get_qualified_uri(docs.sparkSession, folder)
    subfolder = f"arrays-{table_version(spark, f'{folder}/files') + 1:08d}"

    def materialize(manifest: DataFrame) -> DataFrame:
        return checkpoint(manifest, free_shuffles=True).withColumn(
            "subfolder", lit(subfolder)
        )

    vocab_manifest = materialize(store_vocabulary(docs, f"{folder}/{subfolder}"))
    vocabulary = StoredCounts.listed(folder, vocab_manifest.collect(), VOCABULARY_WIDTH)
    ngram_manifest = materialize(
        store_ngrams(
            docs, f"{folder}/{subfolder}", order, vocabulary.total, vocabulary.open
        )
    )
    write_table(
        vocab_manifest.unionByName(ngram_manifest).coalesce(1), f"{folder}/files"
    )
    return load_language_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the latest model saved by ``train_language_model``. Reads only the manifest, not the arrays."""
    folder = get_qualified_uri(spark, folder)
    manifest = read_table(spark, f"{folder}/files").collect()
    max_order = max((row.gram_order for row in manifest), default=0)

    def get_counts(order: int, width: int) -> StoredCounts:
        return StoredCounts.listed(
            folder, [row for row in manifest if row.gram_order == order], width
        )

    orders = (
        get_counts(order, 1 if order == max_order else CONTEXT_WIDTH)
        for order in range(1, max_order + 1)
    )
    return LanguageModel(get_counts(VOCABULARY, VOCABULARY_WIDTH), tuple(orders))
