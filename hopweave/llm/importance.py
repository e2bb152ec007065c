"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.llm.arrays import hash_range_index, to_struct_array
from hopweave.llm.documents import document_key, join_document_results
from hopweave.llm.words import Words, apply_text_udf, iter_text_slices, window_hashes
from hopweave.operators.ordering import number_rows
from hopweave.session import in_parallel
from hopweave.sources.storage import checkpoint


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 1 << 16
) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each n-gram bucket.

    Both models are fitted on their full input. The target model is smoothed towards the raw model, so
    buckets with little target evidence have a ratio near 1, and an empty target weights all documents equally.
    """
    count_jobs = (
        lambda: _bucket_counts(target, n_buckets),
        lambda: _bucket_counts(raw, n_buckets),
    )
    target_counts, raw_counts = in_parallel(raw.sparkSession, *count_jobs)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


def importance_sample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    fraction: float,
    passage_words: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Compute importance weights and sample a fraction of the documents, rounded to the nearest row count.

    Returns one row per input row with ``doc_id``, ``n_words``, ``log_weight``, the zero-based sampling
    ``rank``, a ``kept`` flag and the ``document`` key. Log ratios accumulate with length, which would let
    the longest texts dominate the sample. Texts longer than ``passage_words`` words are therefore
    scored in full and their log weight is normalized to that length.

    Null or empty texts have log weight 0 and rank after all texts with words. The noise is determined
    by the seed, the id (even if null) and the text, so runs are reproducible and duplicate rows get
    consecutive ranks. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must be from 0 to 1, not {fraction}")

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        words = Words.of(texts).lowered()
        buckets, doc_indices = _extract_ngram_features(words, len(log_ratios))
        log_ratio_sums = np.bincount(doc_indices, log_ratios[buckets], len(texts))
        return to_struct_array(
            n_words=words.counts,
            log_weight=log_ratio_sums
            * passage_words
            / np.maximum(words.counts, passage_words),
        )

    weights = apply_text_udf(
        compute_log_weights, "struct<n_words: bigint, log_weight: double>"
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, document), 12) + 0.5D) / {2**52}"
    )
    weighted_docs = docs.select(
        document_key().alias("document"), weights.alias("weights")
    ).selectExpr(
        "document",
        "weights.*",
        "weights.n_words = 0 AS is_empty",
        f"ln(-ln({uniform_expr})) - weights.log_weight AS handicap",
    )
    ranked_docs, n_rows = number_rows(
        checkpoint(weighted_docs), ["is_empty", "handicap", "document"], "rank"
    )
    kept_expr = f"rank < {round(fraction * n_rows)} AS kept"
    return ranked_docs.selectExpr(
        "document.doc_id", "n_words", "log_weight", "rank", kept_expr, "document"
    )


def resample(
    docs: DataFrame, target: DataFrame, fraction: float, seed: int = 42
) -> DataFrame:
    """Return the documents sampled to resemble ``target``, deduplicated but otherwise unchanged."""
    sample_results = importance_sample(
        docs, fit_log_ratios(target, docs), fraction, seed=seed
    )
    return join_document_results(
        docs,
        sample_results.filter("kept").select("document").distinct(),
        document_key(),
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            np.add.at(
                counts,
                _extract_ngram_features(Words.of(texts).lowered(), n_buckets)[0],
                1,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(expr("sum(n) AS n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _extract_ngram_features(
    words: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram."""
    hashes = words.hashes()
    doc_indices = words.owners()
    bigram_starts = words.window_starts(2)
    ngram_hashes = np.append(hashes, window_hashes(hashes, 2)[bigram_starts])
    return hash_range_index(ngram_hashes, n_buckets), np.append(
        doc_indices, doc_indices[bigram_starts]
    )
