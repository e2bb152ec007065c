from collections import Counter
from math import log

import numpy as np
import pytest

from hopweave.llm.importance import fit_log_ratios, importance_sample, resample
from tests.llm import brute_force
from tests.llm.corpora import (
    by_id,
    make_numbered_documents,
    generate_prose,
    with_clashing_columns,
)


def grams(text):
    words = brute_force.words(brute_force.lowered(text))
    return brute_force.sliding_windows(words, 1) + brute_force.sliding_windows(words, 2)


def test_log_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = ["a b A b", "b c", "c c c d", None, "", "a b " * 10]
    n_buckets = 1 << 16
    docs = make_numbered_documents(spark, texts)
    target_counts, raw_counts = (
        Counter(gram for text in corpus for gram in grams(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(gram):
        raw_prob = (raw_counts[gram] + 1) / (raw_counts.total() + n_buckets)
        return log(
            (target_counts[gram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    expected = [sum(map(log_ratio, grams(text))) for text in texts]
    expected[-1] *= 5 / 20
    log_ratios = fit_log_ratios(docs.filter("doc_id < 2"), docs, n_buckets)
    assert by_id(
        importance_sample(docs, log_ratios, 0.5, passage_words=5), "log_weight"
    ) == pytest.approx(expected)


def test_small_sample_is_proportional_to_weights_and_deterministic_per_seed(spark):
    docs = make_numbered_documents(spark, ["one", "two words"] * 10_000)
    # The longer text has two extra n-grams, each of which multiplies its weight by sqrt(3).
    log_ratios = np.full(8, log(3) / 2)

    def sample_ids(df, seed):
        return {
            row.doc_id
            for row in importance_sample(df, log_ratios, 0.05, seed=seed)
            .filter("kept")
            .collect()
        }

    sample = sample_ids(docs, 1)
    assert len(sample) == 1000
    assert sum(doc_id % 2 for doc_id in sample) == pytest.approx(745, abs=45)
    assert sample_ids(docs.repartition(3), 1) == sample != sample_ids(docs, 2)


def test_sampling_recovers_held_out_quality_labels(spark, large_dir):
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    target_df = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    held_out_df = importance_sample(docs, fit_log_ratios(target_df, docs), 0.86).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.96


def test_resample_returns_unchanged_rows_and_ranks_empty_texts_last(spark):
    docs = with_clashing_columns(
        make_numbered_documents(
            spark, [None, generate_prose(0, 50), "", generate_prose(1, 50)]
        )
    )
    assert sorted(resample(docs, docs.limit(0), 0.5).collect()) == docs.collect()[1::2]
