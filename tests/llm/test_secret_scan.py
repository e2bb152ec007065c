"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import random
from statistics import NormalDist

import numpy as np
import pytest

from hopweave.llm.randomness_tests import ENCODINGS, run_test_battery
from hopweave.llm.secret_scan import (
    MASK,
    discovery_thresholds,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import by_id, make_numbered_documents, generate_prose

ENCODINGS_BY_NAME = {encoding.name: encoding for encoding in ENCODINGS}

NON_SECRET_TOKENS = """internationalization counterrevolutionary Donaudampfschifffahrtsgesellschaft
    AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS org/apache/spark/sql/functions
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 zzzzzzzzzzzzzzzzzzzzzzzz X1X1X1X1X1X1X1X1X1X1
    state-of-the-art-results-2024 quarterlyreport2023final snake_case_variable_name"""


def generate_token(rng, encoding_name, length):
    return "".join(rng.choices(ENCODINGS_BY_NAME[encoding_name].alphabet, k=length))


def test_signatures_match_leftmost_and_too_short_matches_consume_their_span(spark):
    texts = [
        "é😀 API_KEY' :  \"abc.def-ghi_j",
        "passwd=elevenchars",
        "token=token =aaaaaaaaaaaaaa",
        "AKIA" + "Z" * 14 + " AKIA" + "Z" * 13,
        "secret:" + "a" * 16 + " " + "f" * 15,
        "toKen=aaaaaaaaaaaaaa",
    ]
    actual = by_id(find_secrets(make_numbered_documents(spark, texts)), "secrets")
    overlapping = [("assign", 0, 23, 7), ("hex", 7, 23, 7)]
    assert actual == [
        [("assign", 3, 29, 16)],
        [],
        [],
        [("access", 0, 18, 0)],
        overlapping,
        [],
    ]


def test_detects_random_tokens_and_ignores_non_secret_tokens(spark):
    rng = random.Random(5)
    token_specs = [
        ("base62", 24),
        ("base64", 40),
        ("base64url", 43),
        ("base32", 32),
        ("upper hex", 40),
        ("letters", 32),
    ]
    keys = [generate_token(rng, *spec) for spec in token_specs for _ in range(50)]
    texts = [
        f"{generate_prose(i, 30)} {key} {NON_SECRET_TOKENS}"
        for i, key in enumerate(keys)
    ]
    actual = by_id(find_secrets(make_numbered_documents(spark, texts)), "secrets")
    flagged = [
        [text[span.start : span.end] for span in spans]
        for text, spans in zip(texts, actual)
    ]
    assert all(tokens in ([], [key]) for tokens, key in zip(flagged, keys))
    assert sum(map(len, flagged)) > 0.95 * len(keys)


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_token_scores_are_approximately_standard_normal(encoding):
    characters = np.frombuffer(
        generate_token(random.Random(6), encoding.name, 40 * 3000).encode(), np.uint8
    )
    scores, _ = run_test_battery(encoding, characters, np.full(3000, 40))
    assert np.abs(scores.mean(axis=1)).max() < 0.2
    assert np.abs(scores.std(axis=1) - 1).max() < 0.15


def test_discovery_threshold_rises_with_nonsignificant_token_count():
    histogram = np.zeros((3, 500), np.int64)
    histogram[:, 0] = 10, 100_000, 10
    histogram[:2, round(NormalDist().inv_cdf(1 - 1e-3) / 0.02)] = 5
    histogram[:2, -1] = 5
    thresholds = discovery_thresholds(histogram, 0.01)
    assert [
        row[threshold_bin:].sum() for row, threshold_bin in zip(histogram, thresholds)
    ] == [10, 5, 0]


def test_redaction_merges_overlapping_spans_and_masks_all_secrets(spark):
    key = generate_token(random.Random(7), "base62", 40)
    texts = [
        f'é token = "0123456789abcdef00" and /hooks/{key}.',
        None,
        "",
        generate_prose(0, 50),
    ]
    redacted_df = redact_secrets(make_numbered_documents(spark, texts))
    masked_text, *other_texts = by_id(redacted_df, "text")
    assert masked_text.startswith(f'é token = "{MASK}" and ') and masked_text.endswith(
        f"{MASK}."
    )
    assert other_texts == texts[1:]
    assert by_id(find_secrets(redacted_df), "secrets") == [[]] * 4
