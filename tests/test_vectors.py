import math

import pytest

from hopweave.functions import vectors


def value(spark, expression):
    return spark.sql(f"SELECT {expression}").first()[0]


def test_is_finite_vector_accepts_only_complete_finite_vectors(spark):
    cases = [
        "array(1, -2)",
        "NULL",
        "array()",
        "array(1)",
        "array(1, NULL)",
        "array(NULL, NULL)",
    ]
    cases += [
        f"array(1, float('{non_finite}'))" for non_finite in ("nan", "inf", "-inf")
    ]
    predicates = (
        vectors.is_finite_vector(f"CAST({case} AS array<float>)", 2) for case in cases
    )
    assert value(spark, f"array({', '.join(predicates)})") == [True] + [False] * 8


def test_log_softmax_stays_finite_for_large_scores(spark):
    expected = [-math.log(2), -math.log(2), -6000 - math.log(2)]
    assert value(
        spark, vectors.log_softmax("array(3000D, 3000D, -3000D)")
    ) == pytest.approx(expected)


def test_argmax_returns_first_index_on_ties(spark):
    assert value(spark, vectors.argmax("array(1D, 5D, 5D)")) == 1


def test_heads_are_concatenated_or_averaged(spark):
    heads = "array(array(1F, 2F), array(3F, 6F))"
    assert value(spark, vectors.concat_heads(heads)) == [1, 2, 3, 6]
    assert value(spark, vectors.mean_heads(heads, 2, 2)) == [2, 4]
