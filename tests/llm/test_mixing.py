import random
from collections import Counter

import numpy as np
import pytest

from hopweave.limits import HOT_KEY_ROWS
from hopweave.llm.cube import (
    LANDING_SIZE,
    run_flight_phase,
    is_undecided,
    run_landing_phase,
)
from hopweave.llm.mixing import MixSettings, cyclic_weights, mix, plan_mix
from tests.llm.corpora import documents, with_clashing_columns


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    sources = ["big"] * 1500 + ["middle"] * 400 + ["tiny"] * 5 + [None] * 300
    return documents(
        spark,
        [(i, "w " * int(rng.lognormvariate(3, 1)), s) for i, s in enumerate(sources)],
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(np.append(rng.integers(0, 900, 70), [5] * 20))
    inclusion_probs = rng.uniform(0.1, 0.9, len(sizes))
    flight_results = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)]
    )
    assert is_undecided(flight_results).sum(axis=1).max() <= LANDING_SIZE
    assert flight_results.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert flight_results @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert np.abs(flight_results.mean(axis=0) - inclusion_probs).max() < 0.05

    balanced_samples = np.array(
        [run_landing_phase(probs, sizes, rng) for probs in flight_results[:300]]
    )
    independent_samples = rng.random(balanced_samples.shape) < inclusion_probs
    assert not is_undecided(balanced_samples).any()
    assert (balanced_samples @ sizes).std() < (independent_samples @ sizes).std() / 20


def test_flight_phase_decides_very_long_document_and_preserves_its_inclusion_probability():
    rng = np.random.default_rng(1)
    sizes = np.append(5000, rng.integers(0, 400, 400))
    outcomes = np.array(
        [run_flight_phase(np.full(len(sizes), 0.3), sizes, rng)[0] for _ in range(150)]
    )
    assert not is_undecided(outcomes).any()
    assert outcomes.mean() == pytest.approx(0.3, abs=0.12)


@pytest.mark.parametrize(
    "sizes", [[5] * 200, [0] * 50, [10**6] + [3] * 100, [10**6, 10**5] + [3] * 100]
)
def test_flight_phase_terminates_with_equal_sizes_or_extreme_outliers(sizes):
    deltas = (
        run_flight_phase(
            np.full(len(sizes), 0.3), np.array(sizes), np.random.default_rng(2)
        )
        - 0.3
    )
    assert (deltas.sum(), deltas @ sizes) == pytest.approx((0, 0), abs=1e-3)
    assert np.isclose(np.abs(deltas - 0.2), 0.5).sum() >= len(sizes) - LANDING_SIZE


def test_sources_meet_word_and_document_count_targets(docs):
    plan = plan_mix(docs, cyclic_weights(docs)).collect()
    for source in ("big", "middle", None):
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=3
        )
    assert {row.copies for row in plan if row.source == "tiny"} == {3}
    assert sum(row.taken for row in plan) == pytest.approx(
        sum(row.size for row in plan), rel=0.005
    )


def test_total_error_across_small_cells_is_at_most_half_the_largest_document(
    docs, as_on_a_cluster
):
    rows = (
        plan_mix(docs, cyclic_weights(docs), MixSettings(cell_documents=48))
        .filter("source = 'big'")
        .collect()
    )
    assert (
        abs(sum(row.taken for row in rows) - rows[0].target)
        <= max(row.size for row in rows) / 2
    )
    assert sum(row.copies for row in rows) == pytest.approx(
        1500 * rows[0].target / rows[0].source_size, abs=3
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def get_copy_counts(df, seed):
        plan = plan_mix(
            df, cyclic_weights(df), MixSettings(seed=seed, cell_documents=500)
        )
        return {row.doc_id: row.copies for row in plan.collect()}

    assert (
        get_copy_counts(docs, 1)
        == get_copy_counts(docs.repartition(3), 1)
        != get_copy_counts(docs, 2)
    )


def test_unweighted_sources_are_excluded_and_oversized_budget_is_capped_by_max_repeats(
    spark, docs
):
    weights = spark.createDataFrame(
        [("big", 1), (None, 5), ("absent", 9)], "source string, weight int"
    )
    plan = plan_mix(docs, weights, MixSettings(share=10, max_repeats=2))
    assert set(plan.select("source", "copies").collect()) == {
        ("big", 2),
        (None, 2),
        ("middle", 0),
        ("tiny", 0),
    }


def test_mix_samples_duplicate_rows_individually_and_emits_planned_copies(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(None, "a b", "x")] * 90 + [(i, "c d", "y") for i in range(30)]
        )
    )
    mixed_df = mix(docs, cyclic_weights(docs))
    assert mixed_df.columns == [*docs.columns, "copy"]
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == {"x": 40, "y": 80}
    assert len(set(rows)) == len(rows)


def test_mix_is_unchanged_when_duplicates_exceed_hot_key_threshold(spark, configured):
    docs = documents(
        spark, [(None, "a b", "x")] * 900 + [(i, "c d", "y") for i in range(300)]
    )
    expected = Counter(mix(docs, cyclic_weights(docs)).collect())
    with configured({HOT_KEY_ROWS.setting: 50}):
        assert Counter(mix(docs, cyclic_weights(docs)).collect()) == expected
