import random
from collections import Counter

import pytest

from hopweave.llm import jaccard_join, jaccard_links
from tests.llm import brute_force
from tests.llm.corpora import (
    by_id,
    documents,
    replace_random_words,
    make_numbered_documents,
    generate_prose,
    with_clashing_columns,
)


def near_duplicate_corpus():
    """Build rows with near-duplicates of varying similarity, chained overlaps, exact duplicates and boilerplate."""
    rng, texts = random.Random(1), []
    for cluster, n_words in enumerate((12, 40, 150, 600)):
        base = generate_prose(cluster, n_words)
        texts += [
            replace_random_words(base, i, rng.randint(0, n_words // 40 + 1))
            for i in range(60)
        ]
        texts += [
            " ".join(base.split()[: n_words * (100 - trim_percent) // 100])
            for trim_percent in range(0, 40, 4)
        ]
    chain_words = generate_prose("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_prose('notice', 50)} {generate_prose(i, i % 14)}"
        for i in range(100, 160)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(80)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(("shingle_words", "percent"), [(4, 85), (2, 50), (1, 100)])
def test_links_and_components_match_brute_force(spark, shingle_words, percent):
    actual = jaccard_join.jaccard_join(
        documents(spark, near_duplicate_corpus()), shingle_words, percent / 100
    )
    expected = brute_force.find_similarity_components(
        near_duplicate_corpus(), shingle_words, percent
    )
    assert Counter(row[:4] for row in actual.collect()) == Counter(expected)


def test_small_blocks_small_tiles_and_salted_joins_preserve_results(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_links, "_TILE_SHINGLES", 15_000)
    actual = jaccard_join.jaccard_join(documents(spark, near_duplicate_corpus()))
    assert Counter(row[:4] for row in actual.collect()) == Counter(
        brute_force.find_similarity_components(near_duplicate_corpus(), 5, 80)
    )


@pytest.mark.parametrize(("shingle_words", "percent"), [(4, 85), (5, 70)])
def test_skipping_already_connected_pairs_preserves_components(
    spark, monkeypatch, shingle_words, percent
):
    monkeypatch.setattr(jaccard_links, "_TILE_SHINGLES", 5_000)
    actual = jaccard_join.jaccard_join(
        documents(spark, near_duplicate_corpus()),
        shingle_words,
        percent / 100,
        count_links=False,
    )
    expected = brute_force.find_similarity_components(
        near_duplicate_corpus(), shingle_words, percent
    )
    assert Counter(row[:3] for row in actual.collect()) == Counter(
        row[:3] for row in expected
    )


def test_large_near_duplicate_cluster_is_connected_without_comparing_all_tile_pairs(
    spark, monkeypatch
):
    row_counts = []
    original_in_tile_pairs = jaccard_links._in_tile_pairs

    def spy_in_tile_pairs(routes, unit):
        tile_pairs_df = original_in_tile_pairs(routes, unit)
        row_counts.append(tile_pairs_df.count())
        return tile_pairs_df

    monkeypatch.setattr(jaccard_links, "_TILE_SHINGLES", 30_000)
    monkeypatch.setattr(jaccard_links, "_in_tile_pairs", spy_in_tile_pairs)
    texts = [
        replace_random_words(generate_prose(0, 300), seed, 2) for seed in range(2000)
    ]
    assert set(
        by_id(
            jaccard_join.jaccard_join(
                make_numbered_documents(spark, texts), count_links=False
            ),
            "component_id",
        )
    ) == {0}
    assert sum(row_counts) < 20 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("a", 100), ("a", 85), ("b", 100), ("b", 84))
    ]
    assert by_id(
        jaccard_join.jaccard_join(make_numbered_documents(spark, texts), 1, 0.85),
        "component_id",
    ) == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    text = generate_prose(0, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 0, 1)),
        (None, text),
        (8, None),
        (9, None),
        (None, generate_prose(1, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    input_rows = docs.collect()
    assert Counter(jaccard_join.drop_near_duplicates(docs).collect()) == Counter(
        [input_rows[0], *input_rows[4:]]
    )
