import random

import pytest

from hopweave.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_prose,
    with_clashing_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


def contaminated_corpus():
    """Return benchmark items of varying length, and texts quoting them with altered case and punctuation."""
    rng = random.Random(3)
    items = [
        (f"q{n_words}", generate_prose(n_words, n_words))
        for n_words in (*range(12), 30, 60)
    ]
    items += [
        (None, generate_prose("unnamed", 15)),
        ("loop", "x " * 14 + "y x x"),
        ("twin", items[-1][1]),
    ]

    def sample_excerpt():
        words = rng.choice(items)[1].split()
        start = rng.choice((0, 0, rng.randint(0, len(words))))
        separator = rng.choice((" ", "\n", " -- ", "_"))
        return separator.join(
            words[start : start + rng.choice((6, 9, 10, 11, 25))]
        ).replace("a", "A")

    return items, [
        " ".join(
            f"{sample_excerpt()} {generate_prose(i + j, j % 3)}" for j in range(i % 5)
        )
        for i in range(150)
    ]


@pytest.mark.parametrize(("window_words", "gram_words"), [(10, 6), (10, 1), (4, 4)])
def test_find_contamination_matches_brute_force(
    spark, at_any_size, window_words, gram_words
):
    items, texts = contaminated_corpus()
    results = find_contamination(
        make_numbered_documents(spark, texts),
        benchmark(spark, items),
        window_words,
        gram_words,
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        expected_positions, expected_ids = brute_force.contamination(
            texts[row.doc_id], items, window_words
        )
        assert [
            position for start, end in row.spans for position in range(start, end)
        ] == sorted(expected_positions)
        assert not {start for start, _ in row.spans} & {end for _, end in row.spans}
        assert (row.n_hit, row.item_ids) == (
            len(expected_positions),
            sorted(expected_ids),
        )


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated(spark):
    item = generate_prose("item", 20)
    rows = [
        (1, item),
        (None, f"so {item}"),
        (1, generate_prose(1, 40)),
        (None, generate_prose(2, 40)),
        (2, None),
        (2, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert (
        drop_contaminated(docs_df, benchmark(spark, [("q", item)])).collect()
        == docs_df.collect()[2:]
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(rows)


def test_drop_contaminated_handles_missing_item_ids_and_passage_shared_by_all_items(
    spark,
):
    instructions = generate_prose("instructions", 40)
    items_df = spark.createDataFrame(
        [(f"{instructions} {generate_prose(i, 20)}",) for i in range(500, 1000)],
        "text string",
    )
    docs_df = make_numbered_documents(
        spark,
        [f"{generate_prose(i, 30)} {instructions * (i % 3 == 0)}" for i in range(300)],
    )
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items_df).collect()
    ) == [i for i in range(300) if i % 3]


def test_returns_one_result_per_duplicate_row_under_skew(spark, as_on_a_cluster):
    item = generate_prose("item", 20)
    result_df = find_contamination(
        documents(spark, [(None, item)] * 450 + [(1, "")]),
        benchmark(spark, [("q", item)]),
    )
    assert sorted(row.n_hit for row in result_df.collect()) == [0] + [20] * 450
