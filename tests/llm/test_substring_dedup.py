import random
from collections import Counter

import numpy as np
import pytest

from hopweave.limits import TASK_BYTES
from hopweave.llm.blocks import DocumentBlocks
from hopweave.llm.substring_dedup import remove_repeats, winnow
from hopweave.sources.storage import list_paths, shared_folder
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, make_numbered_documents, generate_prose


def generate_overlapping_texts():
    """Generate rows from excerpts of one source, sized around each threshold, and from a two-word vocabulary."""
    rng = random.Random(2)
    source_words = generate_prose(0, 1500).split()

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + rng.choice((1, 5, 12, 13, 14, 49, 50, 70))]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(0, 6))) for _ in range(120)
    ]
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randint(0, 90))) for _ in range(40)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("min_words", "anchor_words"),
    [(13, None), (13, 1), (13, 13), (50, None), (1, None)],
)
def test_duplicate_spans_are_maximal_and_match_brute_force(
    spark, as_on_a_cluster, min_words, anchor_words
):
    rows = generate_overlapping_texts()
    actual = {
        row.doc_id: row
        for row in remove_repeats(
            documents(spark, rows), min_words, anchor_words
        ).collect()
    }
    for (doc_id, text), removed in zip(
        rows, brute_force.find_duplicate_word_positions(rows, min_words)
    ):
        row = actual[doc_id]
        assert [
            position for start, end, _ in row.repeats for position in range(start, end)
        ] == sorted(removed)
        assert not {span.start for span in row.repeats} & {
            span.end for span in row.repeats
        }
        assert row.text.split() == [
            word
            for position, word in enumerate(text.split())
            if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(text.split()), len(removed))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c a b c", " é\n\na  b\tc\nx,  y a b c\n", "a b c", "A b c", None]
    assert by_id(remove_repeats(make_numbered_documents(spark, texts), 3), "text") == [
        texts[0],
        " é\n\nx,  y ",
        "",
        "A b c",
        "",
    ]


def test_duplicate_span_references_earliest_overlapping_document(spark):
    texts = ["d e f", "a b c", "x y z", "a b c d e f - x y z", "x y z"]
    assert by_id(remove_repeats(make_numbered_documents(spark, texts), 3), "repeats")[
        3:
    ] == [[(0, 6, 0), (7, 10, 2)], [(0, 3, 2)]]


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, as_on_a_cluster):
    text = generate_prose(0, 20)
    docs = documents(
        spark,
        [(1, text)] * 600
        + [(2, text), *((i, generate_prose(i, 20)) for i in range(3, 300))],
    )
    assert (
        max(
            row["count"]
            for row in DocumentBlocks.of(docs).rows.groupBy("block").count().collect()
        )
        < 100
    )
    assert Counter(row.n_removed for row in remove_repeats(docs, 13).collect()) == {
        0: 897,
        20: 1,
    }


def test_high_shuffle_partition_count_does_not_add_blocks_or_files(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    docs = make_numbered_documents(spark, [generate_prose(i, 20) for i in range(200)])
    paths_before = set(list_paths(spark, shared_folder(spark), "*/rdd-*"))
    with configured({"spark.sql.shuffle.partitions": 200, TASK_BYTES.setting: 1 << 20}):
        assert DocumentBlocks.of(docs).n_blocks == 4
    assert set(list_paths(spark, shared_folder(spark), "*/rdd-*")) <= paths_before
    with configured({TASK_BYTES.setting: 1 << 16}):
        assert DocumentBlocks.of(docs).n_blocks > 10


def test_texts_are_shuffled_once(spark, small_dir):
    result = remove_repeats(spark.read.parquet(f"{small_dir}/documents.parquet"), 13)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("width", [1, 2, 7, 8, 30])
def test_winnowing_selects_leftmost_minimum_hash(width):
    hashes = np.random.default_rng(0).integers(0, 9, 200).astype(np.uint64) << 32
    assert winnow(hashes, width).tolist() == [
        i + hashes[i : i + width].argmin() for i in range(201 - width)
    ]
