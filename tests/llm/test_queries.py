"""Compare each query with its brute-force and SQL references on sample data, edge-case rows and empty tables."""

from collections import Counter
from types import SimpleNamespace

import pytest

from hopweave.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (10, generate_prose("shared", 60)),
    *[(9, generate_prose("shared", 25))] * 2,
    (3, "ONE!"),
    (4, None),
    (5, "?"),
]
LABELS = [(7, 1, 0), (8, 0, 0), (9, 1, None), (10, None, 1), (None, 1, 0)]
PAGES = [
    (1, None, None),
    (1, None, None),
    (None, "u", ""),
    (2, "v", "<article><p>é &amp;\n😀"),
]
SQL_BY_QUERY = {
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data(request, spark, small_dir, tmp_path_factory):
    data_dir = (
        small_dir
        if request.param == "sample"
        else str(tmp_path_factory.mktemp(request.param))
    )
    if request.param != "sample":
        tables = {
            "documents": documents(spark, make_edge_case_rows()),
            "benchmark": spark.createDataFrame(
                BENCHMARK_ITEMS, "item_id bigint, text string"
            ),
            "labels": spark.createDataFrame(
                LABELS, "doc_id bigint, quality int, toxic int"
            ),
            "pages": spark.createDataFrame(
                PAGES, "page_id bigint, url string, html string"
            ),
        }
        for name, df in tables.items():
            df = with_clashing_columns(df.limit(0) if request.param == "empty" else df)
            df.write.parquet(f"{data_dir}/{name}.parquet")

    def read_rows(name, *columns):
        return [
            tuple(row)
            for row in spark.read.parquet(f"{data_dir}/{name}.parquet")
            .select(*columns)
            .collect()
        ]

    return SimpleNamespace(
        folder=data_dir,
        run=lambda query: query(spark, data_dir).collect(),
        rows=read_rows("documents", "doc_id", "text", "source"),
        items=read_rows("benchmark", "item_id", "text"),
        pages=read_rows("pages", "page_id", "url", "html"),
    )


def assert_leading_columns_equal(actual, expected):
    """Assert that the rows match, ignoring row order and any extra trailing columns in `actual`."""
    n_columns = len(expected[0]) if expected else 0
    assert Counter(tuple(row)[:n_columns] for row in actual) == Counter(expected)


def test_source_mix(data):
    actual = data.run(queries.source_mix)
    assert_leading_columns_equal(
        actual,
        [(doc_id, len(brute_force.words(text))) for doc_id, text, _ in data.rows],
    )
    for source, (size, target) in (
        brute_force.mix_targets(data.rows) if data.rows else {}
    ).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.51 * max(
            row.size for row in source_rows
        )


def test_importance_resampling(data):
    actual = data.run(queries.importance_resampling)
    assert_leading_columns_equal(
        actual,
        [(doc_id, len(brute_force.words(text))) for doc_id, text, _ in data.rows],
    )
    assert sorted(row.rank for row in actual) == list(range(len(actual)))


def test_secret_scan(data):
    expected = [(doc_id, *brute_force.secrets(text)) for doc_id, text, _ in data.rows]
    assert_leading_columns_equal(data.run(queries.secret_scan), expected)


def test_page_texts(data):
    texts = [
        (page_id, url, brute_force.article_text(html))
        for page_id, url, html in data.pages
    ]
    assert_leading_columns_equal(
        data.run(queries.page_texts), [(*row, len(row[2])) for row in texts]
    )


def test_language_model_scores(data):
    model = brute_force.KneserNey(
        [text for doc_id, text, _ in data.rows if not brute_force.is_held_out(doc_id)],
        3,
    )
    actual = sorted(
        data.run(queries.language_model_scores),
        key=lambda row: (str(row.doc_id), row.n_tokens),
    )
    input_rows = sorted(
        data.rows, key=lambda row: (str(row[0]), len(model.tokens(row[1])))
    )
    for row, (doc_id, text, _) in zip(actual, input_rows, strict=True):
        tokens = model.tokens(text)
        n_known = sum(token in model.unigrams for token in tokens)
        assert row[:5] == (
            doc_id,
            brute_force.is_held_out(doc_id),
            len(tokens),
            n_known,
            model.unigrams.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (model.unigram_score(text), model.score(text))
        )


def test_quality_verdicts(data):
    actual = data.run(queries.quality_verdicts)
    assert_leading_columns_equal(
        actual, [(doc_id, *brute_force.quality(text)) for doc_id, text, _ in data.rows]
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_near_duplicate_classes(data):
    expected = [
        row[:3] for row in brute_force.find_similarity_components(data.rows, 4, 85)
    ]
    assert_leading_columns_equal(data.run(queries.near_duplicate_classes), expected)


def test_benchmark_overlap(data):
    expected = []
    for doc_id, text, _ in data.rows:
        hits, item_ids = brute_force.contamination(text, data.items, 10)
        digest = brute_force.sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                len(brute_force.alphanumeric_words(text)),
                len(hits),
                len(item_ids),
                digest,
                bool(hits),
            )
        )
    assert_leading_columns_equal(data.run(queries.benchmark_overlap), expected)


def test_repeated_passages(data):
    expected = []
    for (doc_id, text, _), removed in zip(
        data.rows, brute_force.find_duplicate_word_positions(data.rows, 13)
    ):
        words = brute_force.words(text)
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected.append(
            (doc_id, len(words), len(removed), brute_force.sha256(deduplicated_text))
        )
    assert_leading_columns_equal(data.run(queries.repeated_passages), expected)


def test_license_scan(data):
    actual = data.run(queries.license_scan)
    assert_leading_columns_equal(
        actual,
        [(doc_id, *brute_force.license_names(text)) for doc_id, text, _ in data.rows],
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, data, query):
    assert_same_rows(
        query(spark, data.folder).toArrow(), run_sql(SQL_BY_QUERY[query], data.folder)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql_on_medium_dataset(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir).toArrow(), run_sql(SQL_BY_QUERY[query], medium_dir)
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.benchmark_overlap, queries.repeated_passages]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    result = query(spark, small_dir)
    expected = result.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.toArrow(), expected)
