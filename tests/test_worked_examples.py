"""Query tests on small tables with hand-computed expected results."""

from datetime import datetime
from math import exp, log, nan

import pytest

from hopweave.operators.attention import edge_attention
from hopweave.queries import graph, metrics
from hopweave.queries.dataset import SCHEMAS
from tests.graphs import make_deterministic_network, make_graph

ONES = [1.0] * 32
NOON = datetime(2024, 1, 1, 12)

# Log-probability of the predicted class when its mean logit across heads is 2 and the other eleven are 0.
CONFIDENT_LOG_PROB = 2 - log(exp(2) + 11)


def heads(predicted_class):
    return [[8.0 * (class_id == predicted_class) for class_id in range(12)]] + [
        [0.0] * 12
    ] * 3


def line(*leading_fields, label="1"):
    return ",".join(
        [*leading_fields, *["0"] * (603 - len(leading_fields)), label, "true", "0", ""]
    )


TABLES = {
    "graph_nodes": [
        (10, ONES, 0, 1, 0, 1),
        (20, ONES, 1, 0, 0, 2),
        (30, ONES, 12, 1, None, 0),
        (40, [1.0], 1, 0, 0, 1),
        (50, None, None, 0, 0, 0),
        (60, [nan] * 32, 3, 0, 1, 0),
        (70, ONES, -1, 0, 0, 0),
    ],
    "graph_edges": [
        (10, 20),
        (10, 20),
        (20, 10),
        (30, 20),
        (30, 30),
        (70, 40),
        (40, 10),
        (99, 10),
        (None, 10),
    ],
    "head_scores": [
        *[(10, "a", heads(0))] * 2,
        (20, "a", heads(0)),
        (30, "a", heads(None)),
        (40, "a", heads(1)),
        (10, "b", heads(0)[:3]),
    ],
    "step_reports": [
        (1, 1, 0, 0, 1, 1.0, nan, 1.0, NOON),
        *[(1, 1, 0, 3, 3, 0.0, 0.5, 0.5, NOON)] * 2,
        (1, 1, 0, 4, 0, 9.0, 1.0, 0.0, NOON),
        (1, 1, 0, 20, 1, None, 0.1, 0.5, NOON),
        (1, 2, 0, 1, None, 1.0, 1.0, 1.0, NOON),
    ],
    "node_lines": [
        ("a", 1, line("1", "7", "1e3", "NaN")),
        ("a", 2, line("2", "2147483648", " 5 ", "1", label="")),
        ("b", 1, "3,0.5,1.5,44,1,0,0"),
        ("b", 2, " "),
        ("b", 3, "4,7,1,0,0"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("examples")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_head_scores_produce_means_log_probs_and_predicted_class(spark, folder):
    merged = sorted(metrics.merge_heads(spark, folder).collect())
    assert [row.node_id for row in merged] == [10, 20, 30, 40]
    assert merged[3] == ("a", 40, [0, 8] + [0] * 46, [0, 2] + [0] * 10)
    *_, tied, confident = sorted(metrics.class_log_probs(spark, folder).collect())
    assert tied == ("a", 30, pytest.approx([-log(12)] * 12), 0)
    assert confident == (
        "a",
        40,
        pytest.approx(
            [CONFIDENT_LOG_PROB - 2, CONFIDENT_LOG_PROB] + [CONFIDENT_LOG_PROB - 2] * 10
        ),
        1,
    )


def test_only_missing_reverse_edges_are_added(spark, folder):
    added = graph.add_reverse_edges(spark, folder).filter("added")
    assert sorted(row[:2] for row in added.collect()) == [
        (10, 40),
        (10, 99),
        (20, 10),
        (20, 30),
        (40, 70),
    ]


@pytest.mark.parametrize("scale", [1e9, 1e18])
def test_attention_is_uniform_for_identical_sources_with_large_scores(spark, scale):
    nodes = [(node, [scale, -scale], 0, 1, 0, 0) for node in range(3)]
    weights = edge_attention(
        make_graph(spark, nodes, [(1, 0)] * 3 + [(2, 0)]), make_deterministic_network()
    )
    actual = {
        row[:3]: row.attention for row in weights.filter("dst_node_id = 0").collect()
    }
    assert actual == dict.fromkeys(
        [(0, 0, 1), (1, 0, 3), (2, 0, 1)], pytest.approx([0.2, 0.2], abs=1e-12)
    )
