"""Generate a small dataset of edge-case rows. All data is synthetic, including the corrupt lines."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1

HUB_NODE_ID = 7
CHAIN_NODE_IDS = list(range(1000, 1040))
CORE_NODE_IDS = [
    LOWEST,
    -5,
    0,
    HUB_NODE_ID,
    2**31,
    2**53,
    2**53 + 1,
    HIGHEST,
    *range(10, 250, 3),
]
DISCONNECTED_NODE_IDS = [2000, 2001, 2002]

_VECTOR_TYPE = pa.list_(pa.float32())
_MASK_COLUMNS = ("train_mask", "val_mask", "test_mask")
_NODE_COLUMN_TYPES = {
    "feat": _VECTOR_TYPE,
    "label": pa.int32(),
    **dict.fromkeys(_MASK_COLUMNS, pa.int8()),
}
_INVALID_VECTORS = [
    None,
    [],
    [1.0] * 31,
    [1.0] * 33,
    *([1.0] * 31 + [value] for value in (None, NAN, INF, -INF)),
]
_INVALID_NODE_IDS = list(range(3000, 3000 + len(_INVALID_VECTORS)))
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_START_TIME = datetime(2024, 3, 30, 23, 0)


def write(output_dir: Path, empty: bool = False) -> str:
    """Write all tables as Parquet. If ``empty`` is set, only the model weights have rows."""
    for builder in (
        graph_nodes,
        graph_edges,
        node_lines,
        edge_lines,
        wide_nodes,
        node_updates,
        head_scores,
        step_reports,
        model_weights,
    ):
        table = builder(np.random.default_rng(5))
        n_rows = 0 if empty and builder is not model_weights else len(table)
        pq.write_table(
            table.slice(0, n_rows), output_dir / f"{builder.__name__}.parquet"
        )
    return str(output_dir)


def graph_nodes(random):
    rows = [(node, *_generate_node_row(random)) for node in CORE_NODE_IDS]
    rows[1] = (rows[1][0], [0.0] * 32, 3, 1, 0, 1)
    rows[2] = (rows[2][0], (3000 * random.normal(size=32)).tolist(), 4, 2, -1, None)
    rows += [
        (node, _generate_features(random), 1, 0, 0, 0)
        for node in CHAIN_NODE_IDS + DISCONNECTED_NODE_IDS
    ]
    rows += [
        (node, vector, 2, 1, 1, 1)
        for node, vector in zip(_INVALID_NODE_IDS, _INVALID_VECTORS)
    ]
    return _build_shuffled_table(random, rows, node_id=pa.int64(), **_NODE_COLUMN_TYPES)


def graph_edges(random):
    endpoints = [*CORE_NODE_IDS, *_INVALID_NODE_IDS, None, 4000, 4001]
    rows = [
        (_random_choice(random, endpoints), _random_choice(random, endpoints))
        for _ in range(900)
    ]
    rows += [(_random_choice(random, endpoints), HUB_NODE_ID) for _ in range(1300)]
    rows += (
        [(HIGHEST, LOWEST)] * 1100
        + [(HUB_NODE_ID, HUB_NODE_ID)] * 3
        + [(None, None)] * 2
    )
    rows += [
        *zip(CHAIN_NODE_IDS, CHAIN_NODE_IDS[1:] + [0]),
        (DISCONNECTED_NODE_IDS[0], DISCONNECTED_NODE_IDS[1]),
        (DISCONNECTED_NODE_IDS[1], DISCONNECTED_NODE_IDS[0]),
    ]
    return _build_shuffled_table(
        random, rows, src_node_id=pa.int64(), dst_node_id=pa.int64()
    )


def node_lines(random):
    def make_line(node, first_feature="0.5", label="3", masks="1,0,0"):
        features = ",".join(f"{value:.2f}" for value in random.normal(0, 0.3, 601))
        return f"{node},{first_feature},{features},{label},{masks}"

    valid_lines = [make_line(node, label=str(node % 41)) for node in range(20)]
    ids = [
        HIGHEST,
        LOWEST,
        HIGHEST + 1,
        "+0021",
        " 22 ",
        "23.0",
        "",
        "\t24",
        "２５",
        "1e3",
    ]
    feature_values = [
        "-.5",
        "1.",
        "2.5E-01",
        " +1 ",
        "3.4e38",
        "1e-60",
        "1.e2",
        "3.5e38",
        "1e999",
        "NaN",
        "inf",
    ]
    feature_values += [
        "",
        " ",
        ".",
        "-",
        "1e",
        "e1",
        "1 2",
        "1d",
        "1f",
        "0x1p3",
        "--1",
        "1.2.3",
        "1_0",
        '"1"',
    ]
    labels = ["", " ", "-1", "+07", "2147483647", "2147483648", "3.0", "x"]
    masks = [
        "True,FALSE,tRuE",
        ",,",
        "2,-1,0.0",
        " 1 , 0e5 ,.1",
        "-0,00,1e-3",
        "yes,0,0",
        "0,NaN,0",
        "0,0,t",
    ]
    edge_cases = [make_line(node) for node in ids]
    edge_cases += [
        make_line(100 + i, first_feature=text) for i, text in enumerate(feature_values)
    ]
    edge_cases += [make_line(200 + i, label=text) for i, text in enumerate(labels)]
    edge_cases += [make_line(300 + i, masks=text) for i, text in enumerate(masks)]
    edge_cases += [
        "",
        "   ",
        "\t",
        make_line(400, masks="1,0"),
        make_line(401, masks="1,0,0,"),
        make_line(402) + " ",
    ]
    edge_cases += [
        make_line(403).replace(",", ";"),
        ",".join(["name"] * 607),
        make_line(1, label="9"),
        " " + valid_lines[2],
    ]
    files = {
        "a.csv": valid_lines + [valid_lines[0]] * 30,
        "b 50%+c=d.csv": [*edge_cases, valid_lines[3]],
        "_typed.csv": [
            make_line(2**40, "7", "", "true,0,"),
            make_line(500, "-8", "", "False,2147483648,"),
        ],
        "marked.csv": [_BYTE_ORDER_MARK + make_line(501)],
        "short.csv": ["1,2,3"],
    }
    return _build_raw_lines_table(random, files)


def edge_lines(random):
    valid_lines = [
        f"{random.integers(24)},{_random_choice(random, [HUB_NODE_ID, HUB_NODE_ID, *range(4)])}"
        for _ in range(1100)
    ]
    edge_cases = [
        "",
        "  ",
        " 4 , 5 ",
        "+4,005",
        f"{LOWEST},{HIGHEST}",
        f"4,{HIGHEST + 1}",
        "4,5,",
        "4,5,6",
        "4",
    ]
    edge_cases += [
        "4,",
        ",5",
        ",",
        "4.0,5",
        "4;5",
        "4\t5",
        "4,\t5",
        "4,５",
        "src,dst",
        "4,5\u0085",
        "- 4,5",
        "6,6",
    ]
    return _build_raw_lines_table(
        random,
        {
            "a.csv": valid_lines,
            "b.csv": edge_cases + ["4,5"] * 600,
            "c.csv": [_BYTE_ORDER_MARK + "4,5"],
        },
    )


def wide_nodes(random):
    def make_row(node, first_feature=0.5, label=3, masks=(1, 0, 0)):
        return (
            node,
            first_feature,
            *random.normal(size=600),
            None if node == 9 else 0.1,
            label,
            *masks,
        )

    rows = [
        make_row(i, value)
        for i, value in enumerate([None, NAN, INF, -INF, 1e39, -1e300, 3.4e38, 1e-60])
    ]
    rows += [
        make_row(None),
        make_row(9),
        make_row(HIGHEST),
        make_row(10, label=None),
        make_row(10, label=255),
        *[make_row(11)] * 2,
    ]
    rows += [
        make_row(12, label=-128, masks=(None, 2, -1)),
        make_row(13, label=-129, masks=(256, 127, 128)),
    ]
    feature_types = {f"feat_{index}": pa.float64() for index in range(1, 603)}
    label_and_mask_types = dict.fromkeys(("label", *_MASK_COLUMNS), pa.int32())
    return _build_shuffled_table(
        random, rows, node_id=pa.int64(), **feature_types, **label_and_mask_types
    )


def node_updates(random):
    nodes = (
        [HUB_NODE_ID] * 12
        + CORE_NODE_IDS[:10]
        + [_INVALID_NODE_IDS[0], 4000, 4000, 5000]
    )
    rows = [
        (
            i,
            node,
            _START_TIME + timedelta(seconds=int(random.integers(3))),
            *_generate_node_row(random),
        )
        for i, node in enumerate(nodes)
    ]
    latest_timestamp = _START_TIME + timedelta(days=9)
    rows += [
        (100 + i, (HUB_NODE_ID, 4001)[i % 2], latest_timestamp, vector, 1, 1, 0, 0)
        for i, vector in enumerate(_INVALID_VECTORS)
    ]
    column_types = {
        "update_id": pa.int64(),
        "node_id": pa.int64(),
        "changed_at": pa.timestamp("us"),
    }
    return _build_shuffled_table(
        random, rows + rows[::3] + [rows[0]] * 20, **column_types, **_NODE_COLUMN_TYPES
    )


def head_scores(random):
    uniform_scores = [0.5] * 12
    invalid_heads = [
        None,
        [],
        [uniform_scores] * 3,
        [uniform_scores] * 3 + [None],
        [uniform_scores] * 3 + [uniform_scores[1:]],
    ]
    invalid_heads += [
        [uniform_scores] * 3 + [uniform_scores[1:] + [value]]
        for value in (None, NAN, -INF)
    ]
    rows = [
        (node, "it's", random.normal(size=(4, 12)).tolist())
        for node in [*CORE_NODE_IDS, *_INVALID_NODE_IDS, 4000]
    ]
    rows += [
        (node, "IT'S", (4000 * random.normal(size=(4, 12))).tolist())
        for node in CORE_NODE_IDS[:30]
    ]
    rows += [(node, "it's ", [uniform_scores] * 4) for node in CORE_NODE_IDS[:30]]
    rows += [
        (node, "broken", heads) for node, heads in zip(CORE_NODE_IDS, invalid_heads)
    ]
    rows += [
        (4000, "", [uniform_scores] * 4),
        (CHAIN_NODE_IDS[0], "outside", [uniform_scores] * 4),
    ]
    column_types = {
        "node_id": pa.int64(),
        "scorer": pa.string(),
        "heads": pa.list_(_VECTOR_TYPE),
    }
    return _build_shuffled_table(
        random, rows + rows[::5] + [rows[3]] * 90, **column_types
    )


def step_reports(random):
    def sample_metric():
        return _random_choice(random, [None, NAN, INF, 0.0, -1.0, *random.random(15)])

    def make_report(run_id, epoch, worker, step):
        n_samples = _random_choice(random, [None, 0, -4, 2**31 - 1, *[1024] * 8, 77])
        logged_at = _START_TIME + timedelta(minutes=30 * int(random.integers(9)))
        return (
            run_id,
            epoch,
            worker,
            step,
            n_samples,
            sample_metric(),
            sample_metric(),
            sample_metric(),
            logged_at,
        )

    steps = [step for step in range(-21, 70) if step != 40] + [2**31 - 8, 2**31 - 1]
    rows = [
        make_report(HIGHEST, epoch, worker, step)
        for epoch in (1, 2)
        for worker in (0, 1)
        for step in steps
    ]
    rows += [(2, 1, 0, 20, None, None, NAN, None, _START_TIME)]
    column_types = {
        "run_id": pa.int64(),
        **dict.fromkeys(("epoch", "worker", "step", "num_samples"), pa.int32()),
    }
    column_types |= dict.fromkeys(("loss", "train_acc", "elapsed_s"), pa.float64())
    return _build_shuffled_table(
        random,
        rows + rows[::7] + [rows[41]] * 200,
        **column_types,
        logged_at=pa.timestamp("us"),
    )


def model_weights(random):
    models = {
        "base": (32, 4, [128, 12]),
        "slim": (32, 2, [8, 12]),
        "deep": (32, 4, [16, 16, 12]),
    }
    rows = []
    for model, (n_inputs, n_heads, widths) in {
        **models,
        "wide": (602, 4, [8, 41]),
    }.items():
        for layer, width in enumerate(widths):
            for tensor in ("w_src", "w_dst", "w_res", "a_src", "a_dst", "bias"):
                shape = (
                    [n_inputs, n_heads * width]
                    if tensor[0] == "w"
                    else [n_heads, width]
                )
                values = (
                    random.normal(0, 1.5 / sum(shape) ** 0.5, shape)
                    .astype(np.float32)
                    .ravel()
                )
                rows.append(
                    (f"{model}/{layer}/{tensor}", model, layer, tensor, shape, values)
                )
            n_inputs = n_heads * width
    column_types = {
        "tensor_key": pa.string(),
        "model": pa.string(),
        "layer": pa.int32(),
        "tensor": pa.string(),
    }
    return _build_shuffled_table(
        random, rows, **column_types, shape=pa.list_(pa.int32()), weights=_VECTOR_TYPE
    )


def _random_choice(random, choices):
    return choices[random.integers(len(choices))]


def _generate_features(random):
    return random.normal(size=32).tolist()


def _generate_node_row(random):
    masks = [_random_choice(random, [None, 2, -1, 1, 0, 0, 0]) for _ in _MASK_COLUMNS]
    return (
        _generate_features(random),
        _random_choice(random, [None, -1, 12, *range(12)]),
        *masks,
    )


def _build_raw_lines_table(random, files):
    rows = [
        (name, i + 1, text)
        for name, lines in files.items()
        for i, text in enumerate(lines)
    ]
    return _build_shuffled_table(
        random, rows, file_name=pa.string(), line_no=pa.int64(), raw_line=pa.string()
    )


def _build_shuffled_table(random, rows, **column_types):
    shuffled = [rows[i] for i in random.permutation(len(rows))]
    return pa.table(
        [list(column) for column in zip(*shuffled)], schema=pa.schema(column_types)
    )
