"""DuckDB SQL for the results of ``hopweave.queries.scoring``."""

from hopweave.queries.dataset_sql import (
    DEGREES,
    GRAPH,
    HAS_CLASS,
    IN_SPLIT,
    SPLITS,
    UPDATED_NODES,
    graph_ctes,
    network,
)

_BASE_MODEL_CTES = f"{GRAPH}, {network('base', 2)}"


def _split_report_sql(model: str) -> str:
    return f"""
    SELECT '{model}' AS model, split, count(label) AS n, count(*) FILTER (pred = label) AS n_correct,
           n_correct / nullif(n, 0) AS accuracy, avg(-log_probs[label + 1]) AS loss
    FROM {SPLITS} LEFT JOIN (nodes JOIN {model} USING (node_id)) ON {IN_SPLIT} AND {HAS_CLASS}
    GROUP BY split"""


PROJECT_HEADS = f"""
WITH {_BASE_MODEL_CTES}
SELECT node_id, head, list(z ORDER BY d) AS projection, src_term, dst_term
FROM base_0_projections JOIN base_0_terms USING (node_id, head) GROUP BY ALL"""

ATTENTION_SCORES = f"WITH {_BASE_MODEL_CTES} SELECT * FROM base_0_scores"

EDGE_SOFTMAX = f"WITH {_BASE_MODEL_CTES} SELECT * FROM base_0_attention"

AGGREGATE_MESSAGES = f"""
WITH {_BASE_MODEL_CTES}
SELECT node_id, head, in_degree, list(message ORDER BY d) AS message FROM base_0_outputs GROUP BY ALL"""

ATTENTION_LAYER = (
    f"WITH {_BASE_MODEL_CTES} SELECT node_id, h AS state FROM base_0_states"
)

TOP_ATTENTION_SOURCES = f"""
WITH {_BASE_MODEL_CTES},
weights AS (
    SELECT dst_node_id AS node_id, src_node_id, avg(n_edges * attention) AS weight
    FROM base_1_attention GROUP BY ALL)
SELECT node_id,
       (row_number() OVER (PARTITION BY node_id ORDER BY round(weight, 9) DESC, src_node_id))::INTEGER
           AS place,
       src_node_id, weight
FROM weights QUALIFY place <= 3"""

SCORE_ALL_NODES = f"WITH {_BASE_MODEL_CTES} SELECT * FROM base"

SCORE_VALIDATION_NODES = f"""
WITH {_BASE_MODEL_CTES}
SELECT base.* FROM base JOIN nodes USING (node_id) WHERE val_mask <> 0"""

DEEP_INFERENCE = f"WITH {GRAPH}, {network('deep', 3)} SELECT * FROM deep"

EVALUATE_CHECKPOINT = f"""
WITH {_BASE_MODEL_CTES}
SELECT split, n, n_correct, accuracy, (SELECT count(*) FROM nodes) AS num_samples
FROM ({_split_report_sql("base")})"""

COMPARE_CHECKPOINTS = f"""
WITH {_BASE_MODEL_CTES}, {network("deep", 3)}, {network("slim", 2)},
report AS ({" UNION ALL ".join(_split_report_sql(model) for model in ("base", "deep", "slim"))})
SELECT *, model = (SELECT model FROM report WHERE split = 'val' ORDER BY n_correct DESC, model LIMIT 1)
           AS is_best
FROM report"""

ACCURACY_BY_DEGREE = f"""
WITH {_BASE_MODEL_CTES}, {DEGREES}
SELECT (2 ** floor(log2(in_degree)))::BIGINT AS degree_from, count(*) AS n,
       count(*) FILTER (pred = label) AS n_correct, n_correct / n AS accuracy
FROM nodes JOIN base USING (node_id) JOIN degrees USING (node_id)
WHERE test_mask <> 0 AND {HAS_CLASS}
GROUP BY degree_from"""

RESCORE_AFTER_UPDATES = f"""
WITH {_BASE_MODEL_CTES}, {UPDATED_NODES}, {graph_ctes("updated_nodes", "_after")}, {network("base", 2, "_after")}
SELECT base_after.*, base.pred AS old_pred FROM base_after LEFT JOIN base USING (node_id)"""
