"""Shared DuckDB SQL fragments that define the expected query results independently of Spark.

Each ``*_sql`` module holds the reference SQL for the corresponding query module. The statements are
written for clarity on small data, and the tests compare the Spark results against them.
"""

from hopweave.queries.dataset import BATCH_SIZE, N_CLASSES, N_FEATURES, SCORER_HEADS


def is_finite_list_sql(column: str, length: int) -> str:
    return f"(len({column}) = {length} AND len(list_filter({column}, lambda x: isfinite(x))) = {length})"


def graph_ctes(node_table: str, suffix: str = "") -> str:
    """Build the ``nodes``, ``edges`` and ``pairs`` CTEs, appending ``suffix`` to each name."""
    return f"""
nodes{suffix} AS (SELECT * FROM {node_table} WHERE {is_finite_list_sql("feat", N_FEATURES)}),
edges{suffix} AS (
    SELECT src_node_id, dst_node_id FROM graph_edges
    WHERE src_node_id <> dst_node_id
      AND src_node_id IN (SELECT node_id FROM nodes{suffix})
      AND dst_node_id IN (SELECT node_id FROM nodes{suffix})
    UNION ALL
    SELECT node_id, node_id FROM nodes{suffix}),
pairs{suffix} AS (SELECT src_node_id, dst_node_id, count(*) AS n_edges FROM edges{suffix} GROUP BY ALL)"""


def batched_cte(source: str, order_by: str = "node_id") -> str:
    """Build the ``batched`` CTE, which adds ``batch_id`` and ``pos`` to the rows of ``source``."""
    return f"""
batched AS (
    SELECT *, place // {BATCH_SIZE} AS batch_id, (place % {BATCH_SIZE})::INTEGER AS pos
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS place FROM {source}))"""


def predictions_cte(name: str, class_scores: str, key: str = "node_id") -> str:
    """Build the CTE ``name`` with ``log_probs`` and ``pred`` from rows of key, ``class_id`` and ``y``."""
    return f"""
{name} AS (
    SELECT {key}, list(shifted - ln(mass) ORDER BY class_id) AS log_probs,
           min(class_id) FILTER (shifted = 0)::INTEGER AS pred
    FROM (SELECT *, sum(exp(shifted)) OVER (PARTITION BY {key}) AS mass
          FROM (SELECT *, y - max(y) OVER (PARTITION BY {key}) AS shifted FROM {class_scores}))
    GROUP BY ALL)"""


GRAPH = graph_ctes("graph_nodes")

DEGREES = """
degrees AS (
    FROM (SELECT dst_node_id AS node_id, count(*) AS in_degree FROM edges GROUP BY ALL)
    JOIN (SELECT src_node_id AS node_id, count(*) AS out_degree FROM edges GROUP BY ALL) USING (node_id))"""

HAS_CLASS = f"label BETWEEN 0 AND {N_CLASSES - 1}"
SEEDS = f"(SELECT node_id FROM nodes WHERE train_mask <> 0 AND {HAS_CLASS})"

SPLITS = "(VALUES ('train'), ('val'), ('test')) splits(split)"
IN_SPLIT = "CASE split WHEN 'train' THEN train_mask WHEN 'val' THEN val_mask ELSE test_mask END <> 0"

UPDATED_NODES = f"""
winners AS (
    SELECT *, count(*) OVER (PARTITION BY node_id) AS n_updates
    FROM (SELECT DISTINCT * FROM node_updates WHERE {is_finite_list_sql("feat", N_FEATURES)})
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY changed_at DESC, update_id DESC) = 1),
updated_nodes AS (
    SELECT node_id, feat, label, train_mask, val_mask, test_mask, update_id FROM winners
    UNION ALL BY NAME
    SELECT * FROM graph_nodes ANTI JOIN winners USING (node_id))"""

EXTERNAL_SCORES = f"""
sound_scores AS (
    SELECT DISTINCT * FROM head_scores
    WHERE len(heads) = {SCORER_HEADS}
      AND len(list_filter(heads, lambda head: {is_finite_list_sql("head", N_CLASSES)})) = {SCORER_HEADS}),
mean_scores AS (
    SELECT scorer, node_id, class_id, avg(heads[head + 1][class_id + 1]::DOUBLE) AS y
    FROM sound_scores, range({SCORER_HEADS}) h(head), range({N_CLASSES}) c(class_id)
    GROUP BY ALL),
{predictions_cte("predictions", "mean_scores", "scorer, node_id")},
labelled AS (FROM predictions JOIN graph_nodes USING (node_id) WHERE {HAS_CLASS})"""

INTEGER = "[+-]?[0-9]+"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
BOOLEAN = "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]"
FIELDS = "list_transform(string_split(raw_line, ','), lambda field: trim(field, ' '))"


def parse_field_sql(field: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {sql_type}) END"


def _mask(field: str) -> str:
    return (
        f"coalesce(lower({field}) = 'true' OR try_cast({field} AS DOUBLE) <> 0, false)"
    )


NODE_LINES = f"""
node_fields AS (SELECT *, {FIELDS} AS f FROM node_lines),
typed_nodes AS (
    SELECT *, {parse_field_sql("f[1]", INTEGER, "BIGINT")} AS node_id,
           list_transform(f[2:603], lambda x: {parse_field_sql("x", NUMBER, "FLOAT")}) AS features,
           {parse_field_sql("f[604]", INTEGER, "INTEGER")} AS label,
           {_mask("f[605]")} AS train_mask, {_mask("f[606]")} AS val_mask, {_mask("f[607]")} AS test_mask
    FROM node_fields),
judged_nodes AS (
    SELECT *, CASE
        WHEN f = [''] THEN 'blank'
        WHEN len(f) <> 607 THEN 'field_count'
        WHEN node_id IS NULL THEN 'bad_id'
        WHEN NOT {is_finite_list_sql("features", 602)} THEN 'bad_feature'
        WHEN label IS NULL AND f[604] <> '' THEN 'bad_label'
        WHEN len(list_filter(f[605:607], lambda x: regexp_full_match(x, '{NUMBER}|{BOOLEAN}|'))) < 3
            THEN 'bad_mask'
        ELSE 'ok' END AS status
    FROM typed_nodes),
distinct_node_lines AS (
    SELECT DISTINCT ON (raw_line) node_id, features, label, train_mask, val_mask, test_mask
    FROM judged_nodes WHERE status = 'ok'),
file_nodes AS (FROM distinct_node_lines QUALIFY count(*) OVER (PARTITION BY node_id) = 1)"""

EDGE_LINES = f"""
typed_edges AS (
    SELECT *, {parse_field_sql("f[1]", INTEGER, "BIGINT")} AS src_node_id,
           {parse_field_sql("f[2]", INTEGER, "BIGINT")} AS dst_node_id
    FROM (SELECT *, {FIELDS} AS f FROM edge_lines)),
judged_edges AS (
    SELECT *, CASE
        WHEN f = [''] THEN 'blank'
        WHEN len(f) <> 2 THEN 'field_count'
        WHEN src_node_id IS NULL OR dst_node_id IS NULL THEN 'bad_id'
        ELSE 'ok' END AS status
    FROM typed_edges),
file_edges AS (SELECT src_node_id, dst_node_id FROM judged_edges WHERE status = 'ok')"""

FILE_GRAPH = f"""{NODE_LINES}, {EDGE_LINES},
known_edges AS (
    FROM file_edges
    WHERE src_node_id IN (SELECT node_id FROM file_nodes)
      AND dst_node_id IN (SELECT node_id FROM file_nodes))"""


def attention_layer_ctes(
    model: str, layer: int, inputs: str, edge_counts: str, prefix: str
) -> str:
    """Build ``<prefix>_projections``, ``_terms``, ``_scores``, ``_attention``, ``_outputs`` and ``_states``.

    ``inputs`` must have ``node_id`` and the vector column ``h``.
    """
    return f"""
{prefix}_tensors AS (
    SELECT tensor, shape, unnest(weights)::DOUBLE AS w, unnest(range(len(weights))) AS i
    FROM model_weights WHERE model = '{model}' AND layer = {layer}),
{prefix}_columns AS (
    FROM (SELECT i % shape[2] AS j,
                 list(w ORDER BY i) FILTER (tensor = 'w_src') AS w_src,
                 list(w ORDER BY i) FILTER (tensor = 'w_dst') AS w_dst,
                 list(w ORDER BY i) FILTER (tensor = 'w_res') AS w_res
          FROM {prefix}_tensors WHERE tensor IN ('w_src', 'w_dst', 'w_res') GROUP BY ALL)
    JOIN (SELECT i AS j, (i // shape[2])::INTEGER AS head, i % shape[2] AS d,
                 max(w) FILTER (tensor = 'a_src') AS a_src,
                 max(w) FILTER (tensor = 'a_dst') AS a_dst,
                 max(w) FILTER (tensor = 'bias') AS bias
          FROM {prefix}_tensors WHERE tensor IN ('a_src', 'a_dst', 'bias') GROUP BY ALL) USING (j)),
{prefix}_projections AS MATERIALIZED (
    SELECT node_id, head, d, a_src, a_dst, list_dot_product(h, w_src) AS z,
           list_dot_product(h, w_dst) AS q, list_dot_product(h, w_res) + bias AS residual
    FROM {inputs}, {prefix}_columns),
{prefix}_terms AS (
    SELECT node_id, head, sum(z * a_src) AS src_term, sum(q * a_dst) AS dst_term
    FROM {prefix}_projections GROUP BY ALL),
{prefix}_scores AS (
    SELECT src_node_id, dst_node_id, u.head, n_edges,
           (u.src_term + v.dst_term) * if(u.src_term + v.dst_term > 0, 1, 0.2) AS score
    FROM {edge_counts}
    JOIN {prefix}_terms u ON u.node_id = src_node_id
    JOIN {prefix}_terms v ON v.node_id = dst_node_id AND v.head = u.head),
{prefix}_attention AS (
    SELECT src_node_id, dst_node_id, head, n_edges,
           mass / sum(n_edges * mass) OVER (PARTITION BY dst_node_id, head) AS attention
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY dst_node_id, head)) AS mass
          FROM {prefix}_scores)),
{prefix}_outputs AS (
    SELECT node_id, head, d, in_degree, message, message + residual AS x
    FROM (SELECT dst_node_id AS node_id, a.head, d, sum(n_edges)::BIGINT AS in_degree,
                 sum(n_edges * attention * z) AS message
          FROM {prefix}_attention a JOIN {prefix}_projections p ON p.node_id = src_node_id AND p.head = a.head
          GROUP BY ALL)
    JOIN {prefix}_projections USING (node_id, head, d)),
{prefix}_states AS (
    SELECT node_id, list(if(x > 0, x, exp(x) - 1) ORDER BY head, d) AS h FROM {prefix}_outputs GROUP BY ALL)"""


def network(model: str, n_layers: int, suffix: str = "") -> str:
    """Build the layer CTEs ``<model><suffix>_<n>`` and the predictions CTE ``<model><suffix>`` for a graph."""
    name, layer_ctes = f"{model}{suffix}", []
    inputs = f"(SELECT node_id, feat::DOUBLE[] AS h FROM nodes{suffix})"
    for layer in range(n_layers):
        layer_ctes.append(
            attention_layer_ctes(
                model, layer, inputs, f"pairs{suffix}", f"{name}_{layer}"
            )
        )
        inputs = f"{name}_{layer}_states"
    logits = f"(SELECT node_id, d AS class_id, avg(x) AS y FROM {name}_{n_layers - 1}_outputs GROUP BY ALL)"
    return ", ".join([*layer_ctes, predictions_cte(name, logits)])
