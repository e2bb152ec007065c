"""DuckDB SQL for the results of ``hopweave.queries.batches`` that leave nothing open."""

from hopweave.queries.dataset_sql import GRAPH, SEEDS, batched_cte

_COMPLETE_EDGES = (
    "graph_edges WHERE src_node_id IS NOT NULL AND dst_node_id IS NOT NULL"
)

_BATCH_INPUTS = """
inputs AS (
    SELECT batch_id, node_id, bool_or(is_dst) AS is_dst
    FROM (SELECT batch_id, node_id, true AS is_dst FROM batched
          UNION ALL
          SELECT batch_id, src_node_id, false FROM edges JOIN batched ON dst_node_id = node_id)
    GROUP BY ALL)"""

PACK_EDGE_BATCHES = f"""
WITH {batched_cte(_COMPLETE_EDGES, "dst_node_id, src_node_id")}
SELECT batch_id, count(*)::INTEGER AS n_rows, list(src_node_id ORDER BY pos) AS src_ids,
       list(dst_node_id ORDER BY pos) AS dst_ids
FROM batched GROUP BY ALL"""

PACK_NODE_BATCHES = f"""
WITH {GRAPH}, {batched_cte("nodes")}
SELECT batch_id, list(node_id ORDER BY pos) AS node_ids, list(feat ORDER BY pos) AS features,
       list(label ORDER BY pos) AS labels,
       list(coalesce(train_mask, 0) <> 0 ORDER BY pos) AS train_masks,
       list(coalesce(val_mask, 0) <> 0 ORDER BY pos) AS val_masks,
       list(coalesce(test_mask, 0) <> 0 ORDER BY pos) AS test_masks
FROM batched GROUP BY ALL"""

SEED_BATCHES = f"""
WITH {GRAPH}, {batched_cte(SEEDS)}
SELECT node_id, batch_id, pos, (count(*) OVER (PARTITION BY batch_id))::INTEGER AS n_seeds FROM batched"""

EXPAND_FRONTIER = f"""
WITH {GRAPH}, {batched_cte(SEEDS)}, {_BATCH_INPUTS}
SELECT batch_id, node_id, is_dst AS is_seed FROM inputs"""

INDEX_BLOCKS = f"""
WITH {GRAPH}, {batched_cte("nodes")}, {_BATCH_INPUTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY is_dst DESC, node_id) - 1 AS local_id
    FROM inputs)
SELECT src_node_id, dst_node_id, v.batch_id, u.local_id AS src_local, v.local_id AS dst_local, n_edges
FROM pairs
JOIN numbered v ON v.node_id = dst_node_id AND v.is_dst
JOIN numbered u ON u.node_id = src_node_id AND u.batch_id = v.batch_id"""

GATHER_FEATURES = f"""
WITH {GRAPH}, {batched_cte("nodes")}, {_BATCH_INPUTS}
SELECT batch_id, node_id, is_dst, feat AS features FROM inputs JOIN nodes USING (node_id)"""
