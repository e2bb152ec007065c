"""DuckDB SQL for the results of ``hopweave.queries.graph``."""

from hopweave.queries.dataset_sql import (
    DEGREES,
    GRAPH,
    HAS_CLASS,
    IN_SPLIT,
    SPLITS,
    UPDATED_NODES,
)

PREVIEW_NODES = (
    "SELECT *, count(*) OVER () AS n_nodes FROM graph_nodes ORDER BY node_id LIMIT 8"
)

VALIDATE_GRAPH = f"""
WITH node_counts AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (feat IS NULL) AS null_feat,
           count(*) FILTER (len(feat) <> 32) AS wrong_width,
           count(*) FILTER (len(list_filter(feat, lambda x: isfinite(x))) < len(feat)) AS bad_value,
           count(*) FILTER (NOT {HAS_CLASS}) AS label_out_of_range,
           count(*) FILTER (n_splits > 0 AND ({HAS_CLASS}) IS NOT TRUE) AS split_without_class,
           count(*) FILTER (n_splits > 1) AS several_splits,
           count(*) FILTER (train_mask IS NULL OR val_mask IS NULL OR test_mask IS NULL) AS null_mask
    FROM (SELECT *, len(list_filter([train_mask, val_mask, test_mask], lambda x: x <> 0)) AS n_splits
          FROM graph_nodes)),
edge_counts AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (NOT complete) AS null_end,
           count(*) FILTER (complete AND NOT known) AS unknown_end,
           count(*) FILTER (src_node_id = dst_node_id) AS self_loop,
           count(*) FILTER (complete AND occurrence > 1) AS repeated_edge
    FROM (SELECT *, src_node_id IS NOT NULL AND dst_node_id IS NOT NULL AS complete,
                 src_node_id IN (SELECT node_id FROM graph_nodes)
                     AND dst_node_id IN (SELECT node_id FROM graph_nodes) AS known,
                 row_number() OVER (PARTITION BY src_node_id, dst_node_id) AS occurrence
          FROM graph_edges))
SELECT rule_name, n_rows, n_checked
FROM (FROM node_counts UNION ALL BY NAME FROM edge_counts)
UNPIVOT (n_rows FOR rule_name IN (COLUMNS(* EXCLUDE n_checked)))"""

GRAPH_STATS = f"""
WITH {GRAPH}, {DEGREES}
SELECT count(*) AS n_nodes, (SELECT count(*) FROM edges) AS n_edges, max(len(feat))::INTEGER AS feature_width,
       coalesce(max(label) FILTER ({HAS_CLASS}) + 1, 0) AS n_classes,
       count(*) FILTER (train_mask <> 0 AND {HAS_CLASS}) AS n_train,
       count(*) FILTER (val_mask <> 0 AND {HAS_CLASS}) AS n_val,
       count(*) FILTER (test_mask <> 0 AND {HAS_CLASS}) AS n_test,
       max(in_degree) AS max_in_degree
FROM nodes JOIN degrees USING (node_id)"""

SPLIT_NODES = f"SELECT split, node_id FROM graph_nodes, {SPLITS} WHERE {IN_SPLIT}"

SPLIT_LABEL_COUNTS = f"""
SELECT *, n_nodes / sum(n_nodes) OVER (PARTITION BY in_train, in_val, in_test) AS class_share
FROM (SELECT coalesce(train_mask, 0) <> 0 AS in_train, coalesce(val_mask, 0) <> 0 AS in_val,
             coalesce(test_mask, 0) <> 0 AS in_test, if({HAS_CLASS}, label, -1) AS class_id,
             count(*) AS n_nodes
      FROM graph_nodes GROUP BY ALL)"""

REMOVE_SELF_LOOPS = (
    "SELECT src_node_id, dst_node_id FROM graph_edges WHERE src_node_id <> dst_node_id"
)

ADD_SELF_LOOPS = """
SELECT src_node_id, dst_node_id, false AS added FROM graph_edges
WHERE src_node_id IS NOT NULL AND dst_node_id IS NOT NULL
UNION ALL
SELECT node_id, node_id, true FROM graph_nodes"""

ADD_REVERSE_EDGES = """
WITH given AS (SELECT * FROM graph_edges WHERE src_node_id IS NOT NULL AND dst_node_id IS NOT NULL),
counted AS (SELECT src_node_id AS u, dst_node_id AS v, count(*) AS n FROM given GROUP BY ALL)
SELECT src_node_id, dst_node_id, false AS added FROM given
UNION ALL
SELECT forth.v, forth.u, unnest(range(forth.n - coalesce(back.n, 0))) >= 0
FROM counted forth LEFT JOIN counted back ON back.u = forth.v AND back.v = forth.u"""

PREPARE_GRAPH = f"""
WITH {GRAPH}
SELECT *, (row_number() OVER (PARTITION BY src_node_id, dst_node_id) - 1)::INTEGER AS dup FROM edges"""

UPSERT_NODES = f"WITH {UPDATED_NODES} SELECT * FROM updated_nodes"

ADJACENCY_LISTS = f"""
WITH {GRAPH},
entries AS (
    SELECT 'in' AS direction, dst_node_id AS node_id, src_node_id AS neighbor FROM edges
    UNION ALL
    SELECT 'out', src_node_id, dst_node_id FROM edges)
SELECT direction, node_id, (place // 1024)::INTEGER AS chunk_no,
       list(neighbor ORDER BY place) AS neighbors, degree
FROM (SELECT *, row_number() OVER (PARTITION BY direction, node_id ORDER BY neighbor) - 1 AS place,
             count(*) OVER (PARTITION BY direction, node_id) AS degree
      FROM entries)
GROUP BY ALL"""

SPARSE_OFFSETS = f"""
WITH {GRAPH}, {DEGREES}
SELECT node_id, row_number() OVER by_id - 1 AS node_index,
       (sum(in_degree) OVER by_id - in_degree)::BIGINT AS in_offset, in_degree,
       (sum(out_degree) OVER by_id - out_degree)::BIGINT AS out_offset, out_degree
FROM degrees WINDOW by_id AS (ORDER BY node_id)"""

RENUMBER_EDGES = f"""
WITH {GRAPH}
SELECT row_number() OVER (ORDER BY dst_node_id, src_node_id) - 1 AS edge_index,
       dense_rank() OVER (ORDER BY src_node_id) - 1 AS src_index,
       dense_rank() OVER (ORDER BY dst_node_id) - 1 AS dst_index
FROM edges"""

FULL_NEIGHBORS = f"""
WITH {GRAPH}
SELECT * FROM edges WHERE dst_node_id IN (SELECT node_id FROM nodes WHERE val_mask <> 0)"""

FRONTIER_DEPTH = f"""
WITH RECURSIVE {GRAPH},
reached(node_id, hops) USING KEY (node_id) AS (
    SELECT node_id, 0 FROM nodes WHERE val_mask <> 0
    UNION ALL
    SELECT DISTINCT src_node_id, hops + 1 FROM reached JOIN pairs ON dst_node_id = node_id
    WHERE src_node_id NOT IN (SELECT node_id FROM recurring.reached))
SELECT node_id, hops FROM nodes LEFT JOIN reached USING (node_id)"""

FANOUT_COVERAGE = f"""
WITH {GRAPH}, {DEGREES}
SELECT fan_out, count(in_degree) AS n_nodes, count(*) FILTER (in_degree > fan_out) AS n_truncated,
       coalesce(sum(in_degree), 0)::BIGINT AS n_edges,
       coalesce(sum(if(in_degree > fan_out, fan_out, in_degree)), 0)::BIGINT AS n_kept,
       avg(least(in_degree, fan_out) / in_degree) AS loop_kept_share
FROM (VALUES (10), (25)) fan_outs(fan_out) LEFT JOIN degrees ON true
GROUP BY ALL"""
