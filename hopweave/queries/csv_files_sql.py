"""DuckDB SQL for the results of ``hopweave.queries.csv_files`` that leave nothing open."""

from hopweave.queries.dataset_sql import (
    BOOLEAN,
    EDGE_LINES,
    FILE_GRAPH,
    INTEGER,
    NODE_LINES,
    NUMBER,
    is_finite_list_sql,
    network,
    parse_field_sql,
)

_COLUMN_NAME = """CASE col_index
    WHEN 0 THEN 'node_id' WHEN 603 THEN 'label' WHEN 604 THEN 'mask[train]' WHEN 605 THEN 'mask[val]'
    WHEN 606 THEN 'mask[test]' ELSE 'feat_' || col_index END"""

_WIDE_FEATURES = f"[{', '.join(f'feat_{index}' for index in range(1, 603))}]"

VALIDATE_CSV_FILES = f"""
WITH {NODE_LINES}, {EDGE_LINES}
SELECT kind, file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT 'node' AS kind, file_name, status, line_no FROM judged_nodes
      UNION ALL
      SELECT 'edge', file_name, status, line_no FROM judged_edges)
GROUP BY ALL"""

INFER_CSV_COLUMN_TYPES = f"""
WITH {NODE_LINES},
cells AS (
    SELECT file_name, unnest(range(607))::INTEGER AS col_index, nullif(unnest(f), '') AS cell
    FROM node_fields WHERE len(f) = 607)
SELECT file_name, col_index, {_COLUMN_NAME} AS col_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({parse_field_sql("cell", INTEGER, "INTEGER")}) THEN 'int'
           WHEN count({parse_field_sql("cell", INTEGER, "BIGINT")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '{NUMBER}')) THEN 'double'
           WHEN count(*) FILTER (regexp_full_match(cell, '{BOOLEAN}')) THEN 'boolean'
           ELSE 'string' END AS col_type,
       count(*) - count(cell) AS n_empty
FROM cells GROUP BY file_name, col_index"""

INGEST_NODE_CSV = f"WITH {NODE_LINES} SELECT * FROM file_nodes"

INGEST_EDGE_CSV = f"WITH {EDGE_LINES} SELECT * FROM file_edges"

CSV_TO_NODE_BATCHES = f"""
WITH {NODE_LINES},
cells AS (
    SELECT unnest(range(607)) AS col_index,
           unnest([node_id::DOUBLE] || features::DOUBLE[]
                  || [label, train_mask::INTEGER, val_mask::INTEGER, test_mask::INTEGER]::DOUBLE[]) AS cell
    FROM judged_nodes WHERE status = 'ok')
SELECT col_index::INTEGER AS col_index, {_COLUMN_NAME} AS col_name, n_values, n_null, min_value, max_value,
       abs_sum
FROM (SELECT place AS col_index, count(col_index) AS n_values, count(col_index) - count(cell) AS n_null,
             min(cell) AS min_value, max(cell) AS max_value, sum(abs(cell)) AS abs_sum
      FROM range(607) places(place) LEFT JOIN cells ON col_index = place GROUP BY place)"""

CSV_TO_GRAPH = f"""
WITH {FILE_GRAPH}
SELECT node_id, label,
       (SELECT count(*) FROM known_edges WHERE dst_node_id = node_id) AS in_degree,
       (SELECT count(*) FROM known_edges WHERE src_node_id = node_id) AS out_degree,
       (SELECT count(*) FROM known_edges WHERE src_node_id = node_id AND dst_node_id = node_id) AS n_loops
FROM file_nodes"""

CSV_SCORE_NODES = f"""
WITH {FILE_GRAPH},
nodes AS (SELECT node_id, features AS feat FROM file_nodes),
pairs AS (
    SELECT src_node_id, dst_node_id, count(*) AS n_edges FROM known_edges
    WHERE src_node_id <> dst_node_id GROUP BY ALL
    UNION ALL
    SELECT node_id, node_id, 1 FROM nodes),
{network("wide", 2)}
SELECT * FROM wide"""

CAST_NUMERIC_COLUMNS = """
WITH declared AS (
    SELECT column_name AS col_name,
           CASE WHEN col_name = 'node_id' THEN 'bigint' WHEN col_name LIKE 'feat%' THEN 'float'
                ELSE 'tinyint' END AS col_type
    FROM (DESCRIBE wide_nodes)),
cells AS (
    SELECT col_name, col_type, given_name, cell,
           CASE col_type WHEN 'bigint' THEN cell WHEN 'float' THEN try_cast(cell AS FLOAT)::DOUBLE
                ELSE try_cast(cell AS TINYINT) END AS converted
    FROM declared LEFT JOIN (
        FROM (SELECT COLUMNS(*)::DOUBLE FROM wide_nodes) UNPIVOT INCLUDE NULLS (cell FOR given_name IN (*))
    ) ON given_name = col_name)
SELECT col_name, col_type, count(given_name) - count(cell) AS n_null,
       count(*) FILTER (isfinite(cell) AND isfinite(converted) IS NOT TRUE) AS n_overflow,
       count(*) FILTER (NOT isfinite(cell)) AS n_not_finite,
       min(converted) FILTER (isfinite(converted)) AS min_value,
       max(converted) FILTER (isfinite(converted)) AS max_value
FROM cells GROUP BY ALL"""

ASSEMBLE_FEATURES = f"""
SELECT node_id, features, label, coalesce(train_mask, 0) <> 0 AS train_mask,
       coalesce(val_mask, 0) <> 0 AS val_mask, coalesce(test_mask, 0) <> 0 AS test_mask
FROM (SELECT *, list_transform({_WIDE_FEATURES}, lambda x: try_cast(x AS FLOAT)) AS features FROM wide_nodes)
WHERE node_id IS NOT NULL AND {is_finite_list_sql("features", 602)}"""
