"""DuckDB SQL for the final tables of ``hopweave.queries.streams`` that leave nothing open."""

from hopweave.queries.dataset_sql import (
    EDGE_LINES,
    IN_SPLIT,
    NODE_LINES,
    EXTERNAL_SCORES,
    SPLITS,
    UPDATED_NODES,
)
from hopweave.queries.metrics_sql import weighted_means_sql

STREAM_NODE_INGEST = f"WITH {NODE_LINES} SELECT * FROM distinct_node_lines"

STREAM_EDGE_INGEST = f"""
WITH {EDGE_LINES}
SELECT node_id, count(*) FILTER (is_dst AND NOT is_loop) AS in_degree,
       count(*) FILTER (NOT is_dst AND NOT is_loop) AS out_degree,
       count(*) FILTER (is_dst AND is_loop) AS n_loops
FROM (SELECT unnest([src_node_id, dst_node_id]) AS node_id, unnest([false, true]) AS is_dst,
             src_node_id = dst_node_id AS is_loop
      FROM file_edges)
GROUP BY ALL"""

STREAM_NODE_UPSERT = f"""
WITH {UPDATED_NODES}
SELECT node_id, update_id, feat, label, train_mask, val_mask, test_mask, n_updates FROM winners"""

STREAM_SPLIT_ACCURACY = f"""
WITH {EXTERNAL_SCORES}
SELECT scorer, split, count(*) AS n, count(*) FILTER (pred = label) AS n_correct, n_correct / n AS accuracy
FROM labelled, {SPLITS} WHERE {IN_SPLIT} GROUP BY scorer, split"""

STREAM_HOURLY_METRICS = weighted_means_sql(
    "run_id, logged_at::DATE AS log_date, hour(logged_at)::INTEGER AS log_hour"
)
