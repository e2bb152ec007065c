"""DuckDB SQL for the results of ``hopweave.queries.metrics``."""

from hopweave.queries.dataset_sql import HAS_CLASS, IN_SPLIT, EXTERNAL_SCORES, SPLITS

_SCORERS = "(SELECT DISTINCT scorer FROM head_scores) scorers"


def weighted_means_sql(group_by: str) -> str:
    mean_exprs = (
        f"""sum({metric} * num_samples) FILTER (num_samples > 0 AND isfinite({metric}))
            / sum(num_samples) FILTER (num_samples > 0 AND isfinite({metric})) AS {metric}"""
        for metric in ("loss", "train_acc")
    )
    return f"""
SELECT {group_by}, count(*) AS n_reports,
       coalesce(sum(num_samples) FILTER (num_samples > 0), 0)::BIGINT AS num_samples, {", ".join(mean_exprs)}
FROM (SELECT DISTINCT * FROM step_reports) GROUP BY ALL"""


MERGE_HEADS = f"""
WITH {EXTERNAL_SCORES}
SELECT scorer, node_id, flatten(heads) AS concatenated, list(y ORDER BY class_id) AS averaged
FROM sound_scores JOIN mean_scores USING (scorer, node_id) GROUP BY ALL"""

CLASS_LOG_PROBS = f"WITH {EXTERNAL_SCORES} SELECT * FROM predictions"

GATHER_LABELS = f"""
WITH {EXTERNAL_SCORES}
SELECT scorer, node_id, label, pred, label = pred AS correct FROM labelled"""

NLL_LOSS = f"""
WITH {EXTERNAL_SCORES}
SELECT scorer, count(label) AS n, avg(-log_probs[label + 1]) AS loss
FROM {_SCORERS} LEFT JOIN labelled USING (scorer) GROUP BY ALL"""

ACCURACY_BY_CLASS = f"""
WITH {EXTERNAL_SCORES}
SELECT scorer, label, count(*) AS n, count(*) FILTER (pred = label) AS n_correct, n_correct / n AS accuracy
FROM labelled GROUP BY scorer, label"""

SPLIT_ACCURACY = f"""
WITH {EXTERNAL_SCORES}
SELECT scorer, split, count(pred) AS n, count(label) - count(pred) AS n_unscored,
       count(*) FILTER (pred = label) AS n_correct, n_correct / nullif(n, 0) AS accuracy
FROM {_SCORERS} CROSS JOIN {SPLITS}
LEFT JOIN graph_nodes ON {IN_SPLIT} AND {HAS_CLASS}
LEFT JOIN predictions USING (scorer, node_id)
GROUP BY scorer, split"""

CONFUSION_MATRIX = f"""
WITH {EXTERNAL_SCORES}
SELECT *, n / sum(n) OVER (PARTITION BY scorer, label) AS label_share,
       n / sum(n) OVER (PARTITION BY scorer, pred) AS pred_share
FROM (SELECT scorer, label, pred, count(*) AS n FROM labelled WHERE test_mask <> 0 GROUP BY ALL)"""

WEIGHTED_METRICS = weighted_means_sql("run_id, epoch")

TRAINING_PROGRESS_LOG = """
SELECT run_id, epoch, worker, step, if(isfinite(loss), loss, NULL) AS loss,
       if(isfinite(train_acc), train_acc, NULL) AS train_acc,
       avg(CASE WHEN step >= 3 AND num_samples >= 0 AND isfinite(elapsed_s) AND elapsed_s > 0
                THEN num_samples / elapsed_s END)
           OVER (PARTITION BY run_id, epoch, worker ORDER BY step) AS speed
FROM (SELECT DISTINCT * FROM step_reports)
QUALIFY step % 20 = 0"""
