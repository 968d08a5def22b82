"""DuckDB reference queries that independently verify naive Bayes, the tree and their metrics."""

from cohortml.plans.preparation_sql import (
    DICTIONARIES,
    FEATURE_TABLE,
    JOINT_FEATURE_TABLE,
    render_for_columns,
)
from cohortml.schema import FEATURES

_FEATURE_VECTOR = f"[{render_for_columns(FEATURES, '{name}::DOUBLE')}]"
_FEATURE_NAMES = str(list(FEATURES))

_JOINT_TRAIN = f"SELECT * FROM ({JOINT_FEATURE_TABLE}) WHERE origin = 'train'"
_JOINT_SCORE = f"SELECT * FROM ({JOINT_FEATURE_TABLE}) WHERE origin = 'score'"


def unpivot_features_sql(source_sql: str) -> str:
    return f"SELECT *, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VECTOR}) AS value FROM ({source_sql})"


def naive_bayes_predictions_sql(train_sql: str, score_sql: str) -> str:
    """Build a query that fits on ``train_sql``, adding log odds and predictions to ``score_sql``."""
    return f"""
WITH scored AS ({score_sql}), class_scores AS (
    SELECT patient_no, model.target,
        ln(any_value(prior))
        - sum(ln(2 * pi() * variance) + (value - mean) ^ 2 / variance) / 2 AS score
    FROM ({unpivot_features_sql("SELECT DISTINCT * FROM scored")})
    JOIN ({_naive_bayes_model_sql(train_sql)}) model USING (feature) GROUP BY ALL
)
SELECT *, (log_odds > 0)::INT AS prediction FROM scored JOIN (
    SELECT patient_no, sum(score * (2 * target - 1)) AS log_odds FROM class_scores GROUP BY ALL
) USING (patient_no)"""


def _naive_bayes_model_sql(train_sql: str) -> str:
    return f"""
WITH cells AS ({unpivot_features_sql(train_sql)})
SELECT target, feature, count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior, avg(value) AS mean,
    var_pop(value) + 1e-9 * (
        SELECT max(overall) FROM (SELECT var_pop(value) AS overall FROM cells GROUP BY feature)
    ) AS variance
FROM cells GROUP BY target, feature"""


def _best_splits_sql(level_cte: str) -> str:
    return f"""
SELECT node, feature, (value + next_value) / 2 AS threshold FROM (
    SELECT node, feature, value, lead(value) OVER up_to AS next_value,
        sum(count(*)) OVER up_to AS left_rows, sum(sum(target)) OVER up_to AS left_positives,
        sum(count(*)) OVER whole AS all_rows, sum(sum(target)) OVER whole AS all_positives
    FROM ({unpivot_features_sql(f"SELECT * FROM {level_cte}")}) GROUP BY node, feature, value
    WINDOW whole AS (PARTITION BY node, feature), up_to AS (whole ORDER BY value)
)
WHERE next_value - value > 1e-7 AND all_positives BETWEEN 1 AND all_rows - 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY node
    ORDER BY (left_positives * all_rows - all_positives * left_rows) ^ 2
        / (left_rows * (all_rows - left_rows)) DESC, list_position({_FEATURE_NAMES}, feature), value
)"""


def _assign_child_nodes_sql(source_sql: str, splits_cte: str) -> str:
    exceeds_threshold = f"({_FEATURE_VECTOR}[list_position({_FEATURE_NAMES}, feature)] > threshold)::INT"
    return f"""
SELECT * EXCLUDE (node, feature, threshold), coalesce(2 * node + {exceeds_threshold}, node) AS node
FROM ({source_sql}) LEFT JOIN {splits_cte} USING (node)"""


def _tree_ctes_sql(train_sql: str) -> str:
    return f"""
WITH level_0 AS (SELECT *, 1 AS node FROM ({train_sql})),
cuts_0 AS ({_best_splits_sql("level_0")}),
level_1 AS (SELECT * FROM ({_assign_child_nodes_sql("FROM level_0", "cuts_0")}) WHERE node > 1),
cuts_1 AS ({_best_splits_sql("level_1")}),
level_2 AS (SELECT * FROM ({_assign_child_nodes_sql("FROM level_1", "cuts_1")}) WHERE node > 3),
tree AS (
    SELECT node, feature, threshold, count(*) AS patients, sum(target)::BIGINT AS positives,
        (2 * sum(target) > count(*))::INT AS prediction
    FROM (FROM level_0 UNION ALL FROM level_1 UNION ALL FROM level_2)
    LEFT JOIN (FROM cuts_0 UNION ALL FROM cuts_1) USING (node) GROUP BY ALL
)"""


def _tree_predictions_sql(train_sql: str, score_sql: str) -> str:
    leaves_sql = _assign_child_nodes_sql(
        _assign_child_nodes_sql(f"SELECT *, 1 AS node FROM ({score_sql})", "cuts_0"),
        "cuts_1",
    )
    return f"{_tree_ctes_sql(train_sql)} SELECT * FROM ({leaves_sql}) JOIN tree USING (node)"


def _metrics_sql(group_expr: str, predictions_sql: str) -> str:
    return f"""
SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT {group_expr},
        count(*) FILTER (target = 0 AND prediction = 0) AS tn,
        count(*) FILTER (target = 0 AND prediction = 1) AS fp,
        count(*) FILTER (target = 1 AND prediction = 0) AS fn,
        count(*) FILTER (target = 1 AND prediction = 1) AS tp
    FROM ({predictions_sql}) GROUP BY ALL
)"""


NAIVE_BAYES_MODEL = _naive_bayes_model_sql(FEATURE_TABLE)

NAIVE_BAYES_ROSTER_PREDICTIONS = f"""
SELECT patient_no, log_odds, prediction FROM ({naive_bayes_predictions_sql(_JOINT_TRAIN, _JOINT_SCORE)})"""

RESULT_FILE = (
    f"SELECT patient_no, prediction AS target FROM ({NAIVE_BAYES_ROSTER_PREDICTIONS})"
)

TREE_MODEL = f"{_tree_ctes_sql(FEATURE_TABLE)} SELECT * FROM tree"

TREE_ROSTER_PREDICTIONS = f"""
SELECT patient_no, node AS leaf, prediction FROM ({_tree_predictions_sql(_JOINT_TRAIN, _JOINT_SCORE)})"""

TRAINING_METRICS = f"""
{_metrics_sql("'naive_bayes' AS model", naive_bayes_predictions_sql(FEATURE_TABLE, FEATURE_TABLE))}
UNION ALL {_metrics_sql("'tree' AS model", _tree_predictions_sql(FEATURE_TABLE, FEATURE_TABLE))}"""

METRICS_BY_COMORBIDITY = f"""
SELECT comorbidity_code, category AS comorbidities, tn, fp, fn, tp, accuracy, f1
FROM ({_metrics_sql("comorbidity_code", naive_bayes_predictions_sql(FEATURE_TABLE, FEATURE_TABLE))})
JOIN ({DICTIONARIES}) ON column_name = 'comorbidities' AND code = comorbidity_code"""
