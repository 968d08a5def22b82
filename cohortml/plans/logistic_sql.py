"""DuckDB reference queries that independently verify the gradient and first descent updates."""

from cohortml.plans.preparation_sql import FEATURE_TABLE, render_for_columns
from cohortml.schema import FEATURES

LOG_LOSS_GRADIENT = f"""
SELECT position::INT AS position, feature, sum(residual * value) AS gradient FROM (
    SELECT 1 / (1 + exp(1 - (t + p + r + nbps + nbpd) / 2)) - target AS residual,
        unnest(range({len(FEATURES) + 1})) AS position,
        unnest({["intercept", *FEATURES]}) AS feature,
        unnest([1, {render_for_columns(FEATURES, "{name}::DOUBLE")}]) AS value
    FROM ({FEATURE_TABLE})
) GROUP BY ALL"""

_STANDARDIZED_FEATURES = render_for_columns(
    FEATURES,
    "({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)",
)
_WEIGHT_INDICES = tuple(str(index) for index in range(1, len(FEATURES) + 2))
_UPDATED_WEIGHTS = render_for_columns(
    _WEIGHT_INDICES,
    "w[{name}] - learning_rate * (sum(residual * x[{name}]) - 0.75 * w[{name}]) / count(*)",
)
_ZERO_WEIGHTS = f"[{render_for_columns(_WEIGHT_INDICES, '0::DOUBLE')}]"

DESCENT_TRACE = f"""
WITH RECURSIVE design AS MATERIALIZED (
    SELECT *, unnest([0.01, 0.1, 0.5]::DOUBLE[]) AS learning_rate
    FROM (SELECT [1, {_STANDARDIZED_FEATURES}] AS x, target FROM ({FEATURE_TABLE}))
), descent AS (
    SELECT learning_rate, 0 AS update_no, {_ZERO_WEIGHTS} AS w, {_ZERO_WEIGHTS} AS earlier
    FROM design GROUP BY learning_rate
    UNION ALL
    SELECT learning_rate, update_no + 1, [{_UPDATED_WEIGHTS}], w FROM (
        SELECT *, 1 / (1 + exp(-list_dot_product(w, x))) - target AS residual
        FROM descent JOIN design USING (learning_rate) WHERE update_no < 20
    ) GROUP BY learning_rate, update_no, w
)
SELECT learning_rate, update_no, list_distance(w, earlier) AS step_length,
    list_distance(w, {_ZERO_WEIGHTS}) AS weight_length,
    avg(ln(1 + exp((1 - 2 * target) * list_dot_product(w, x)))) AS log_loss
FROM descent JOIN design USING (learning_rate) WHERE update_no > 0 GROUP BY ALL"""
