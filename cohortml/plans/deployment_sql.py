"""DuckDB reference query that independently verifies scoring with a saved model."""

from cohortml.plans.classifiers_sql import naive_bayes_predictions_sql
from cohortml.plans.preparation_sql import (
    ALL_FEATURES_NOT_NULL,
    ENCODED_SCORING_COHORT,
    FEATURE_TABLE,
    JOINT_STANDARDIZED_VITALS,
)

_SCORING_FEATURES = f"""
SELECT * FROM ({ENCODED_SCORING_COHORT}) JOIN ({JOINT_STANDARDIZED_VITALS}) USING (patient_no)
WHERE origin = 'score' AND {ALL_FEATURES_NOT_NULL}"""

SAVED_MODEL_PREDICTIONS = f"""
SELECT patient_no, log_odds, prediction
FROM ({naive_bayes_predictions_sql(FEATURE_TABLE, _SCORING_FEATURES)})"""
