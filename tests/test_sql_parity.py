"""Check that every job expressible in SQL matches its DuckDB reference query on the same tables."""

import pytest

from cohortml.plans import (
    classifiers,
    classifiers_sql,
    deployment,
    deployment_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    logistic,
    logistic_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    selection,
    selection_sql,
)
from tests.support.compare import assert_matches_sql

JOBS = {
    preparation.fill_missing: preparation_sql.FILLED_TEXTS,
    preparation.presence_flags: preparation_sql.PRESENCE_FLAGS,
    preparation.ordinal_encode: preparation_sql.DICTIONARIES,
    preparation.encode_apply: preparation_sql.ENCODED_SCORING_COHORT,
    preparation.roster_join: preparation_sql.ROSTER_ENTRIES,
    preparation.stack_train_score: preparation_sql.STACKED_ATTRIBUTES,
    preparation.prepare_attributes: preparation_sql.ENCODED_ATTRIBUTES,
    preparation.prepare_attributes_joint: preparation_sql.JOINT_ENCODED_ATTRIBUTES,
    preparation.patient_means: preparation_sql.PATIENT_MEANS,
    preparation.scaler_moments: preparation_sql.SCALER_MOMENTS,
    preparation.prepare_readings: preparation_sql.STANDARDIZED_VITALS,
    preparation.prepare_readings_joint: preparation_sql.JOINT_STANDARDIZED_VITALS,
    preparation.feature_table: preparation_sql.FEATURE_TABLE,
    preparation.joint_feature_table: preparation_sql.JOINT_FEATURE_TABLE,
    preparation.scaled_feature_table: preparation_sql.SCALED_FEATURE_TABLE,
    preparation.project_selected: preparation_sql.PROJECTED_FEATURES,
    quality.input_validation: quality_sql.COLUMN_PROFILE,
    quality.rejected_patients: quality_sql.REJECTED_PATIENTS,
    quality.roster_coverage: quality_sql.ROSTER_COVERAGE,
    ingest.roster_scan: ingest_sql.VALID_ROSTER_LINES,
    incremental.patient_means_merge: incremental_sql.MERGED_PATIENT_MEANS,
    selection.mutual_information_binned: selection_sql.BINNED_MUTUAL_INFORMATION,
    classifiers.naive_bayes_fit: classifiers_sql.NAIVE_BAYES_MODEL,
    classifiers.naive_bayes_predict: classifiers_sql.NAIVE_BAYES_ROSTER_PREDICTIONS,
    classifiers.prediction_sink: classifiers_sql.RESULT_FILE,
    classifiers.decision_tree_fit: classifiers_sql.TREE_MODEL,
    classifiers.decision_tree_predict: classifiers_sql.TREE_ROSTER_PREDICTIONS,
    classifiers.classification_metrics: classifiers_sql.TRAINING_METRICS,
    classifiers.metrics_by_comorbidity: classifiers_sql.METRICS_BY_COMORBIDITY,
    deployment.saved_model_scoring: deployment_sql.SAVED_MODEL_PREDICTIONS,
    logistic.logistic_gradient: logistic_sql.LOG_LOSS_GRADIENT,
    logistic.logistic_descent_trace: logistic_sql.DESCENT_TRACE,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_on_dirty_data(spark, odd_tables, job):
    assert_matches_sql(job(spark, odd_tables), JOBS[job], odd_tables)


@pytest.mark.parametrize(
    "job",
    [
        preparation.joint_feature_table,
        quality.input_validation,
        ingest.roster_scan,
        classifiers.classification_metrics,
    ],
)
def test_job_matches_sql_on_sample_tables(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), JOBS[job], sample_tables)
