"""Check that each scoring job's predictions match a reference model on its selected features."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortml.models.saved import SavedModel
from cohortml.operators.folds import FoldPlan
from cohortml.plans import (
    classifier_workflow,
    classifiers,
    deployment,
    ingest,
    logistic,
    logistic_workflow,
)
from cohortml.plans.deployment_sql import SAVED_MODEL_PREDICTIONS
from cohortml.plans.inputs import TableInputs
from cohortml.plans.preparation_sql import FEATURE_TABLE, JOINT_FEATURE_TABLE
from cohortml.schema import FEATURES
from tests.support import brute_force
from tests.support.builders import (
    make_cohort_rows,
    make_cohort_workbook,
    make_dirty_rows,
    write_tables,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, query_to_pandas

DAY = datetime(2024, 5, 6)
SMALL_PLAN = FoldPlan(folds=2, repeats=1)


def joint_arrays(data_dir, features=FEATURES):
    """Return the training features and labels, and the roster's features and patient numbers."""
    rows = query_to_pandas(JOINT_FEATURE_TABLE, data_dir)
    train, score = (rows[rows.origin == origin] for origin in ("train", "score"))
    x, x_score = (subset[list(features)].to_numpy(float) for subset in (train, score))
    return x, train.target.to_numpy(int), x_score, score.patient_no.tolist()


def get_selected_features(result, expected_count):
    (features,) = {row.features for row in result.collect()}
    names = features.split(",")
    assert (
        names == [name for name in FEATURES if name in names]
        and len(names) == expected_count
    )
    return names


def read_result_file(output_dir):
    return (
        pd.concat(map(pd.read_csv, Path(output_dir, "result").glob("*.csv")))
        .to_numpy()
        .tolist()
    )


def reference_predictions(x, y, x_score, svm_path):
    weights = pd.read_parquet(svm_path).sort_values("position").weight.to_numpy()
    return [
        (brute_force.naive_bayes_log_odds(x, y, x_score) > 0).astype(int),
        (brute_force.with_intercept(x_score) @ weights > 0).astype(int),
        brute_force.predict_tree(brute_force.tree(x, y), x_score),
    ]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """Write the same synthetic patients both as input tables and as workbooks with a roster file."""
    train = make_cohort_rows(range(-2700, 300), seed=1)
    score = make_cohort_rows(range(500, 540), seed=2)
    roster = [*range(500, 535), 500, 999]
    return write_tables(
        tmp_path_factory.mktemp("delivered"),
        **dict(
            zip(
                ["train_info", "train_tpr", "score_info", "score_tpr"], [*train, *score]
            )
        ),
        roster=[(patient_no, None) for patient_no in roster],
        roster_files=[
            ("r.csv", "No,Target\r\n" + "".join(f"{n},\r\n" for n in roster) + "x,")
        ],
        workbooks=[
            (
                "a.xlsx",
                "train",
                DAY,
                make_cohort_workbook(train[0][:100], train[1][::2]),
            ),
            (
                "b.xlsx",
                "train",
                DAY,
                make_cohort_workbook(train[0][100:], train[1][1::2]),
            ),
            ("c.xlsx", "score", DAY, make_cohort_workbook(*score)),
            (
                "d.xlsx",
                "draft",
                DAY,
                make_cohort_workbook(*make_cohort_rows(range(9), seed=3)),
            ),
            ("e.xlsx", "train", DAY, b"made-up junk"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (classifier_workflow.score_naive_bayes, "odd_tables"),
        (classifier_workflow.score_from_files, "delivered"),
    ],
)
def test_naive_bayes_scores_roster(spark, request, tmp_path, job, tables):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir, str(tmp_path))
    features = get_selected_features(result, 7)
    x, y, x_score, patient_nos = joint_arrays(data_dir, features)
    expected = list(
        zip(
            patient_nos,
            (brute_force.naive_bayes_log_odds(x, y, x_score) > 0).astype(int),
        )
    )
    assert {"t", "p"} <= set(features)
    assert_same_rows(result.drop("features"), expected)
    assert_same_rows(read_result_file(tmp_path), expected)


@pytest.mark.parametrize(
    ("job", "tables", "k"),
    [
        (logistic_workflow.score_logistic, "sample_tables", 5),
        (logistic_workflow.score_logistic_from_files, "delivered", 5),
    ],
)
def test_logistic_regression_scores_roster(spark, request, tmp_path, job, tables, k):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir, str(tmp_path), k=k)
    x, y, x_score, patient_nos = joint_arrays(
        data_dir, get_selected_features(result, k)
    )
    probabilities = brute_force.predict_probabilities(
        x_score, brute_force.descent(x, y)[0]
    )
    expected = [
        (patient_no, int(p >= 0.5), p)
        for patient_no, p in zip(patient_nos, probabilities)
    ]
    assert_same_rows(result.drop("features"), expected, 1e-6)
    assert_same_rows(read_result_file(tmp_path), [row[:2] for row in expected])


def test_feature_weights_match_scoring_model(spark, sample_tables):
    rows = sorted(logistic_workflow.feature_weights(spark, sample_tables).collect())
    features = [row.feature for row in rows]
    weights, _ = brute_force.descent(*joint_arrays(sample_tables, features)[:2])
    expected = [(i, features[i - 1], weights[i], weights[i] > 0) for i in range(1, 6)]
    assert_same_rows(rows, expected, 3e-6)


def test_saved_logistic_model_scores_roster_without_training_tables(
    spark, delivered, tmp_path
):
    deployment.train_and_save_logistic(spark, delivered, f"{tmp_path}/model")
    for name in ("score_info", "score_tpr", "roster"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{delivered}/{name}.parquet")
    dirs = (str(tmp_path), f"{tmp_path}/model", f"{tmp_path}/out")
    result = deployment.label_roster_with_saved(spark, *dirs)

    x, y, x_score, patient_nos = joint_arrays(
        delivered, get_selected_features(result, 5)
    )
    probabilities = brute_force.predict_probabilities(
        x_score, brute_force.descent(x, y)[0]
    )
    expected = [
        (patient_no, int(p >= 0.5), p)
        for patient_no, p in zip(patient_nos, probabilities)
    ]
    assert result.columns == ["patient_no", "target", "probability", "features"]
    assert_same_rows(result.drop("features"), expected, 1e-6)
    assert_same_rows(read_result_file(tmp_path / "out"), [row[:2] for row in expected])


def test_logistic_prediction_standardizes_all_features(spark, odd_tables):
    x, y, x_score, patient_nos = joint_arrays(odd_tables)
    weights, _ = brute_force.descent(brute_force.standardize(x, x), y)
    probabilities = brute_force.predict_probabilities(
        brute_force.standardize(x_score, x), weights
    )
    expected = [
        (patient_no, p, int(p >= 0.5))
        for patient_no, p in zip(patient_nos, probabilities)
    ]
    assert_same_rows(logistic.logistic_predict(spark, odd_tables), expected, 1e-6)


def test_svm_margins_match_saved_weights(spark, odd_tables, tmp_path):
    result = classifiers.linear_svm_predict(spark, odd_tables, str(tmp_path))
    x, y, x_score, patient_nos = joint_arrays(odd_tables)
    weights = (
        pd.read_parquet(tmp_path / "models/svm")
        .sort_values("position")
        .weight.to_numpy()
    )
    margins = brute_force.with_intercept(x_score) @ weights
    assert brute_force.svm_objective(
        x, y, weights
    ) <= 1.001 * brute_force.svm_lower_bound(x, y)
    assert_same_rows(result, zip(patient_nos, margins, (margins > 0).astype(int)))


def test_majority_vote_includes_each_classifier_prediction(spark, odd_tables, tmp_path):
    result = classifiers.majority_vote(spark, odd_tables, str(tmp_path))
    *arrays, patient_nos = joint_arrays(odd_tables)
    labels = reference_predictions(*arrays, tmp_path / "models" / "svm")
    assert_same_rows(result, zip(patient_nos, *labels, sum(labels) // 2))


def test_best_cross_validated_classifier_scores_roster(spark, odd_tables, tmp_path):
    result = classifier_workflow.select_and_score(
        spark, odd_tables, str(tmp_path), SMALL_PLAN
    )
    rows = pd.read_parquet(tmp_path / "comparison").itertuples()
    best = min(rows, key=lambda row: (-row.f1, row.k, row.model))
    assert {(row.model, row.k) for row in result.collect()} == {(best.model, best.k)}
    patient_nos = joint_arrays(odd_tables, get_selected_features(result, best.k))[3]
    assert sorted(row.patient_no for row in result.collect()) == sorted(patient_nos)
    assert_same_rows(read_result_file(tmp_path), result.select("patient_no", "target"))


def test_selecting_majority_vote_refits_all_three_classifiers(
    spark, odd_tables, tmp_path, monkeypatch
):
    comparison_df = spark.createDataFrame(
        [("vote", 4, 0.9), ("svm", 5, 0.9)], ["model", "k", "f1"]
    )
    monkeypatch.setattr(classifier_workflow, "compare", lambda *_: comparison_df)
    result = classifier_workflow.select_and_score(spark, odd_tables, str(tmp_path))
    *arrays, patient_nos = joint_arrays(odd_tables, get_selected_features(result, 4))
    labels = reference_predictions(*arrays, tmp_path / "scoring_models" / "svm")
    assert_same_rows(
        result.select("patient_no", "target"), zip(patient_nos, sum(labels) // 2)
    )


def test_workbook_features_and_model_comparison_match_tables(
    spark, delivered, tmp_path
):
    assert_matches_sql(
        ingest.workbook_feature_table(spark, delivered), FEATURE_TABLE, delivered
    )
    from_files, from_tables = (
        job(spark, delivered, f"{tmp_path}/{source}", SMALL_PLAN)
        for source, job in (
            ("files", classifier_workflow.validate_from_files),
            ("tables", classifier_workflow.compare_classifiers),
        )
    )
    assert_same_rows(from_files, from_tables)
    quarantine = pd.read_parquet(tmp_path / "files/quarantine/train_workbooks")
    assert list(quarantine.file_name) == ["e.xlsx"]


def test_workbook_logistic_validation_matches_tables(spark, delivered):
    from_files = logistic_workflow.validate_logistic_from_files(
        spark, delivered, plan=SMALL_PLAN
    )
    from_tables = logistic_workflow.validate_logistic(spark, delivered, plan=SMALL_PLAN)
    assert_same_rows(from_files, from_tables)


def test_external_validation_uses_workbook_labels(spark, tmp_path):
    info, readings = make_cohort_rows(range(200, 280), seed=4)
    info[:2] = [(*info[0][:-1], None), (*info[1][:-1], 9)]
    tables = make_dirty_rows() | {"score_info": info, "score_tpr": readings}
    tables["roster"] = [(row[0], None) for row in info]
    tables["workbooks"] = [
        ("a.xlsx", "train", DAY, make_cohort_workbook(info, readings))
    ]
    data_dir = write_tables(tmp_path, **tables)

    x, y, x_score, patient_nos = joint_arrays(data_dir)
    has_label = np.array(patient_nos) >= 202
    y_true = np.array(
        [info[patient_no - 200][-1] for patient_no in np.array(patient_nos)[has_label]]
    )
    bayes_pred = brute_force.naive_bayes_log_odds(x, y, x_score[has_label]) > 0
    tree_pred = brute_force.predict_tree(brute_force.tree(x, y), x_score[has_label])
    expected = [
        ("naive_bayes", *brute_force.metrics(y_true, bayes_pred)),
        ("tree", *brute_force.metrics(y_true, tree_pred)),
    ]
    assert_same_rows(classifiers.external_validation(spark, data_dir), expected)


def test_saved_model_scores_without_training_tables(
    spark, odd_tables, delivered, tmp_path
):
    model_dir = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        SavedModel.load(spark, model_dir)
    for training_dir in (delivered, odd_tables):
        deployment.train_and_save(spark, training_dir, model_dir)
    scoring_tables = {
        name: rows
        for name, rows in make_dirty_rows().items()
        if name.startswith("score")
    }
    result = deployment.score_with_saved(
        spark, write_tables(tmp_path, **scoring_tables), model_dir
    )
    assert_matches_sql(result, SAVED_MODEL_PREDICTIONS, odd_tables)


@pytest.mark.parametrize(
    "workflow", [classifier_workflow.run_classifiers, logistic_workflow.run_logistic]
)
def test_rejects_unknown_mode(spark, odd_tables, workflow):
    with pytest.raises(ValueError, match="mode must be"):
        workflow(TableInputs(spark, odd_tables), mode=2)


@pytest.mark.parametrize("name", ["Age", "target", "O2 (%)"])
def test_rejects_conflicting_or_invalid_extra_measure_name(spark, odd_tables, name):
    with pytest.raises(ValueError, match="plain name"):
        classifier_workflow.run_classifiers(TableInputs(spark, odd_tables, [name]))
