"""Check validation results against the folds, feature selections and models each job writes."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cohortml.models.descent import Descent
from cohortml.operators.folds import FoldPlan
from cohortml.plans import (
    classifier_workflow,
    classifiers,
    logistic_workflow,
    selection,
    splits,
)
from cohortml.plans.preparation_sql import FEATURE_TABLE
from cohortml.schema import FEATURES
from cohortml.sources.store import TableStore
from tests.support import brute_force
from tests.support.builders import make_dirty_rows, write_tables
from tests.support.compare import assert_same_rows, query_to_pandas
from tests.support.faults import SimulatedCrash, record_calls

PLAN = FoldPlan(folds=3, repeats=2, seed=11)


class JobOutput:
    """Reader for a job's output tables and the reference feature table computed by DuckDB."""

    def __init__(self, folder, data_dir):
        self.folder = str(folder)
        self.patients = (
            query_to_pandas(FEATURE_TABLE, data_dir)
            .set_index("patient_no")
            .sort_index()
        )

    def table(self, name):
        return pd.read_parquet(f"{self.folder}/{name}")

    def held_out(self, repeat_no, fold):
        fold_df = self.table("folds").query(
            f"repeat_no == {repeat_no} and fold == {fold}"
        )
        return self.patients.index.isin(fold_df.patient_no)

    def split(self, repeat_no, fold, features=FEATURES):
        """Return (x_train, y_train, x_test, y_test) for the given repeat and fold."""
        test_mask = self.held_out(repeat_no, fold)
        x = self.patients[list(features)].to_numpy(float)
        y = self.patients.target.to_numpy(int)
        return x[~test_mask], y[~test_mask], x[test_mask], y[test_mask]

    def linear_models(self, name, param_col="k"):
        models = self.table(f"models/{name}").sort_values("position")
        for (repeat_no, fold, value), rows in models.groupby(
            ["repeat_no", "fold", param_col]
        ):
            features = tuple(rows.feature[1:])
            yield value, features, rows.weight.to_numpy(), self.split(
                repeat_no, fold, features
            )

    def sizes(self):
        return len(PLAN.splits), len(self.patients), int(self.patients.target.sum())


@pytest.fixture
def written(tmp_path, odd_tables):
    return JobOutput(tmp_path, odd_tables)


def mean_by_key(results):
    groups = defaultdict(list)
    for key, row in results:
        groups[key].append(row)
    return {key: np.mean(rows, axis=0).tolist() for key, rows in groups.items()}


def expected_l2_results(job_output, param_col):
    results = []
    for value, _, weights, (x, y, x_test, y_test) in job_output.linear_models(
        "logistic", param_col
    ):
        gradient = brute_force.log_loss_gradient(
            brute_force.standardize(x, x), y, weights
        )
        penalty = value if param_col == "penalty" else 1
        assert gradient == pytest.approx(-penalty * weights, abs=1e-5)
        y_pred = (
            brute_force.predict_probabilities(
                brute_force.standardize(x_test, x), weights
            )
            >= 0.5
        )
        results.append((value, brute_force.metrics(y_test, y_pred)[4:]))
    return mean_by_key(results)


def test_compare_classifiers_matches_reference(spark, odd_tables, written):
    result = classifier_workflow.compare_classifiers(
        spark, odd_tables, written.folder, PLAN
    )

    results = []
    for k, _, weights, (x, y, x_test, y_test) in written.linear_models("svm"):
        assert brute_force.svm_objective(
            x, y, weights
        ) <= 1.001 * brute_force.svm_lower_bound(x, y)
        predictions = {
            "naive_bayes": brute_force.naive_bayes_log_odds(x, y, x_test) > 0,
            "svm": brute_force.with_intercept(x_test) @ weights > 0,
            "tree": brute_force.predict_tree(brute_force.tree(x, y), x_test),
        }
        predictions["vote"] = sum(predictions.values()) >= 2
        results += [
            ((name, k), brute_force.metrics(y_test, predictions[name]))
            for name in predictions
        ]
    expected = []
    for (name, k), (*confusion_counts, accuracy, f1) in mean_by_key(results).items():
        confusion_counts = [
            None if name == "vote" else count * PLAN.folds for count in confusion_counts
        ]
        expected.append((name, k, *written.sizes(), accuracy, f1, *confusion_counts))
    assert len(expected) == 36
    assert_same_rows(result, expected)

    rankings = (
        written.table("rankings").sort_values("position").groupby(["repeat_no", "fold"])
    )
    for repeat_no, fold, k, features in written.table("selections").to_numpy():
        top_k = rankings.get_group((repeat_no, fold)).query(f"score_rank <= {k}")
        assert features == ",".join(top_k.feature)


def test_validate_logistic_matches_reference_gradient_descent(
    spark, sample_tables, tmp_path
):
    job_output = JobOutput(tmp_path, sample_tables)
    result = logistic_workflow.validate_logistic(
        spark, sample_tables, job_output.folder, plan=PLAN
    )

    results = []
    for k, features, weights, (x, y, x_test, y_test) in job_output.linear_models(
        "logistic"
    ):
        unstable = bool({"age", "comorbidity_code"} & set(features))
        if not unstable:
            assert weights == pytest.approx(brute_force.descent(x, y)[0], abs=3e-4)
        y_pred = brute_force.predict_probabilities(x_test, weights) >= 0.5
        results.append(
            (k, (unstable * len(PLAN.splits), *brute_force.metrics(y_test, y_pred)[4:]))
        )
    mean_metrics = mean_by_key(results)
    assert_same_rows(
        result, [(k, *job_output.sizes(), *mean_metrics[k]) for k in range(2, 11)]
    )
    assert len(job_output.table("mean_weights")) == 54


def test_large_weights_match_reference_gradient_descent(spark, sample_root, tmp_path):
    data_dir = f"{sample_root}/sf0.001"
    config = Descent(regularization=1, penalty=5.0)
    job_output = JobOutput(tmp_path, data_dir)
    plan = FoldPlan(folds=5, repeats=1)
    means = logistic_workflow.cv_mean_weights(
        spark, data_dir, job_output.folder, config, plan
    ).collect()

    reference_weights = defaultdict(list)
    for k, features, weights, (x, y, *_) in job_output.linear_models("logistic"):
        if not {"age", "comorbidity_code"} & set(features):
            reference_weights[k].append(
                brute_force.descent(x, y, growth=config.growth)[0]
            )
            assert weights == pytest.approx(reference_weights[k][-1], rel=0, abs=3e-4)
    assert (
        max(np.abs(fold_weights).max() for fold_weights in reference_weights.values())
        > 1_000
    )
    for row in means:
        assert row.damped_splits == plan.folds - len(reference_weights[row.k])
        if not row.damped_splits:
            expected = np.mean(reference_weights[row.k], axis=0)[row.position]
            assert row.mean_weight == pytest.approx(expected, rel=0, abs=3e-4)


def test_validate_logistic_scaled_standardizes_per_split(spark, odd_tables, written):
    result = logistic_workflow.validate_logistic_scaled(
        spark, odd_tables, written.folder, PLAN
    )
    mean_metrics = expected_l2_results(written, "k")
    assert_same_rows(
        result, [(k, *written.sizes(), *mean_metrics[k]) for k in range(2, 11)]
    )


def test_tuning_flags_best_penalty(spark, odd_tables, written):
    result = logistic_workflow.tune_logistic_penalty(
        spark, odd_tables, written.folder, PLAN
    )
    scores = expected_l2_results(written, "penalty")
    best = max(scores, key=lambda penalty: (scores[penalty][1], penalty))
    expected = [
        (penalty, *written.sizes()[:2], *scores[penalty], penalty == best)
        for penalty in scores
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job", [logistic_workflow.cv_mean_weights, logistic_workflow.cv_mean_weights_scaled]
)
def test_weights_are_averaged_by_position(spark, sample_tables, written, job):
    result = job(spark, sample_tables, written.folder, plan=PLAN)
    coefficients = (
        written.table("models/logistic")
        .query("position > 0")
        .groupby(["k", "position"])
    )
    expected = [
        (
            *key,
            len(PLAN.splits),
            rows.feature.nunique(),
            rows.weight.mean(),
            rows.weight.mean() > 0,
        )
        for key, rows in coefficients
    ]
    assert_same_rows(result.drop("damped_splits"), expected)


def test_out_of_fold_predictions_use_models_trained_on_other_folds(
    spark, odd_tables, written
):
    result = classifier_workflow.cv_out_of_fold_predictions(
        spark, odd_tables, written.folder, PLAN
    )
    expected = []
    for split in PLAN.splits:
        x, y, x_test, y_test = written.split(*split)
        bayes_pred = (brute_force.naive_bayes_log_odds(x, y, x_test) > 0).astype(int)
        tree_pred = brute_force.predict_tree(brute_force.tree(x, y), x_test)
        patient_nos = written.patients.index[written.held_out(*split)]
        expected += [
            (no, *split, *labels)
            for no, *labels in zip(patient_nos, y_test, bayes_pred, tree_pred)
        ]
    assert_same_rows(result, expected)


def test_resumed_sweep_computes_only_missing_fits(
    spark, odd_tables, written, monkeypatch
):
    def run_sweep(plan=PLAN):
        return classifier_workflow.cv_split_metrics(
            spark, odd_tables, written.folder, plan, fits_per_merge=20
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        record_calls(patch, TableStore, "merge", stop_after=1)
        run_sweep()
    rank_calls = record_calls(monkeypatch, classifier_workflow, "rank_in_splits")
    fit_calls = record_calls(monkeypatch, classifier_workflow, "fit_naive_bayes")
    rows = run_sweep().collect()

    assert (rank_calls, [len(fits) for _, fits in fit_calls]) == ([], [20, 14])
    assert len({row[:3] for row in rows}) == len(rows) == 54
    for row in rows:
        x, y, x_test, y_test = written.split(
            row.repeat_no, row.fold, row.features.split(",")
        )
        y_pred = brute_force.naive_bayes_log_odds(x, y, x_test) > 0
        assert row[4:] == pytest.approx(brute_force.metrics(y_test, y_pred))
    with pytest.raises(ValueError, match="belongs to a run"):
        run_sweep(FoldPlan())


def test_sweep_rejects_resume_on_changed_input(spark, tmp_path):
    tables = make_dirty_rows()
    output_dir = f"{tmp_path}/out"
    folder = write_tables(
        tmp_path, **tables | {"train_info": tables["train_info"][::2]}
    )
    classifier_workflow.cv_split_metrics(spark, folder, output_dir, FoldPlan(2, 1))
    write_tables(tmp_path, train_info=tables["train_info"])
    with pytest.raises(ValueError, match="belongs to a run"):
        classifier_workflow.cv_split_metrics(spark, folder, output_dir, FoldPlan(2, 1))


def test_feature_ranking_uses_training_rows_of_each_split(spark, odd_tables, written):
    ranking = selection.cv_feature_ranking(
        spark, odd_tables, written.folder, PLAN
    ).toPandas()
    assert len(ranking) == len(PLAN.splits) * len(FEATURES)
    for split, rows in ranking.sort_values("score_rank").groupby(["repeat_no", "fold"]):
        x, y, *_ = written.split(*split, rows.feature)
        expected = [brute_force.mean_mutual_information(values, y) for values in x.T]
        assert set(rows.train_rows) == {len(y)} and rows.score.is_monotonic_decreasing
        assert list(rows.score) == pytest.approx(expected, abs=2 / np.sqrt(len(y)))


def test_stable_folds_preserve_assignments_when_patients_are_removed(
    spark, odd_tables, written, tmp_path
):
    tables = make_dirty_rows()
    tables["train_info"] = tables["train_info"][::2]
    all_assignments, subset_assignments = (
        set(splits.stable_folds(spark, folder).collect())
        for folder in (odd_tables, write_tables(tmp_path, **tables))
    )
    assert len(all_assignments) == 10 * len(written.patients)
    assert set() < subset_assignments < all_assignments


def test_selection_frequency_matches_rankings(spark, odd_tables, written):
    result = selection.cv_selection_frequency(spark, odd_tables, written.folder, PLAN)
    ranks = written.table("rankings").groupby("feature").score_rank
    expected = [
        (k, name, (rank <= k).sum()) for k in range(2, 11) for name, rank in ranks
    ]
    assert_same_rows(result, expected)


def test_split_jobs_match_fold_assignment(spark, odd_tables, written):
    job_args = (spark, odd_tables, written.folder, PLAN)
    splits.stratified_folds(*job_args)
    test_mask = written.held_out(1, 2)

    splits.fold_split(*job_args, repeat_no=1, fold=2)
    for name, mask in (("held_out_rows", test_mask), ("training_rows", ~test_mask)):
        assert sorted(written.table(name).patient_no) == list(
            written.patients.index[mask]
        )

    rows = classifiers.holdout_predictions(*job_args, repeat_no=1, fold=2).toPandas()
    rows = rows.sort_values("patient_no")
    x, y, x_test, y_test = written.split(1, 2)
    weights = written.table("models/svm").sort_values("position").weight
    predictions = {
        "naive_bayes": brute_force.naive_bayes_log_odds(x, y, x_test) > 0,
        "svm": brute_force.with_intercept(x_test) @ weights.to_numpy() > 0,
        "tree": brute_force.predict_tree(brute_force.tree(x, y), x_test),
    }
    predictions["vote"] = sum(predictions.values()) >= 2
    assert (rows.held_out == test_mask).all()
    assert rows[~test_mask][list(predictions)].isna().all(axis=None)
    assert (
        rows[test_mask][list(predictions)].to_numpy().T == list(predictions.values())
    ).all()
    metrics = [
        (name, *brute_force.metrics(y_test, predictions[name])) for name in predictions
    ]
    assert_same_rows(written.table("held_out_metrics").itertuples(index=False), metrics)


def test_fold_split_rejects_split_not_in_plan(spark, odd_tables):
    with pytest.raises(ValueError, match="has no Split"):
        splits.fold_split(spark, odd_tables, plan=PLAN, fold=3)
