"""Check full-cohort fitting and scoring jobs against reference implementations on edge-case data."""

import numpy as np
import pandas as pd
import pytest

from cohortml.plans import classifiers, logistic, selection
from cohortml.plans.preparation_sql import FEATURE_TABLE
from cohortml.schema import FEATURES
from tests.support import brute_force
from tests.support.compare import assert_same_rows, query_to_pandas


@pytest.fixture(scope="module")
def cohort(odd_tables):
    features_pdf = query_to_pandas(FEATURE_TABLE, odd_tables)
    return features_pdf[list(FEATURES)].to_numpy(float), features_pdf.target.to_numpy(
        int
    )


def test_svm_reports_near_optimal_objective_and_writes_weights(
    spark, odd_tables, cohort, tmp_path
):
    rows = sorted(
        classifiers.linear_svm_fit(spark, odd_tables, str(tmp_path)).collect()
    )
    weights = [row.weight for row in rows]
    objective = brute_force.svm_objective(*cohort, weights)
    assert [row.feature for row in rows] == ["intercept", *FEATURES]
    assert [row.objective for row in rows] == pytest.approx([objective] * 11)
    assert objective <= 1.001 * brute_force.svm_lower_bound(*cohort)
    assert list(pd.read_parquet(tmp_path / "models/svm").weight) == weights


def test_binned_tree_has_near_optimal_splits_and_exact_counts(
    spark, odd_tables, cohort
):
    node_samples = {1: cohort}
    for row in sorted(classifiers.decision_tree_binned(spark, odd_tables).collect()):
        x, y = node_samples.pop(row.node)
        assert row[3:] == (len(y), y.sum(), y.mean() > 0.5)
        assert (row.feature is not None) == (row.node <= 3 and 0 < y.mean() < 1)
        if row.feature:
            left = x[:, FEATURES.index(row.feature)] <= row.threshold
            min_impurity, *_ = min(brute_force.split_impurities(x, y))
            assert brute_force.gini_impurity(y, left) <= min_impurity + 0.01
            node_samples |= {
                2 * row.node: (x[left], y[left]),
                2 * row.node + 1: (x[~left], y[~left]),
            }
    assert not node_samples


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
@pytest.mark.parametrize(
    ("job", "growth"),
    [(logistic.logistic_fit, 0.75), (logistic.logistic_fit_penalized, 1.75)],
)
def test_logistic_fit_matches_reference_descent(spark, request, tables, job, growth):
    data_dir = request.getfixturevalue(tables)
    features_pdf = query_to_pandas(FEATURE_TABLE, data_dir)
    x = features_pdf[list(FEATURES)].to_numpy(float)
    y = features_pdf.target.to_numpy(int)
    weights, _ = brute_force.descent(brute_force.standardize(x, x), y, growth=growth)
    expected = zip(range(11), ("intercept", *FEATURES), weights)
    assert_same_rows(job(spark, data_dir), expected, 1e-6)


def test_l2_weights_are_stationary_for_each_penalty(spark, odd_tables, cohort):
    x, y = cohort
    weights_pdf = logistic.logistic_fit_l2(spark, odd_tables).toPandas()
    models = weights_pdf.pivot(index="penalty", columns="position", values="weight")
    assert list(models.index) == [0.1, 1, 10, 100]
    for penalty, weights in zip(models.index, models.to_numpy()):
        gradient = brute_force.log_loss_gradient(
            brute_force.standardize(x, x), y, weights
        )
        assert gradient == pytest.approx(-penalty * weights, abs=1e-6)


def test_mutual_information_is_close_to_mean_over_noise_samples(
    spark, odd_tables, cohort
):
    x, y = cohort
    rows = selection.mutual_information(spark, odd_tables).collect()
    expected_metadata = [
        (name, position, len(y)) for position, name in enumerate(FEATURES, start=1)
    ]
    assert_same_rows([row[:3] for row in rows], expected_metadata)
    for row in rows:
        expected = brute_force.mean_mutual_information(x[:, row.position - 1], y)
        assert row.score == pytest.approx(expected, abs=2 / np.sqrt(len(y)))


def test_select_k_best_returns_top_scoring_features(spark, odd_tables):
    scores = selection.mutual_information(spark, odd_tables).collect()
    top_k = sorted(scores, key=lambda row: (row.score, row.position), reverse=True)[:7]
    selected_features = [
        name for name in FEATURES if name in {row.feature for row in top_k}
    ]
    expected = [
        (rank, row.feature, selected_features.index(row.feature) + 1, row.score)
        for rank, row in enumerate(top_k, start=1)
    ]
    assert_same_rows(selection.select_k_best(spark, odd_tables), expected)
