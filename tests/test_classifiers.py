import numpy as np
import pytest
from pyspark.sql.functions import expr

from cohortml.models import thresholds, training
from cohortml.models.ensemble import fit_classifiers, fit_on_all_rows
from cohortml.models.naive_bayes import fit_naive_bayes
from cohortml.models.scoring import Sweep, predict
from cohortml.models.svm import fit_svms
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.models.tree import fit_trees
from cohortml.operators.folds import FoldPlan
from tests.support import brute_force
from tests.support.builders import make_feature_table
from tests.support.compare import assert_same_rows

SUBSETS = [
    ("x0", "x1"),
    ("x2", "x3"),
    ("x1", "x4", "x5"),
    ("x0", "x1", "x2", "x3", "x4", "x5"),
]
FITS = [FitSpec(subset, split) for split in FoldPlan(3, 2).splits for subset in SUBSETS]


class SampleDataset:
    """Synthetic data: two informative features, two flags, a high-cardinality code and a constant."""

    def __init__(self, spark, size=150):
        rng = np.random.default_rng(7)
        self.y = (rng.random(size) < 0.3).astype(int)
        signal = rng.normal(size=(size, 2)) + np.outer(self.y, [1.5, 0.8])
        flags = rng.integers(2, size=(size, 2))
        code = rng.integers(900, size=size)
        self.x = np.column_stack([signal, flags, code, np.full(size, 3.0)])
        self.folds = rng.integers(3, size=(size, 2))
        self.table, self.names = make_feature_table(spark, self.x, self.y, self.folds)

    def rows(self, fit, held_out=False):
        mask = (self.folds[:, fit.split.repeat_no] == fit.split.fold) == held_out
        return (
            self.x[mask][:, [self.names.index(name) for name in fit.features]],
            self.y[mask],
        )


@pytest.fixture(scope="module")
def sample(spark):
    sample = SampleDataset(spark)
    with TrainingSet(sample.table, sample.names) as sample.training:
        yield sample


def expected_tree_rows(x, y, names, depth=2):
    return [
        (node_id, None if column is None else names[column], *rest)
        for node_id, (column, *rest) in brute_force.tree(x, y, depth).items()
    ]


@pytest.mark.parametrize("data_type", ["double", "decimal(9, 2)"])
def test_classifiers_match_hand_computed_values(spark, data_type):
    df, names = make_feature_table(
        spark, np.array([[1.0, 2, 3, 6, 8]]).T, np.array([0, 0, 0, 1, 1])
    )
    models = fit_on_all_rows(df.withColumn("x0", df.x0.cast(data_type)), features=names)

    densities = [
        (0, "x0", 3, 0.6, 2.0, 2 / 3 + 6.8e-9),
        (1, "x0", 2, 0.4, 7.0, 1 + 6.8e-9),
    ]
    assert_same_rows(models["naive_bayes"].rows(), densities, 1e-12)
    assert models["svm"].weights == pytest.approx((-3, 2 / 3), abs=2e-3)
    assert models["tree"].rules == {1: ("x0", 4.5)}


def test_naive_bayes_matches_brute_force(sample):
    for fit, model in list(zip(FITS, fit_naive_bayes(sample.training, FITS)))[::5]:
        held_out_df = sample.table.filter(fit.split.held_out()).orderBy("patient_no")
        expected = brute_force.naive_bayes_log_odds(
            *sample.rows(fit), sample.rows(fit, True)[0]
        )
        actual = [row.log_odds for row in predict(held_out_df, model).collect()]
        assert actual == pytest.approx(expected, abs=1e-8)


def test_naive_bayes_predicts_class_zero_on_tie(spark):
    df, names = make_feature_table(spark, np.ones((4, 1)), np.arange(4) % 2)
    model = fit_on_all_rows(df, ["naive_bayes"], names)["naive_bayes"]
    assert {(row.log_odds, row.prediction) for row in predict(df, model).collect()} == {
        (0, 0)
    }


@pytest.mark.parametrize("name", ["naive_bayes", "svm"])
def test_training_requires_both_classes(spark, name):
    df, names = make_feature_table(spark, np.eye(3), np.zeros(3))
    with pytest.raises(ValueError, match="lack class 1"):
        fit_on_all_rows(df, [name], names)


@pytest.mark.parametrize(
    ("column", "value"), [("x1", "null"), ("x2", "double('nan')"), ("target", "-1")]
)
def test_invalid_training_value_raises_with_column_name(spark, column, value):
    df, names = make_feature_table(spark, np.eye(4), np.arange(4) % 2)
    invalid_df = df.withColumn(column, expr(f"if(patient_no = 0, {value}, {column})"))
    with pytest.raises(ValueError, match=f"{column} must be"):
        fit_on_all_rows(invalid_df, features=names)


@pytest.mark.parametrize("cost", [1.0, 0.05])
def test_svm_duality_gap_is_within_tolerance(sample, cost):
    for fit, model in zip(FITS, fit_svms(sample.training, FITS, cost)):
        objective = brute_force.svm_objective(*sample.rows(fit), model.weights, cost)
        assert model.objective == pytest.approx(objective)
        assert (
            1
            <= objective / brute_force.svm_lower_bound(*sample.rows(fit), cost)
            <= 1.001
        )


@pytest.mark.parametrize("depth", [2, 3])
def test_trees_match_exhaustive_search(sample, depth):
    for fit, tree in zip(FITS, fit_trees(sample.training, FITS, depth)):
        assert_same_rows(
            tree.rows(), expected_tree_rows(*sample.rows(fit), fit.features, depth), 0
        )


def test_trees_are_unchanged_when_ranges_are_deferred(sample, monkeypatch):
    expected = fit_trees(sample.training, FITS[:8])
    monkeypatch.setattr(thresholds, "RANGES_PER_PASS", 16)
    monkeypatch.setattr(thresholds, "BINS_PER_PASS", 16)
    assert fit_trees(sample.training, FITS[:8]) == expected


@pytest.mark.parametrize(
    ("columns", "labels"),
    [
        pytest.param([[0, 0, 1, 1], [0, 1, 0, 1]], [0, 1, 1, 0], id="no gain"),
        pytest.param([[1, 2, 3, 4], [1, 2, 3, 4]], [1, 0, 0, 1], id="tied thresholds"),
        pytest.param(
            [[0, 5e-8, 1e-7, 1, 1e12]], [0, 1, 1, 0, 1], id="tiny and huge gaps"
        ),
        pytest.param([[2, 2, 2, 2]], [0, 1, 0, 1], id="no candidate"),
        pytest.param([[1, 2, 3]], [1, 1, 1], id="one class"),
    ],
)
def test_tree_corner_cases(spark, columns, labels):
    x = np.array(columns, float).T
    y = np.array(labels)
    df, names = make_feature_table(spark, x, y)
    tree = fit_on_all_rows(df, ["tree"], names)["tree"]
    assert_same_rows(tree.rows(), expected_tree_rows(x, y, names), 0)
    actual = [row.prediction for row in sorted(predict(df, tree).collect())]
    assert actual == brute_force.predict_tree(brute_force.tree(x, y), x).tolist()


def test_approximate_tree_split_is_within_tolerance(sample, monkeypatch):
    monkeypatch.setattr(thresholds, "BINS_PER_PASS", 16)
    for fit, tree in zip(
        FITS, fit_trees(sample.training, FITS, depth=1, tolerance=0.01)
    ):
        x, y = sample.rows(fit)
        name, threshold = tree.rules[1]
        left = x[:, fit.features.index(name)] <= threshold
        assert (tree.nodes[2].rows, tree.nodes[2].positives) == (
            left.sum(),
            y[left].sum(),
        )
        assert (
            brute_force.gini_impurity(y, left)
            <= min(brute_force.split_impurities(x, y))[0] + 0.01
        )


def test_sweep_matches_individual_model_predictions(sample):
    fits = FITS[2::5]
    models = fit_classifiers(sample.training, fits)
    predictions_df = Sweep.over_feature_counts(fits).label_held_out(
        sample.table, models
    )
    for name, fitted_models in models.items():
        expected = [
            (*fit.split, row.patient_no, row.prediction)
            for fit, model in zip(fits, fitted_models)
            for row in predict(
                sample.table.filter(fit.split.held_out()), model
            ).collect()
        ]
        assert_same_rows(
            predictions_df.select("repeat_no", "fold", "patient_no", name), expected
        )


def test_summarize_aggregates_across_multiple_levels(sample, monkeypatch):
    monkeypatch.setattr(training, "FAN_IN", 3)
    with TrainingSet(sample.table.repartition(11), sample.names) as repartitioned:
        sums = repartitioned.summarize(lambda block: block.values.sum(axis=1))
    assert sums == pytest.approx(sample.x.sum(axis=0))
