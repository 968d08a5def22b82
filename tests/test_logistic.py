import numpy as np
import pytest

from cohortml.models import descent
from cohortml.models.descent import Descent, fit_by_descent
from cohortml.models.linear import LinearFits
from cohortml.models.logistic import LogisticModel, fit_l2, log_loss_gradient
from cohortml.models.scoring import predict
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.folds import FoldPlan
from tests.support import brute_force
from tests.support.builders import make_feature_table
from tests.support.faults import SimulatedCrash, record_calls

RNG = np.random.default_rng(8)
Y = (RNG.random(400) < 0.25).astype(int)
SIGNAL = RNG.normal(size=(400, 2)) + np.outer(Y, [1.3, -0.7])
X = np.column_stack([SIGNAL, RNG.integers(2, size=400), RNG.integers(18, 95, size=400)])
FOLDS = RNG.integers(3, size=(400, 1))

FEATURE_NAMES = ("x0", "x1", "x2", "x3")
STABLE_FITS = [
    FitSpec(FEATURE_NAMES[:count], split)
    for split in FoldPlan(3, 1).splits
    for count in (1, 3)
]


@pytest.fixture(scope="module")
def training(spark):
    with TrainingSet(*make_feature_table(spark, X, Y, FOLDS)) as training:
        yield training


def rows_of(fit):
    train_mask = FOLDS[:, 0] != fit.split.fold
    return X[train_mask][:, : len(fit.features)], Y[train_mask]


@pytest.mark.parametrize(
    ("regularization", "slope"), [(0, 0.10062526), (1, 0.10312526)]
)
def test_two_updates_match_hand_computed_weights(spark, regularization, slope):
    with TrainingSet(
        *make_feature_table(spark, np.array([[-1.0], [1.0]]), np.arange(2))
    ) as dataset:
        config = Descent(regularization=regularization, max_updates=2)
        (model,) = fit_by_descent(dataset, [FitSpec(dataset.features)], config)
    assert model.weights == pytest.approx((0, slope), abs=1e-8)


@pytest.mark.parametrize(
    "rule",
    [Descent(), Descent(0.002), Descent(1.5), Descent(regularization=1, penalty=2.0)],
    ids=["default", "ends far from the optimum", "ends early", "regularized"],
)
def test_replay_matches_reference_descent(training, rule):
    (model,) = fit_by_descent(
        training, [FitSpec(FEATURE_NAMES)], rule, scaled=FEATURE_NAMES
    )
    x = brute_force.standardize(X, X)
    weights, updates = brute_force.descent(x, Y, rule.learning_rate, rule.growth)
    assert model.weights == pytest.approx(weights, abs=3e-6)
    assert model.updates == pytest.approx(updates, abs=2)
    assert not model.damped


def test_batched_fits_share_data_passes(training, monkeypatch):
    passes = record_calls(monkeypatch, TrainingSet, "summarize")
    models = fit_by_descent(training, STABLE_FITS)
    assert len(passes) <= 12
    for fit, model in zip(STABLE_FITS, models):
        assert model.weights == pytest.approx(
            brute_force.descent(*rows_of(fit))[0], abs=3e-6
        )


def test_weights_are_unchanged_when_fits_are_deferred(training, monkeypatch):
    expected_models = fit_by_descent(training, STABLE_FITS)
    monkeypatch.setattr(descent, "ANCHORS_PER_PASS", 40)
    for actual, expected in zip(fit_by_descent(training, STABLE_FITS), expected_models):
        assert actual.weights == pytest.approx(expected.weights, abs=1e-10)


@pytest.mark.parametrize(
    ("rate", "scaled"),
    [
        (5.0, FEATURE_NAMES),
        (9.0, FEATURE_NAMES),
        (0.002, FEATURE_NAMES[:3]),
        (0.0024, FEATURE_NAMES[:3]),
    ],
    ids=[
        "overshoots",
        "oscillates at first",
        "raw age overshoots",
        "raw age oscillates at first",
    ],
)
def test_overshooting_descent_matches_reference(training, monkeypatch, rate, scaled):
    passes = record_calls(monkeypatch, TrainingSet, "summarize")
    (model,) = fit_by_descent(training, [FitSpec(FEATURE_NAMES)], Descent(rate), scaled)
    x = np.where(np.isin(FEATURE_NAMES, scaled), brute_force.standardize(X, X), X)
    assert model.weights == pytest.approx(brute_force.descent(x, Y, rate)[0], abs=3e-6)
    assert not model.damped and len(passes) < 100


def test_only_unstable_fits_with_a_listed_feature_are_damped(training):
    config = Descent(max_updates=12)
    fits = [FitSpec(FEATURE_NAMES), FitSpec(FEATURE_NAMES[:3])]
    reference_weights = [
        brute_force.descent(*rows_of(fit), limit=12)[0] for fit in fits
    ]
    for damp, expect_damped in (((), False), (("x0",), True)):
        unstable_model, stable_model = fit_by_descent(training, fits, config, damp=damp)
        assert (unstable_model.damped, stable_model.damped) == (expect_damped, False)
        assert (
            unstable_model.weights == pytest.approx(reference_weights[0])
        ) != expect_damped
        assert stable_model.weights == pytest.approx(reference_weights[1], abs=3e-6)


def test_damped_fit_matches_damped_reference(training):
    (model,) = fit_by_descent(training, [FitSpec(FEATURE_NAMES)], damp=["x3"])
    design = brute_force.with_intercept(X)
    weights = np.zeros(5)
    rate = 0.1 / len(Y)
    damping = np.linalg.inv(
        (1 - rate * 0.75) * np.eye(5) + rate * design.T @ design / 4
    )
    for _ in range(model.updates):
        weights -= (
            damping
            @ (brute_force.log_loss_gradient(X, Y, weights) - 0.75 * weights)
            * rate
        )
    assert model.weights == pytest.approx(weights, abs=3e-6)


def test_stepwise_descent_resumes_and_skips_finished_fits(
    training, tmp_path, monkeypatch
):
    config = Descent(3.0, shortest_step=1e-3, stepwise=True)
    fits = [FitSpec(FEATURE_NAMES[:1]), FitSpec(FEATURE_NAMES[:3])]
    expected = [brute_force.descent(*rows_of(fit), 3.0, shortest=1e-3) for fit in fits]
    monkeypatch.setattr(descent, "_MARCHING_PASSES_PER_SAVE", 4)
    evaluate_calls = record_calls(monkeypatch, LinearFits, "evaluate")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        record_calls(patch, LinearFits, "evaluate", stop_after=8)
        fit_by_descent(training, fits, config, progress_folder=str(tmp_path))
    models = fit_by_descent(training, fits, config, progress_folder=str(tmp_path))
    for model, (weights, updates) in zip(models, expected):
        assert (model.weights, model.updates) == (pytest.approx(weights), updates)
    assert sum(len(call[2]) for call in evaluate_calls) == sum(
        model.updates for model in models
    )


def test_stepwise_descent_matches_oscillating_reference(training):
    (model,) = fit_by_descent(
        training, [FitSpec(FEATURE_NAMES)], Descent(max_updates=8, stepwise=True)
    )
    assert model.weights == pytest.approx(brute_force.descent(X, Y, limit=8)[0])


def test_descent_resumes_from_checkpoint_with_same_result(
    training, tmp_path, monkeypatch
):
    def run(checkpoint_dir):
        return fit_by_descent(
            training,
            [FitSpec(FEATURE_NAMES)],
            scaled=FEATURE_NAMES,
            progress_folder=checkpoint_dir,
        )

    passes = record_calls(monkeypatch, TrainingSet, "summarize")
    expected = run(None)
    baseline_passes = len(passes)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        record_calls(patch, TrainingSet, "summarize", stop_after=3)
        run(str(tmp_path))
    assert run(str(tmp_path)) == expected
    assert len(passes) == 2 * baseline_passes


def test_checkpoint_from_different_config_is_ignored(training, tmp_path):
    for rate in (0.1, 0.01):
        config = Descent(rate, max_updates=40)
        (model,) = fit_by_descent(
            training,
            [FitSpec(FEATURE_NAMES[:2])],
            config,
            progress_folder=str(tmp_path),
        )
        expected, _ = brute_force.descent(X[:, :2], Y, rate, limit=40)
        assert model.weights == pytest.approx(expected, abs=3e-6)


def test_l2_weights_are_stationary_under_per_fit_scaling(training):
    fits = [*STABLE_FITS, FitSpec(FEATURE_NAMES), FitSpec(FEATURE_NAMES)]
    penalties = [1.0] * 6 + [0.1, 100.0]
    for fit, penalty, model in zip(fits, penalties, fit_l2(training, fits, penalties)):
        x, y = rows_of(fit)
        weights = np.array(model.weights)
        gradient = brute_force.log_loss_gradient(
            brute_force.standardize(x, x), y, weights
        )
        assert gradient + penalty * weights == pytest.approx(0, abs=1e-6)


def test_tie_predicts_class_one_and_extreme_logits_do_not_overflow(spark):
    df, names = make_feature_table(
        spark, np.array([[-1e300], [0.0], [1e300]]), np.zeros(3)
    )
    scored = sorted(
        predict(df, LogisticModel(names, (0.0, 1.0), (0.0,), (1.0,))).collect()
    )
    assert [(row.probability, row.prediction) for row in scored] == [
        (0, 0),
        (0.5, 1),
        (1, 1),
    ]


def test_gradient_accepts_weights_by_feature_name(training):
    rows = log_loss_gradient(
        training.rows, {"intercept": 2, "x3": -40}, FEATURE_NAMES
    ).collect()
    expected = brute_force.log_loss_gradient(X, Y, np.array([2, 0, 0, 0, -40]))
    assert [row.gradient for row in rows] == pytest.approx(expected)
    with pytest.raises(ValueError, match="x9"):
        log_loss_gradient(training.rows, {"x9": 1}, FEATURE_NAMES)


@pytest.mark.parametrize(
    "settings", [{"regularization": 2}, {"penalty": -0.1}, {"learning_rate": 0}]
)
def test_invalid_descent_config_is_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Descent(**settings)
