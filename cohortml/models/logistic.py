"""Logistic regression: the model, its log loss and gradient, and L2-regularized training."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from cohortml.models.linear import (
    INTERCEPT,
    LinearFits,
    LinearModel,
    invert_positive_definite,
)
from cohortml.models.scoring import predict
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.schema import FEATURES, LABEL

# Newton's method converges quadratically, so after a step this small the error is about 1e-9.
_STEP_TOLERANCE = 3e-5
_MAX_PASSES = 200


@dataclass(frozen=True)
class LogisticModel(LinearModel):
    """Outputs the probability of class 1 and predicts 1 when it is at least 0.5."""

    def outputs(
        self, columns: Sequence[str], parameters: Sequence[str]
    ) -> dict[str, str]:
        probability = (
            f"1 / (1 + exp(-({super().outputs(columns, parameters)['margin']})))"
        )
        return {"probability": probability, "prediction": f"int({probability} >= 0.5D)"}


def log_loss_gradient(
    features_df: DataFrame,
    weights: Mapping[str, float],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the log loss gradient at ``weights``, summed over all rows.

    ``weights`` is keyed by feature name or ``intercept``; missing weights default to 0.
    """
    names = (INTERCEPT, *features)
    if unknown := sorted(set(weights) - set(names)):
        raise ValueError(f"There is no weight for {', '.join(unknown)}")
    coefs = tuple(float(weights.get(name, 0)) for name in names)
    model = LogisticModel(
        tuple(features), coefs, (0.0,) * len(features), (1.0,) * len(features)
    )
    gradient_exprs = [
        f"struct('{name}' as feature, coalesce(sum(residual * {value}), 0D) as gradient)"
        for name, value in zip(names, ("1", *[f"`{name}`" for name in features]))
    ]
    return (
        predict(features_df, model)
        .withColumn("residual", col("probability") - col(LABEL))
        .agg(expr(f"array({', '.join(gradient_exprs)}) as sums"))
        .select(posexplode("sums").alias("position", "sum"))
        .select("position", "sum.*")
    )


def fit_l2(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    penalties: Sequence[float] | float = 1.0,
) -> list[LogisticModel]:
    """Fit an L2-regularized logistic regression for each spec in ``fits``.

    Minimizes the summed log loss plus penalty / 2 * ||w||^2; the intercept is penalized too.
    Features are standardized using each fit's own training rows. ``penalties`` is a scalar or one
    value per fit. Newton's method takes about seven passes and halves any step that increases the
    objective.
    """
    penalties = np.broadcast_to(np.array(penalties, float), len(fits))
    if not (penalties > 0).all():
        raise ValueError("An L2 penalty must be positive")
    problems = LinearFits(training, fits, scaled=training.features)
    fit_to_pilot = problems.pilots(penalties.tolist())
    pilots = np.unique(fit_to_pilot)
    all_indices = np.arange(len(fits))
    weights = np.zeros((len(fits), problems.width))
    if len(pilots) < len(fits):
        pilot_tolerance = (problems.width / problems.row_counts.min()) ** 0.25
        weights = _solve_newton(problems, penalties, pilots, weights, pilot_tolerance)[
            fit_to_pilot
        ]
    weights = _solve_newton(problems, penalties, all_indices, weights, _STEP_TOLERANCE)
    return [
        LogisticModel(*problems.model_fields(idx, weights[idx])) for idx in all_indices
    ]


def _solve_newton(
    problems: LinearFits,
    penalties: np.ndarray,
    active: np.ndarray,
    initial_weights: np.ndarray,
    step_tolerance: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    steps = np.zeros_like(initial_weights)
    best_obj = np.full(len(initial_weights), np.inf)
    for _ in range(_MAX_PASSES):
        trial = weights[active] + steps[active]
        penalty = penalties[active, None]
        sums = problems.evaluate(log_loss, active, trial)
        objective = sums.values[:, 0] + (penalty * trial**2).sum(axis=1) / 2
        hessian = sums.hessian + penalty[..., None] * np.eye(problems.width)
        newton_step = -np.matvec(
            invert_positive_definite(hessian), sums.gradient + penalty * trial
        )

        accepted = objective <= best_obj[active] * (1 + 1e-12)
        weights[active[accepted]], best_obj[active[accepted]] = (
            trial[accepted],
            objective[accepted],
        )
        steps[active] = np.where(accepted[:, None], newton_step, steps[active] / 2)
        active = active[np.abs(steps[active]).max(axis=1) > step_tolerance]
        if not active.size:
            return weights + steps
    raise RuntimeError(f"{active.size} logistic fits did not converge")


def log_loss(margins: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the first derivative, second derivative and value of ln(1 + exp(-margin)).

    Numerically stable: the results are finite for any margin.
    """
    dloss, d2loss = log_loss_derivatives(margins, _)
    return dloss, d2loss, np.maximum(-margins, 0) - np.log(np.abs(dloss + 0.5) + 0.5)


def log_loss_derivatives(margins: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
    centered_sigmoid = np.tanh(margins * 0.5) * 0.5
    return centered_sigmoid - 0.5, 0.25 - centered_sigmoid * centered_sigmoid
