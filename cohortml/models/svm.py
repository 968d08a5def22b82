"""Linear soft-margin support vector machines, trained as a batch in about ten passes.

The hinge loss max(0, u) is smoothed to (u + sqrt(u^2 + h^2)) / 2 and minimized by Newton's method.
The smoothing width h is reduced until the duality gap of the unsmoothed objective is negligible.
See Chapelle, "Training a Support Vector Machine in the Primal" (2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

from cohortml.models.linear import LinearFits, LinearModel, invert_positive_definite
from cohortml.models.training import FitSpec, TrainingSet

# Regularization parameter C: the weight of the hinge loss relative to the L2 penalty.
COST = 1.0

# Approximate relative tolerance between the final objective and its minimum.
TOLERANCE = 2e-4

# Initial smoothing width and the factor applied each time it is reduced.
_INITIAL_SMOOTHING_WIDTH = 0.5
_SMOOTHING_DECAY = 0.25

# Line search step sizes evaluated together in each pass, relative to the current maximum step.
_STEP_SIZES = np.array([1.0, 0.4])
_MAX_PASSES = 500


@dataclass(frozen=True)
class SupportVectorMachine(LinearModel):
    """A linear SVM and its final objective value on the training rows."""

    SCHEMA: ClassVar[str] = f"{LinearModel.SCHEMA}, objective double"
    objective: float

    def rows(self) -> list[tuple]:
        return [(*row, self.objective) for row in super().rows()]


class _ObjectiveState(NamedTuple):
    """The objective evaluated at ``weights``. ``smoothed`` and its derivatives use ``width``."""

    weights: np.ndarray
    width: np.ndarray
    objective: np.ndarray
    gap: np.ndarray
    smoothed: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def fit_svms(
    training: TrainingSet, fits: Sequence[FitSpec], cost: float = COST
) -> list[SupportVectorMachine]:
    """For each fit, minimize ||w||^2 / 2 + cost * sum(hinge loss) on the features as given.

    The intercept is not penalized. Raises if any fit's training rows are missing a class.
    """
    if not cost > 0:
        raise ValueError(f"The cost must be positive, not {cost}")

    # Optimize on standardized features and rescale the penalty so that the optimum is unchanged.
    problems = LinearFits(training, fits, scaled=training.features)
    training.require_both_classes(fits)
    penalties = 1 / (cost * problems.scales**2)
    penalties[:, 0] = 0

    # Pilots only provide a warm start, so their tolerance can be as loose as the variation between
    # the splits' optima.
    pilots, pilot_idx = np.unique(problems.pilots(), return_inverse=True)
    weights = _init_least_squares(problems, penalties, pilots)
    widths = np.full(len(pilots), _INITIAL_SMOOTHING_WIDTH)
    if len(pilots) < len(fits):
        tolerance = max(TOLERANCE / 2, problems.width / problems.row_counts.min())
        weights, widths, *_ = _minimize(
            problems, penalties, pilots, weights, widths, tolerance
        )
    all_indices = np.arange(len(fits))
    result = _minimize(
        problems,
        penalties,
        all_indices,
        weights[pilot_idx],
        widths[pilot_idx],
        TOLERANCE,
    )

    models = []
    for fit_idx, fit in enumerate(fits):
        scaled_model = LinearModel(
            *problems.model_fields(fit_idx, result.weights[fit_idx])
        )
        weights = tuple(scaled_model.parameters(fit.features))
        dim = len(fit.features)
        objective = cost * float(result.objective[fit_idx])
        models.append(
            SupportVectorMachine(
                fit.features, weights, (0.0,) * dim, (1.0,) * dim, objective
            )
        )
    return models


def _minimize(
    problems: LinearFits,
    penalties: np.ndarray,
    fit_indices: np.ndarray,
    weights: np.ndarray,
    widths: np.ndarray,
    tolerance: float,
) -> _ObjectiveState:
    """Take Newton steps until both the Newton decrement and the duality gap are within tolerance.

    ``decrement`` estimates the remaining improvement at the current smoothing width, and ``gap``
    measures the error due to smoothing. The width is reduced whenever the gap dominates. A
    rejected step reduces ``max_step`` for the next pass.
    """
    trials = _evaluate_objective(
        problems, penalties, fit_indices, weights[:, None], widths
    )
    state = _ObjectiveState(*[field[:, 0].copy() for field in trials])
    max_step = np.ones(len(fit_indices))

    for _ in range(_MAX_PASSES):
        direction = -np.matvec(invert_positive_definite(state.hessian), state.gradient)
        decrement = -np.vecdot(direction, state.gradient)
        gap_converged = state.gap <= tolerance * state.objective
        active = np.flatnonzero(
            ~(gap_converged & (decrement <= tolerance * state.objective / 20))
        )
        if not active.size:
            return state

        reduce_width = (~gap_converged & (decrement < state.gap / 2))[active]
        max_step[active[reduce_width]] = 1
        step_sizes = np.outer(max_step[active], _STEP_SIZES)
        weights = (
            state.weights[active, None]
            + step_sizes[..., None] * direction[active, None]
        )
        width = state.width[active] * np.where(reduce_width, _SMOOTHING_DECAY, 1)
        trials = _evaluate_objective(
            problems, penalties, fit_indices[active], weights, width
        )

        best = (np.arange(active.size), trials.smoothed.argmin(axis=1))
        accepted = reduce_width | (trials.smoothed[best] < state.smoothed[active])
        for field, candidates in zip(state, trials):
            field[active[accepted]] = candidates[best][accepted]
        max_step[active] = np.where(
            accepted, np.minimum(1, 4 * step_sizes[best]), step_sizes[:, -1] / 3
        )
    raise RuntimeError(f"{active.size} support vector machines did not converge")


def _init_least_squares(
    problems: LinearFits, penalties: np.ndarray, fit_indices: np.ndarray
) -> np.ndarray:
    """Return initial weights: a ridge regression on the labels, doubled to increase the margins."""
    sums = problems.evaluate(
        _squared_loss, fit_indices, np.zeros_like(penalties[fit_indices])
    )
    ridge = penalties[fit_indices, :, None] * np.eye(problems.width)
    return -2 * np.matvec(invert_positive_definite(sums.hessian + ridge), sums.gradient)


def _evaluate_objective(
    problems: LinearFits,
    penalties: np.ndarray,
    fit_indices: np.ndarray,
    weights: np.ndarray,
    width: np.ndarray,
) -> _ObjectiveState:
    sums = problems.evaluate(_smoothed_hinge, fit_indices, weights, width)
    smoothed, hinge, dual = np.moveaxis(sums.values, -1, 0)
    penalty = penalties[fit_indices, None]
    l2_term = (penalty * weights**2).sum(axis=-1) / 2
    return _ObjectiveState(
        weights,
        np.broadcast_to(width[:, None], l2_term.shape),
        objective=hinge + l2_term,
        gap=hinge - dual,
        smoothed=smoothed + l2_term,
        gradient=sums.gradient + penalty * weights,
        hessian=sums.hessian + penalty[..., None] * np.eye(problems.width),
    )


def _squared_loss(margins: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
    return margins - 1, np.ones_like(margins)


def _smoothed_hinge(margins: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return both derivatives, the smoothed hinge, the exact hinge and its dual lower bound."""
    slack = 1 - margins
    squared = slack * slack + width * width
    root = np.sqrt(squared)
    smoothed = (slack + root) / 2
    multiplier = smoothed / root
    d2loss = (width * width / 2) / (squared * root)
    return -multiplier, d2loss, smoothed, np.maximum(slack, 0), multiplier * slack
