"""Logistic regression by full-batch gradient descent.

The descent runs up to 5,001 updates and often stops before convergence, so the result depends on
the optimization trajectory and no other solver reproduces it. One pass over the data per update
would be far too slow. Because the trajectory is smooth, a single pass can instead evaluate the
exact gradient and Hessian at a few anchor points along an estimate of it. All updates are then
replayed using gradients interpolated between the anchors, which improves the estimate. Anchors are
added until the final weights converge, which takes about eight passes.

Non-smooth trajectories, whose updates overshoot or whose replay does not converge, fall back to
exact stepping (``marched``). Each pass evaluates predicted weights for the next updates and accepts
those accurate to within rounding error, always at least one. Exact stepping therefore reproduces
plain gradient descent, but can be slow.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from itertools import islice
from typing import ClassVar, NamedTuple

import numpy as np

from cohortml.models.linear import LinearFits, invert_positive_definite
from cohortml.models.logistic import LogisticModel, log_loss, log_loss_derivatives
from cohortml.models.replay import (
    DIVERGENCE_LIMIT,
    Anchors,
    apply_linearized_updates,
    replay_descent,
)
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.sources.folders import Journal

# Weight growth coefficient applied in every update; regularization adds its penalty to it.
WEIGHT_GROWTH = 0.75

# Limits the size of each pass's aggregated result. Remaining fits are deferred to a later pass.
ANCHORS_PER_PASS = 16_384

# The first passes only approximate the trajectory, so they need few anchors.
_COARSE_PASSES = 4
_COARSE_SEGMENTS = 4

# Fall back to exact stepping if the replay has not converged after this many passes.
_REPLAY_PASSES = 10

_MARCHING_PASSES_PER_SAVE = 50

# Jacobian eigenvalue thresholds below which updates overshoot, or oscillate with growing amplitude.
_OVERSHOOTING, _OSCILLATING = -1, -2

# Exact stepping tolerance relative to the weights, comparable to the error from summation order.
_ROUNDING_ERROR = 1e-15


@dataclass(frozen=True)
class Descent:
    """Gradient descent settings. From w = 0, apply w -= learning_rate * (gradient - c * w) / rows.

    c is ``WEIGHT_GROWTH``, plus ``penalty`` if ``regularization`` is 1. With this sign the term
    grows the weights; use ``fit_l2`` to shrink them. The descent stops after the first update whose
    norm is below ``shortest_step``, or after ``max_updates``.

    If the learning rate is too large for a feature, such as an unscaled age, the updates oscillate
    indefinitely. The fit then needs thousands of passes, and its result is sensitive to rounding in
    every sum. ``stepwise`` disables prediction and runs one pass per update.
    """

    learning_rate: float = 0.1
    regularization: int = 0
    penalty: float = 1.0
    shortest_step: float = 1e-7
    max_updates: int = 5001
    stepwise: bool = False

    def __post_init__(self):
        if self.regularization not in (0, 1):
            raise ValueError(
                f"regularization must be 0 or 1, not {self.regularization}"
            )
        if not 0 <= self.penalty < math.inf:
            raise ValueError(
                f"penalty must be finite and not negative, not {self.penalty}"
            )
        if not 0 < self.learning_rate < math.inf or self.max_updates < 1:
            raise ValueError("learning_rate and max_updates must be positive")

    @property
    def growth(self) -> float:
        return WEIGHT_GROWTH + self.regularization * self.penalty


@dataclass(frozen=True)
class DescentModel(LogisticModel):
    """A logistic model that also records its update count and whether damping was applied."""

    SCHEMA: ClassVar[str] = f"{LogisticModel.SCHEMA}, updates int, damped boolean"
    updates: int
    damped: bool

    def rows(self) -> list[tuple]:
        return [(*row, self.updates, self.damped) for row in super().rows()]


class DescentState(NamedTuple):
    """The state after one update, with one entry per fit."""

    weights: np.ndarray
    step_length: np.ndarray
    mean_loss: np.ndarray


@dataclass(frozen=True)
class _Trajectory:
    """One fit's progress: its weights after ``updates`` steps and, if replayed, at each anchor."""

    end: list[float]
    marched: bool = False
    damping: list[list[float]] | None = None
    passes: int = 0
    anchors: list[list[float]] | None = None
    updates: int = 0
    settled: bool = False


def fit_by_descent(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    descent: Descent = Descent(),
    scaled: Collection[str] = (),
    progress_folder: str | None = None,
    accuracy: float = 1e-6,
    damp: Collection[str] = (),
) -> list[DescentModel]:
    """Compute each fit's final gradient descent weights, each to within about ``accuracy``.

    If a fit has a feature in ``damp`` and oscillates from the start, its updates are damped in the
    directions that overshoot. This yields a different model than plain descent, flagged ``damped``.

    If ``progress_folder`` is set, progress is checkpointed there and a rerun resumes from it.
    """
    problems = LinearFits(training, fits, scaled)
    settings = (descent, accuracy, sorted(damp))
    journal = progress_folder and _journal(progress_folder, problems, settings)
    if journal and journal.last():
        trajectories = [_Trajectory(**state) for state in journal.last()]
    else:
        trajectories = _init_trajectories(problems, descent, damp)

    while pending := {
        fit_idx: traj for fit_idx, traj in enumerate(trajectories) if not traj.settled
    }:
        if to_replay := {
            fit_idx: traj for fit_idx, traj in pending.items() if not traj.marched
        }:
            updated = _run_replay_pass(problems, descent, to_replay, accuracy)
        else:
            updated = _advance_exact(problems, descent, pending)
        trajectories = [
            updated.get(fit_idx, traj) for fit_idx, traj in enumerate(trajectories)
        ]
        if journal:
            journal.append([asdict(traj) for traj in trajectories])

    return [
        DescentModel(
            *problems.model_fields(fit_idx, np.array(traj.end)),
            traj.updates,
            bool(traj.damping),
        )
        for fit_idx, traj in enumerate(trajectories)
    ]


def run_first_updates(
    training: TrainingSet,
    configs: Sequence[Descent],
    count: int,
    scaled: Collection[str] = (),
) -> list[DescentState]:
    """Run the first ``count`` updates of each config in shared passes, on all rows and features."""
    problems = LinearFits(training, [FitSpec(training.features)] * len(configs), scaled)
    return list(islice(_iterate_updates(problems, configs), count))


def _init_trajectories(
    problems: LinearFits, descent: Descent, damp: Collection[str]
) -> list[_Trajectory]:
    """Choose each fit's strategy from its Jacobian at zero, where the loss curvature is highest."""
    initial = _Trajectory([0.0] * problems.width, marched=descent.stepwise)
    trajectories = dict.fromkeys(range(len(problems.fits)), initial)
    # Curvature is at most a quarter of the mean squared row norm, so the pass can often be skipped.
    eigenvalue_lower_bound = (
        -descent.learning_rate * problems.mean_squared_lengths.max() / 4
    )
    if not descent.stepwise and eigenvalue_lower_bound < _OVERSHOOTING:
        _, jacobians = _evaluate_steps(
            problems,
            descent,
            trajectories,
            np.zeros((len(trajectories), 1, problems.width)),
        )
        for fit_idx, (jacobian,) in enumerate(jacobians):
            min_eigenvalue = np.linalg.eigvalsh(jacobian)[0]
            if min_eigenvalue < _OSCILLATING and set(damp) & set(
                problems.fits[fit_idx].features
            ):
                damping = invert_positive_definite(np.eye(problems.width) - jacobian)
                trajectories[fit_idx] = replace(initial, damping=damping.tolist())
            elif min_eigenvalue < _OVERSHOOTING:
                trajectories[fit_idx] = replace(initial, marched=True)
    return list(trajectories.values())


def _evaluate_steps(
    problems: LinearFits,
    descent: Descent,
    trajectories: dict[int, _Trajectory],
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the update and its Jacobian at several weight vectors per trajectory, in one pass."""
    fit_indices = np.array(list(trajectories))
    identity = np.eye(problems.width)
    sums = problems.evaluate(log_loss_derivatives, fit_indices, weights)
    damping = np.array([[traj.damping or identity] for traj in trajectories.values()])
    rate = (
        damping
        * descent.learning_rate
        / problems.row_counts[fit_indices, None, None, None]
    )
    steps = np.matvec(rate, descent.growth * weights - sums.gradient)
    return steps, rate @ (descent.growth * identity - sums.hessian)


def _advance_exact(
    problems: LinearFits, descent: Descent, trajectories: dict[int, _Trajectory]
) -> dict[int, _Trajectory]:
    """Run a bounded number of exact passes, adapting the lookahead to the updates accepted."""
    predictions, lookahead = {
        fit_idx: np.array([traj.end]) for fit_idx, traj in trajectories.items()
    }, 1
    for _ in range(_MARCHING_PASSES_PER_SAVE):
        active = {
            fit_idx: traj for fit_idx, traj in trajectories.items() if not traj.settled
        }
        if not active:
            break
        predicted = np.array([predictions[fit_idx][:lookahead] for fit_idx in active])
        iterates = apply_linearized_updates(
            predicted,
            *_evaluate_steps(problems, descent, active, predicted),
            count=3 * lookahead,
        )
        # The sigmoid's second derivative is below 0.1, which bounds the linearization error.
        error_coeff = (
            0.05
            * descent.learning_rate
            * problems.mean_squared_lengths[list(active)] ** 1.5
        )
        errors = error_coeff[:, None] * np.square(
            iterates[:, :lookahead] - predicted
        ).sum(axis=2)
        tolerance = _ROUNDING_ERROR * np.abs(predicted[:, :1]).max(axis=2, initial=1)
        accepted_counts = np.cumprod(errors <= tolerance, axis=1).sum(axis=1)
        for (fit_idx, traj), weights, count in zip(
            active.items(), iterates, accepted_counts
        ):
            trajectories[fit_idx] = _apply_updates(traj, weights[: count + 1], descent)
            predictions[fit_idx] = weights[count:]
        if not descent.stepwise:
            lookahead = int(
                np.clip(6 * accepted_counts.mean(), 0.9 * lookahead, 2 * lookahead)
            )
            lookahead = max(
                1, min(lookahead, ANCHORS_PER_PASS // len(active), descent.max_updates)
            )
    return trajectories


def _apply_updates(
    path: _Trajectory, weights: np.ndarray, descent: Descent
) -> _Trajectory:
    """Advance the trajectory through consecutive ``weights`` until a stopping criterion is met."""
    if not np.abs(weights).max() < DIVERGENCE_LIMIT:
        raise FloatingPointError(
            "The weights overflow; lower the learning rate or the penalty"
        )
    should_stop = (
        np.linalg.norm(np.diff(weights, axis=0), axis=1) < descent.shortest_step
    )
    should_stop[descent.max_updates - path.updates - 1 :] = True
    count = int(should_stop.argmax()) + 1 if should_stop.any() else len(should_stop)
    end = weights[count].tolist()
    updates = path.updates + count
    return replace(path, end=end, updates=updates, settled=bool(should_stop.any()))


def _iterate_updates(
    problems: LinearFits, configs: Sequence[Descent]
) -> Iterator[DescentState]:
    rate, growth = np.array(
        [(config.learning_rate, config.growth) for config in configs]
    ).T[..., None]
    fit_indices = np.arange(len(configs))
    weights = np.zeros((len(configs), problems.width))
    sums = problems.evaluate(log_loss, fit_indices, weights, with_hessian=False)
    while True:
        step = rate * (sums.gradient - growth * weights) / problems.row_counts[:, None]
        weights = weights - step
        sums = problems.evaluate(log_loss, fit_indices, weights, with_hessian=False)
        yield DescentState(
            weights,
            np.linalg.norm(step, axis=1),
            sums.values[:, 0] / problems.row_counts,
        )


def _journal(folder: str, problems: LinearFits, settings: tuple) -> Journal:
    """Open a checkpoint journal keyed by a hash of settings and data, to isolate unrelated runs."""
    profiles = problems.training.profiles(problems.fits[0].split)
    moments = [
        astuple(class_stats)
        for profile in profiles.values()
        for class_stats in profile.classes
    ]
    stats = np.concatenate(
        [np.array(moments, float), problems.means, problems.scales], axis=None
    )
    # Keep only the leading digits, since the trailing ones depend on summation order.
    fingerprint = [f"{value:z.6g}" for value in stats.round(9)]
    run_key = repr((list(problems.fits), settings, fingerprint))
    digest = hashlib.sha256(run_key.encode()).hexdigest()[:16]
    return Journal(problems.training.rows.sparkSession, f"{folder}/{digest}")


def _anchor_times(descent: Descent, passes: int) -> np.ndarray:
    """Return the update indices of a pass's anchors, denser early where the trajectory curves."""
    segments = _COARSE_SEGMENTS * 2 ** max(0, passes - _COARSE_PASSES) if passes else 1
    if segments >= descent.max_updates:
        return np.arange(descent.max_updates + 1)
    offset = min(descent.max_updates, 0.5 / descent.learning_rate)
    times = np.geomspace(offset, offset + descent.max_updates, segments + 1) - offset
    return np.unique(np.rint(times).astype(int))


def _run_replay_pass(
    problems: LinearFits,
    descent: Descent,
    pending: dict[int, _Trajectory],
    accuracy: float,
) -> dict[int, _Trajectory]:
    """Refine the trajectories with the fewest completed passes, up to the per-pass anchor limit."""
    passes = min(traj.passes for traj in pending.values())
    # In the coarse passes, fits with the same features share one representative's estimate.
    groups = defaultdict(list)
    for fit_idx, traj in pending.items():
        if traj.passes == passes:
            group_key = problems.fits[fit_idx].features, bool(traj.damping)
            groups[group_key if passes < _COARSE_PASSES else fit_idx].append(fit_idx)
    max_groups = max(1, ANCHORS_PER_PASS // len(_anchor_times(descent, passes)))
    groups = list(groups.values())[:max_groups]
    estimates = _refine_trajectories(
        problems,
        descent,
        {first_idx: pending[first_idx] for first_idx, *_ in groups},
        accuracy,
    )
    return {
        fit_idx: replace(pending[fit_idx], passes=passes + 1, **estimate)
        for group, estimate in zip(groups, estimates)
        for fit_idx in group
    }


def _refine_trajectories(
    problems: LinearFits,
    descent: Descent,
    trajectories: dict[int, _Trajectory],
    accuracy: float,
) -> list[dict]:
    """Evaluate the anchors of trajectories with the same pass count, then replay each descent."""
    passes = next(iter(trajectories.values())).passes
    times = _anchor_times(descent, passes)
    next_times = _anchor_times(descent, passes + 1)
    anchors = np.array(
        [traj.anchors or [traj.end] * len(times) for traj in trajectories.values()]
    )
    evaluated = Anchors(
        times, anchors, *_evaluate_steps(problems, descent, trajectories, anchors)
    )
    estimates = []
    for traj, *results in zip(
        trajectories.values(),
        *replay_descent(evaluated, next_times, descent.shortest_step),
    ):
        estimate = dict(
            zip(("anchors", "end", "updates"), (result.tolist() for result in results))
        )
        # Doubling the anchors cuts the error at least 4x, leaving at most a third of the change.
        error = np.abs(np.subtract(estimate["end"], traj.end)).max() / 3
        if passes > _COARSE_PASSES and error <= accuracy:
            estimate["settled"] = True
        elif passes + 1 == _REPLAY_PASSES or not np.isfinite(estimate["anchors"]).all():
            estimate = {
                "marched": True,
                "anchors": None,
                "end": [0.0] * problems.width,
                "updates": 0,
            }
        estimates.append(estimate)
    return estimates
