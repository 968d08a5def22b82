"""Approximate thousands of gradient descent updates from gradients computed at a few anchor points.

Array sizes depend on the models, not on the training data. The first axis indexes the fits.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Number of runs the updates between two anchors are split into; each run uses one linearization.
_RUNS_PER_SEGMENT = 8

# Estimated weights are clipped to this magnitude so that diverging estimates cannot overflow.
DIVERGENCE_LIMIT = 1e100


class Anchors(NamedTuple):
    """Estimated weights after ``times`` updates, with the exact update and its Jacobian at each."""

    times: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    jacobians: np.ndarray


class ReplayResult(NamedTuple):
    """The weights at the requested iterations, and each fit's final weights and update count."""

    visited: np.ndarray
    ends: np.ndarray
    updates: np.ndarray


def replay_descent(
    anchors: Anchors, output_iters: np.ndarray, step_tolerance: float
) -> ReplayResult:
    """Replay gradient descent from zero weights, recording the weights at ``output_iters``.

    Each fit ends at the last anchor, or at its first step with a norm below ``step_tolerance``.
    """
    weights, last_step, final_weights = np.zeros((3, *anchors.weights[:, 0].shape))
    history = {0: weights}
    num_updates = np.zeros(len(weights), int)

    for segment_idx, (seg_start, seg_end) in enumerate(pairwise(anchors.times)):
        segment = _Segment(anchors, segment_idx)
        boundaries = np.linspace(seg_start, seg_end, _RUNS_PER_SEGMENT + 1).astype(int)
        for start, stop in pairwise(
            np.union1d(boundaries, output_iters.clip(seg_start, seg_end))
        ):
            midpoint = weights + (stop - start - 1) / 2 * last_step
            steps = _sum_linear_updates(
                *segment.linearize(midpoint, weights), stop - start
            )
            converged = np.vecdot(steps, steps) < step_tolerance**2
            for fit_idx in np.flatnonzero(converged.any(axis=1) & (num_updates == 0)):
                num_steps = converged[fit_idx].argmax() + 1
                final_weights[fit_idx] = weights[fit_idx] + steps[
                    fit_idx, :num_steps
                ].sum(axis=0)
                num_updates[fit_idx] = start + num_steps
            history[stop] = weights = weights + np.ones(stop - start) @ steps
            last_step = steps[:, -1]

    final_weights[num_updates == 0] = weights[num_updates == 0]
    num_updates[num_updates == 0] = anchors.times[-1]
    return ReplayResult(
        np.stack([history[i] for i in output_iters], axis=1), final_weights, num_updates
    )


def apply_linearized_updates(
    estimates: np.ndarray, steps: np.ndarray, jacobians: np.ndarray, count: int
) -> np.ndarray:
    """Return the first estimate followed by the weights after each of ``count`` updates.

    Each update is linearized around its own estimate. Updates past the last estimate reuse it.
    """
    history = [estimates[:, 0]]
    for i in np.minimum(np.arange(count), estimates.shape[1] - 1):
        step = steps[:, i] + np.matvec(jacobians[:, i], history[-1] - estimates[:, i])
        history.append(np.clip(history[-1] + step, -DIVERGENCE_LIMIT, DIVERGENCE_LIMIT))
    return np.stack(history, axis=1)


class _Segment:
    """Interpolates the update between two anchors: cubic along their chord, linear across it."""

    def __init__(self, anchors: Anchors, index: int):
        weights, steps, jacobians = (
            array[:, index : index + 2] for array in anchors[1:]
        )
        self.origin = weights[:, 0]
        self.chord = weights[:, 1] - weights[:, 0]
        self.step = steps[:, 0]
        self.rise = steps[:, 1] - steps[:, 0]
        self.jacobian = jacobians[:, 0]
        self.turn = jacobians[:, 1] - jacobians[:, 0]
        self.bends = np.matvec(jacobians, self.chord[:, None]) - self.rise[:, None]
        self.squared_length = np.maximum(np.vecdot(self.chord, self.chord), 1e-200)

    def linearize(
        self, ref_point: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the update at ``weights`` and its Jacobian.

        Linearizes around the point on the chord that is closest to ``ref_point``.
        """
        projection = (
            np.vecdot(ref_point - self.origin, self.chord) / self.squared_length
        )
        t = projection.clip(0, 1)[:, None]
        cubic_term = (1 - t) * ((1 - t) * self.bends[:, 0] - t * self.bends[:, 1])
        jacobian = self.jacobian + t[..., None] * self.turn
        linear_correction = np.matvec(jacobian, weights - self.origin - t * self.chord)
        return self.step + t * (self.rise + cubic_term) + linear_correction, jacobian


def _sum_linear_updates(
    first_step: np.ndarray, jacobian: np.ndarray, count: int
) -> np.ndarray:
    """Return ``count`` updates, each (I + Jacobian) times the previous, using repeated squaring."""
    steps = np.empty((len(first_step), count, first_step.shape[-1]))
    steps[:, 0] = first_step
    num_filled = 1
    power = np.ascontiguousarray(jacobian.mT) + np.eye(first_step.shape[-1])
    while num_filled < count:
        batch_size = min(num_filled, count - num_filled)
        np.matmul(
            steps[:, :batch_size],
            power,
            out=steps[:, num_filled : num_filled + batch_size],
        )
        num_filled += batch_size
        if num_filled < count:
            power = power @ power
    return steps
