"""Linear models and single-pass aggregation of their losses, gradients and Hessians."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import ClassVar, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from cohortml.models.training import Block, FitSpec, TrainingSet

INTERCEPT = "intercept"

# Rows and weight vectors per matrix product, sized so that a tile fits in the CPU cache.
_TILE_ROWS = 512
_TILE_TRIALS = 48

# Takes a tile of margins y * w.x, with y in {-1, 1}, and a column of one hyperparameter per weight
# vector. Returns tiles of the first derivative, the second derivative, and any values to be summed.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier that predicts 1 for a positive margin. ``weights[0]`` is the intercept.

    Each weight applies to (value - mean) / scale; an unscaled feature has mean 0 and scale 1.
    """

    SCHEMA: ClassVar[str] = (
        "position int, feature string, weight double, mean double, scale double"
    )
    features: tuple[str, ...]
    weights: tuple[float, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        terms = sorted(
            df.select("position", "feature", "weight", "mean", "scale").collect()
        )
        _, features, weights, means, scales = zip(*terms)
        return cls(features[1:], weights, means[1:], scales[1:])

    def rows(self) -> list[tuple]:
        intercept = (INTERCEPT, self.weights[0], 0.0, 1.0)
        feature_terms = zip(self.features, self.weights[1:], self.means, self.scales)
        return [
            (position, *term)
            for position, term in enumerate([intercept, *feature_terms])
        ]

    def parameters(self, columns: Sequence[str]) -> list[float]:
        coefs = np.divide(self.weights[1:], self.scales)
        coef_by_feature = dict(zip(self.features, coefs.tolist()))
        intercept = float(self.weights[0] - coefs @ self.means)
        return [intercept, *[coef_by_feature.get(name, 0.0) for name in columns]]

    def outputs(
        self, columns: Sequence[str], parameters: Sequence[str]
    ) -> dict[str, str]:
        terms = [
            f"{weight} * `{name}`" for name, weight in zip(columns, parameters[1:])
        ]
        margin = " + ".join([parameters[0], *terms])
        return {"margin": margin, "prediction": f"int({margin} > 0)"}


class LossAggregates(NamedTuple):
    """Sums over the training rows. The leading axes match those of the evaluated weights."""

    gradient: np.ndarray
    hessian: np.ndarray
    values: np.ndarray


class LinearFits:
    """A batch of linear fits that share one training set.

    Each fit standardizes the ``scaled`` features using its own training rows. All weight vectors
    share one layout: the intercept, then every feature of the training set. A feature that a fit
    does not use has no effect on its loss, gradient or Hessian.
    """

    def __init__(
        self,
        training: TrainingSet,
        fits: Sequence[FitSpec],
        scaled: Collection[str] = (),
    ):
        training.prepare()
        self.training = training
        self.fits = fits
        self.width = len(training.features) + 1
        self.row_counts = np.array(
            [sum(training.class_sizes(fit.split)) for fit in fits], float
        )
        if not self.row_counts.all():
            raise ValueError("There are no training rows")

        profiles = {
            split: training.profiles(split) for split in {fit.split for fit in fits}
        }
        self.means = np.zeros((len(fits), self.width))
        self.scales = np.ones((len(fits), self.width))
        self.mean_squared_lengths = np.ones(len(fits))
        feature_mask = np.zeros((len(fits), self.width))
        for fit_idx, fit in enumerate(fits):
            feature_mask[fit_idx, self.places(fit_idx)] = 1
            for name, weight_idx in zip(fit.features, self.places(fit_idx)[1:]):
                moments = profiles[fit.split][name].overall
                mean, scale = (
                    (moments.mean, moments.scale) if name in scaled else (0, 1)
                )
                self.means[fit_idx, weight_idx], self.scales[fit_idx, weight_idx] = (
                    mean,
                    scale,
                )
                mean_square = moments.variance + (moments.mean - mean) ** 2
                self.mean_squared_lengths[fit_idx] += mean_square / scale**2

        # Tasks center the features once for all fits; a per-fit change of basis maps each fit's
        # weights into that shared space.
        ref_profiles = profiles[fits[0].split]
        self._centre = np.array(
            [0, *[profile.overall.mean for profile in ref_profiles.values()]]
        )
        self._bases = np.eye(self.width) * (feature_mask / self.scales)[:, None]
        self._bases[:, 0] += (self._centre - self.means) * feature_mask / self.scales
        self._splits = np.array([fit.split for fit in fits])

    def pilots(self, hyperparams: Sequence | None = None) -> np.ndarray:
        """Return each fit's pilot: the index of the first fit with its features and hyperparameter.

        Splits share most of their rows, so their optima are close. Trainers run the early, large
        steps on the pilots only, then warm-start all other fits from the result.
        """
        first_by_key = {}
        keys = zip([fit.features for fit in self.fits], hyperparams or repeat(None))
        return np.array(
            [first_by_key.setdefault(key, fit_idx) for fit_idx, key in enumerate(keys)]
        )

    def places(self, fit_idx: int) -> list[int]:
        """Return the weight vector indices of the intercept and the given fit's features."""
        return [
            0,
            *[
                1 + self.training.features.index(name)
                for name in self.fits[fit_idx].features
            ],
        ]

    def model_fields(self, fit_idx: int, weights: np.ndarray) -> tuple:
        """Return the ``LinearModel`` constructor arguments for a fit and its weight vector."""
        idx = self.places(fit_idx)
        arrays = (
            weights[idx],
            self.means[fit_idx, idx[1:]],
            self.scales[fit_idx, idx[1:]],
        )
        return (
            self.fits[fit_idx].features,
            *[tuple(array.tolist()) for array in arrays],
        )

    def evaluate(
        self,
        loss: Loss,
        fit_indices: np.ndarray,
        weights: np.ndarray,
        hyperparams: np.ndarray | float = 0,
        with_hessian: bool = True,
    ) -> LossAggregates:
        """Aggregate ``loss`` and its derivatives in one pass over the training rows.

        ``weights[i]`` holds one or more weight vectors for fit ``fit_indices[i]``, and
        ``hyperparams`` gives the loss one scalar per fit. With ``with_hessian=False`` the pass is
        cheaper and the returned Hessians are zero.
        """
        bases = self._bases[fit_indices][:, None]
        trials = np.matvec(bases, weights.reshape(len(fit_indices), -1, self.width))
        trials_per_fit = trials.shape[1]
        rows, columns = np.triu_indices(self.width if with_hessian else 0)
        task = _LossPass(
            loss,
            centre=self._centre[1:],
            trials=trials.reshape(-1, self.width),
            splits=self._splits[fit_indices].repeat(trials_per_fit, axis=0),
            settings=np.broadcast_to(hyperparams, len(fit_indices)).repeat(
                trials_per_fit
            ),
            pairs=(rows, columns),
        )
        sums = self.training.summarize(task.sum_block).reshape(
            len(fit_indices), trials_per_fit, -1
        )

        gradient, upper_tri, values = np.split(
            sums, [self.width, self.width + len(rows)], axis=-1
        )
        hessian = np.zeros((*trials.shape, self.width))
        hessian[..., rows, columns] = hessian[..., columns, rows] = upper_tri
        return LossAggregates(
            np.matvec(bases.mT, gradient).reshape(weights.shape),
            (bases.mT @ hessian @ bases).reshape(*weights.shape, self.width),
            values.reshape(*weights.shape[:-1], values.shape[-1]),
        )


def invert_positive_definite(matrices: np.ndarray) -> np.ndarray:
    """Invert positive definite matrices, using diagonal scaling to handle badly scaled rows."""
    scale = np.sqrt(np.abs(np.linalg.diagonal(matrices)))
    outer = scale[..., :, None] * scale[..., None, :]
    return np.linalg.inv(matrices / outer + 1e-13 * np.eye(scale.shape[-1])) / outer


class _LossPass(NamedTuple):
    """Task inputs: trial weight vectors, their splits and hyperparameters, and Hessian indices."""

    loss: Loss
    centre: np.ndarray
    trials: np.ndarray
    splits: np.ndarray
    settings: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]

    def sum_block(self, block: Block) -> np.ndarray:
        """Sum the gradient, the Hessian entries at ``pairs`` and the loss values for each trial."""
        tiles = _tile_slices(len(block.labels), _TILE_ROWS)
        return sum(
            self._sum_rows(Block(*[array[..., tile] for array in block]))
            for tile in tiles
        )

    def _sum_rows(self, block: Block) -> np.ndarray:
        signs = 2.0 * block.labels - 1
        design = np.vstack([signs, (block.values - self.centre[:, None]) * signs])
        products = np.ascontiguousarray(
            (design[self.pairs[0]] * design[self.pairs[1]]).T
        )
        sums = []
        for tile in _tile_slices(len(self.trials), _TILE_TRIALS):
            repeat_nos, held_out_folds = self.splits[tile].T
            train_mask = (block.folds[repeat_nos] != held_out_folds[:, None]).astype(
                float
            )
            margins = self.trials[tile] @ design
            dloss, d2loss, *values = self.loss(margins, self.settings[tile, None])
            gradient = (dloss * train_mask) @ design.T
            hessian = (d2loss * train_mask) @ products
            totals = [np.vecdot(value, train_mask) for value in values]
            sums.append(np.column_stack([gradient, hessian, *totals]))
        return np.concatenate(sums, axis=None)


def _tile_slices(length: int, tile_size: int) -> list[slice]:
    return [slice(start, start + tile_size) for start in range(0, length, tile_size)]
