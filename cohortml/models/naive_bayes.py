"""Gaussian naive Bayes. A single grouped aggregation fits all splits and feature subsets."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import ClassVar

from pyspark.sql import DataFrame

from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.scaling import Moments
from cohortml.schema import CLASSES, FEATURES

# Fraction of a model's largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Gaussian naive Bayes model with a count, mean and smoothed variance per feature and class."""

    SCHEMA: ClassVar[str] = (
        "target int, feature string, patients bigint, prior double, mean double, variance double"
    )
    densities: dict[str, tuple[Moments, ...]]

    @classmethod
    def from_moments(cls, moments: Mapping[str, Sequence[Moments]]) -> "NaiveBayes":
        """Build a model from each feature's per-class moments, applying variance smoothing."""
        max_variance = max((neg + pos).variance or 0.0 for neg, pos in moments.values())
        epsilon = VARIANCE_SMOOTHING * max_variance

        def smooth_variance(raw: Moments) -> Moments:
            return replace(raw, variance=raw.variance + epsilon) if raw.count else raw

        return cls(
            {
                name: tuple(map(smooth_variance, stats))
                for name, stats in moments.items()
            }
        )

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "NaiveBayes":
        moments = {
            (row.feature, row.target): Moments(row.patients, row.mean, row.variance)
            for row in df.collect()
        }
        return cls(
            {
                name: tuple(moments[name, label] for label in CLASSES)
                for name in features
            }
        )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.densities)

    def rows(self) -> list[tuple]:
        total = sum(self._class_sizes())
        return [
            (
                label,
                name,
                density.count,
                density.count / total,
                density.mean,
                density.variance,
            )
            for label in CLASSES
            for name, class_moments in self.densities.items()
            if (density := class_moments[label]).count
        ]

    def parameters(self, columns: Sequence[str]) -> list[float]:
        """Return a constant term, then the mean and 1 / (2 * variance) per column and class.

        A variance can only be 0 if all features are constant, in which case the prediction
        depends on the class priors alone.
        """
        negative_count, positive_count = self._class_sizes()
        constant = math.log(positive_count / negative_count)
        terms = []
        for name in columns:
            negative, positive = self.densities.get(name, (Moments(), Moments()))
            if negative.variance and positive.variance:
                constant += math.log(negative.variance / positive.variance) / 2
                terms += [negative.mean, 0.5 / negative.variance]
                terms += [positive.mean, 0.5 / positive.variance]
            else:
                terms += [0.0] * 4
        return [constant, *terms]

    def outputs(
        self, columns: Sequence[str], parameters: Sequence[str]
    ) -> dict[str, str]:
        def distance_sql(name: str, mean: str, half_precision: str) -> str:
            return f"{half_precision} * ((`{name}` - {mean}) * (`{name}` - {mean}))"

        terms = [
            f"({distance_sql(name, *col_params[:2])} - {distance_sql(name, *col_params[2:])})"
            for name, col_params in zip(columns, batched(parameters[1:], 4))
        ]
        log_odds = " + ".join([parameters[0], *terms])
        return {"log_odds": log_odds, "prediction": f"int({log_odds} > 0)"}

    def _class_sizes(self) -> list[int]:
        return [density.count for density in self.densities[self.features[0]]]


def fit_naive_bayes(training: TrainingSet, fits: Sequence[FitSpec]) -> list[NaiveBayes]:
    """Fit one model per spec in ``fits``. Raises if any fit's training rows are missing a class."""
    training.require_both_classes(fits)
    profiles = {
        split: training.profiles(split) for split in {fit.split for fit in fits}
    }
    return [
        NaiveBayes.from_moments(
            {name: profiles[fit.split][name].classes for name in fit.features}
        )
        for fit in fits
    ]
