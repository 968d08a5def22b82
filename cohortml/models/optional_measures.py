"""Naive Bayes terms for measures that only some patients have.

The set of measures is not known in advance, so they stay in long format (``patient_no``,
``measure``, ``mean``) and are never pivoted into columns.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortml.models.naive_bayes import NaiveBayes
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.folds import ALL_ROWS
from cohortml.operators.joins import lookup
from cohortml.operators.scaling import Moments, moments_of
from cohortml.runtime import create_local_dataframe
from cohortml.schema import CLASSES, KEY, LABEL

_TERM_BYTES = 96


@dataclass(frozen=True)
class OptionalMeasures:
    """Per-class count, mean and variance of each measure, sorted by name in code point order."""

    SCHEMA: ClassVar[str] = (
        "measure string, target int, patients bigint, mean double, variance double"
    )
    densities: dict[str, tuple[Moments, ...]]

    @classmethod
    def from_table(cls, df: DataFrame) -> "OptionalMeasures":
        """Build from a DataFrame with ``SCHEMA``, keeping only measures present in both classes."""
        by_measure = defaultdict(list)
        for measure, _, *moments in sorted(df.collect()):
            by_measure[measure].append(Moments(*moments))
        valid_measures = [
            name for name, stats in by_measure.items() if len(stats) == len(CLASSES)
        ]
        return cls({name: tuple(by_measure[name]) for name in valid_measures})

    def rows(self) -> list[tuple]:
        return [
            (measure, label, density.count, density.mean, density.variance)
            for measure, class_moments in self.densities.items()
            for label, density in zip(CLASSES, class_moments)
        ]

    def evidence(self, means_df: DataFrame) -> DataFrame:
        """Aggregate the log-odds contribution of these measures per patient.

        Returns ``measures_used`` and the summed log odds, ``added``, for each patient with at
        least one of the measures.
        """
        terms = [
            (measure, _terms(*moments)) for measure, moments in self.densities.items()
        ]
        size_bytes = sum(
            len(measure.encode()) + _TERM_BYTES for measure in self.densities
        )
        terms_df = create_local_dataframe(
            means_df.sparkSession, terms, "measure string, terms array<double>"
        )
        negative, positive = (
            f"terms[{i + 1}] * pow(mean - terms[{i}], 2)" for i in (1, 3)
        )
        log_odds = f"terms[0] + {negative} - {positive}"
        return (
            lookup(means_df, terms_df, "measure", table_bytes=size_bytes)
            .groupBy(KEY)
            .agg(
                expr("int(count(*)) as measures_used"),
                expr(f"sum({log_odds}) as added"),
            )
        )


def fit_with_optional(
    features_df: DataFrame, means_df: DataFrame
) -> tuple[NaiveBayes, OptionalMeasures]:
    """Fit naive Bayes on the feature table and on each optional measure present in both classes.

    A measure's moments are computed over the patients who have it. Variance smoothing is applied
    jointly to the required features and the optional measures.
    """
    with TrainingSet(features_df) as training:
        training.require_both_classes([FitSpec()])
        required = {
            name: profile.classes
            for name, profile in training.profiles(ALL_ROWS).items()
        }
    grouped = means_df.join(features_df.select(KEY, LABEL), KEY).groupBy(
        "measure", LABEL
    )
    moments_df = grouped.agg(moments_of("mean")).select("measure", LABEL, "mean.*")
    optional = OptionalMeasures.from_table(moments_df).densities
    # Key the joint model by index, since a measure name may collide with a feature name.
    joint_model = NaiveBayes.from_moments(
        dict(enumerate([*required.values(), *optional.values()]))
    )
    smoothed = list(joint_model.densities.values())
    return (
        NaiveBayes(dict(zip(required, smoothed))),
        OptionalMeasures(dict(zip(optional, smoothed[len(required) :]))),
    )


def _terms(negative: Moments, positive: Moments) -> list[float]:
    """Return a constant term, then the mean and 1 / (2 * variance) of each class.

    Returns all zeros if either variance is 0, which only happens when all inputs are constant.
    """
    if not (negative.variance and positive.variance):
        return [0.0] * 5
    constant = math.log(negative.variance / positive.variance) / 2
    neg_terms, pos_terms = (
        [stats.mean, 0.5 / stats.variance] for stats in (negative, positive)
    )
    return [constant, *neg_terms, *pos_terms]
