"""Join patient attributes with mean vitals and identify the rows that are valid model input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from cohortml.functions.cleaning import first_matching_condition
from cohortml.operators.joins import key_counts, lookup
from cohortml.runtime import checkpoint, compute_once
from cohortml.schema import (
    CLASSES,
    ENCODED_ATTRIBUTES,
    FEATURES,
    KEY,
    LABEL,
    SCORE,
    TRAIN,
)


def union_train_score(train: DataFrame, score: DataFrame) -> DataFrame:
    """Union the training and scoring DataFrames by name, tagging each row with its ``origin``."""
    train, score = (
        df.select(lit(origin).alias("origin"), "*")
        for origin, df in ((TRAIN, train), (SCORE, score))
    )
    return train.unionByName(score, allowMissingColumns=True)


def split_train_score(combined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined DataFrame into training and scoring rows by ``origin``."""
    train, score = (
        combined_df.filter(col("origin") == origin) for origin in (TRAIN, SCORE)
    )
    return train.drop("origin"), score.drop("origin")


class Roster:
    """Prediction requests. Key counts are computed once and reused by both joins."""

    def __init__(self, entries_df: DataFrame):
        self._entries = entries_df.select(KEY)
        self._counts = compute_once(lambda: checkpoint(key_counts(self._entries, KEY)))

    def listed(self, patients: DataFrame) -> DataFrame:
        """Filter to the patients on the roster, without duplicating rows for repeated entries."""
        return patients.join(self._counts(), KEY, "left_semi")

    def per_entry(self, patients: DataFrame) -> DataFrame:
        """Return each patient's row once per matching roster entry.

        Jobs call this last, so a patient with duplicate entries is prepared and scored only once.
        """
        return lookup(self._entries, patients, KEY, counts=self._counts())


def defect_conditions(features: Sequence[str], labelled: bool) -> dict[str, Column]:
    """Map each column to the condition that makes a row invalid as model input."""
    conditions = {name: isnull(name) for name in features}
    if labelled:
        conditions[LABEL] = isnull(LABEL) | ~col(LABEL).isin(*CLASSES)
    return conditions


def assemble_features(
    attributes: DataFrame, means: DataFrame, labelled: bool
) -> DataFrame:
    """Left-join attributes with mean vitals to build one feature row per patient.

    The result has the key, the features, the label if ``labelled``, and ``defect``. Every measure
    in ``means`` becomes a feature. ``defect`` names the first missing or invalid column, and is
    null for valid rows.
    """
    features = (*ENCODED_ATTRIBUTES, *feature_names(means))
    return attributes.join(means, KEY, "left").select(
        KEY,
        *features,
        *([LABEL] if labelled else []),
        first_matching_condition(defect_conditions(features, labelled)).alias("defect"),
    )


def feature_names(df: DataFrame) -> tuple[str, ...]:
    """Return all column names except the key, label and folds."""
    return tuple(name for name in df.columns if name not in (KEY, LABEL, "folds"))


def filter_valid_rows(assembled_df: DataFrame) -> DataFrame:
    return assembled_df.filter("defect is null").drop("defect")


def filter_invalid_rows(assembled_df: DataFrame) -> DataFrame:
    return assembled_df.filter("defect is not null")


def select_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the key, the given features in order, and the label."""
    validate_feature_names(features, feature_names(df))
    return df.select(KEY, *features, LABEL)


def validate_feature_names(
    names: Sequence[str], allowed: Sequence[str] = FEATURES
) -> None:
    """Raise ``ValueError`` on duplicate names or non-feature names, such as the key or label."""
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"{name!r} is not a feature; choose from {', '.join(allowed)}"
            )
    if len(set(names)) < len(names):
        raise ValueError(f"A feature is listed twice in {', '.join(names)}")
