"""Shared preprocessing for the modelling jobs: builds feature tables from raw cohorts.

Encoders and scalers are fitted on the full inputs, before any patient is filtered out. Nothing is
imputed: patients with a missing feature or an invalid label are written to the job's quarantine.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortml.operators.encoding import AttributeEncoder
from cohortml.operators.features import (
    Roster,
    assemble_features,
    filter_invalid_rows,
    union_train_score,
    filter_valid_rows,
)
from cohortml.plans.inputs import Cohort, Inputs, TableInputs, read_cohort
from cohortml.runtime import checkpoint, run_concurrently, compute_once
from cohortml.schema import KEY, LABEL, SCORE, TRAIN
from cohortml.sources.output import Output


class JointFeatures(NamedTuple):
    """Training and scoring feature tables. ``score`` has one row per valid roster patient."""

    train: DataFrame
    score: DataFrame
    roster: Roster

    def per_entry(self, scored_df: DataFrame, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of scored patients, with one row per roster entry."""
        return self.roster.per_entry(scored_df.select(KEY, *columns))


def build_training_features(cohort: Cohort, out: Output) -> DataFrame:
    """Build a cohort's labelled feature table, using an encoder and scaler fitted on it."""

    def build_unscaled_features() -> DataFrame:
        encoded_df = cohort.encoder().apply(cohort.info)
        return quarantine_invalid_rows(
            assemble_features(encoded_df, cohort.means(), labelled=True),
            out,
            "patients",
        )

    unscaled_df, scaler = run_concurrently(
        out.spark, build_unscaled_features, cohort.scaler
    )
    return scaler.apply(unscaled_df)


def build_joint_features(
    train_cohort: Cohort, score_cohort: Cohort, roster_df: DataFrame, out: Output
) -> JointFeatures:
    """Build features for both cohorts with a shared encoder and the training cohort's scaler.

    The encoder is fitted only on the training patients and the patients on the roster.
    """
    roster = Roster(roster_df)
    get_roster_info = compute_once(lambda: checkpoint(roster.listed(score_cohort.info)))
    get_encoder = compute_once(
        lambda: AttributeEncoder.fit(
            union_train_score(train_cohort.info, get_roster_info())
        )
    )

    def build_unscaled_features(
        cohort: Cohort, info_df: DataFrame, origin: str
    ) -> DataFrame:
        assembled_df = assemble_features(
            get_encoder().apply(info_df), cohort.means(), labelled=origin == TRAIN
        )
        return quarantine_invalid_rows(assembled_df, out, f"{origin}_patients")

    # The last two actions aggregate both cohorts' readings while the encoder is being fitted.
    train_df, score_df, scaler, _ = run_concurrently(
        out.spark,
        lambda: build_unscaled_features(train_cohort, train_cohort.info, TRAIN),
        lambda: build_unscaled_features(score_cohort, get_roster_info(), SCORE),
        train_cohort.scaler,
        score_cohort.means,
    )
    return JointFeatures(scaler.apply(train_df), scaler.apply(score_df), roster)


def load_joint_features(inputs: Inputs, out: Output) -> JointFeatures:
    """Read both cohorts and the roster from ``inputs`` and build their joint features."""
    train_cohort, score_cohort, roster_df = run_concurrently(
        out.spark,
        lambda: inputs.cohort(TRAIN, out),
        lambda: inputs.cohort(SCORE, out),
        lambda: inputs.roster(out),
    )
    return build_joint_features(train_cohort, score_cohort, roster_df, out)


def read_training_features(
    spark: SparkSession, data_dir: str, out: Output
) -> DataFrame:
    return build_training_features(read_cohort(spark, data_dir, TRAIN), out)


def read_joint_features(
    spark: SparkSession, data_dir: str, out: Output
) -> JointFeatures:
    return load_joint_features(TableInputs(spark, data_dir), out)


def quarantine_invalid_rows(
    assembled_df: DataFrame, out: Output, table_name: str
) -> DataFrame:
    """Return the valid rows and quarantine the rest, recording the column that failed validation."""
    assembled_df = checkpoint(assembled_df)
    out.write_in_background(
        f"quarantine/{table_name}", filter_invalid_rows(assembled_df)
    )
    return filter_valid_rows(assembled_df)


def publish(predictions_df: DataFrame, out: Output, **constants) -> DataFrame:
    """Write the predictions table and result file, renaming ``prediction`` to the label column."""
    labelled_df = predictions_df.withColumnRenamed("prediction", LABEL)
    annotated_df = labelled_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    written_df = out.write("predictions", annotated_df)
    out.write_result(written_df)
    return written_df
