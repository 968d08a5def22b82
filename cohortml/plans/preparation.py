"""Feature engineering jobs for attributes and readings, as individual steps and end to end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortml.functions.cleaning import fill_empty, presence_flag
from cohortml.operators.encoding import FLAG_COLUMNS, AttributeEncoder, Dictionaries
from cohortml.operators.features import (
    Roster,
    validate_feature_names,
    select_features,
    union_train_score,
    split_train_score,
)
from cohortml.operators.joins import lookup
from cohortml.operators.readings import aggregate_reading_means
from cohortml.operators.scaling import Scaler
from cohortml.plans.cohorts import read_joint_features, read_training_features
from cohortml.runtime import checkpoint, run_concurrently
from cohortml.schema import (
    ENCODED_ATTRIBUTES,
    FEATURES,
    KEY,
    LABEL,
    SCORE,
    TEXT_COLUMNS,
    TRAIN,
    VITALS,
)
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and empty strings in the training cohort with the placeholder 0."""
    info_df = read_table(spark, data_dir, "train_info")
    return info_df.select(
        KEY, *[fill_empty(column).alias(column) for column in TEXT_COLUMNS]
    )


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-empty antibiotics and bacteria values per patient, independently of other rows."""
    info_df = read_table(spark, data_dir, "train_info")
    return info_df.select(
        KEY, *[presence_flag(column).alias(f"{column}_flag") for column in FLAG_COLUMNS]
    )


def ordinal_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write the dictionaries that map each training category to a dense ordinal code."""
    with Output(spark, output, "ordinal_encode") as out:
        dictionaries = Dictionaries.fit(
            read_table(spark, data_dir, "train_info"), TEXT_COLUMNS
        )
        return out.write("dictionaries", dictionaries.table)


def encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring cohort with the training dictionaries only, flagging unseen categories."""
    encoder = AttributeEncoder.fit(read_table(spark, data_dir, "train_info"))
    encoded_df = encoder.apply(read_table(spark, data_dir, "score_info"))
    return encoded_df.select(KEY, *ENCODED_ATTRIBUTES, "unseen")


def roster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join roster entries to patient attributes, dropping unmatched entries."""
    info_df = read_table(spark, data_dir, "score_info")
    return lookup(read_table(spark, data_dir, "roster"), info_df, KEY).select(
        *info_df.columns, LABEL
    )


def stack_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the attributes of training patients and roster entries, tagged by origin."""
    entries_df = roster_join(spark, data_dir).drop(LABEL)
    return union_train_score(read_table(spark, data_dir, "train_info"), entries_df)


def prepare_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical training attributes as a comorbidity code and two flags."""
    info_df = read_table(spark, data_dir, "train_info")
    return (
        AttributeEncoder.fit(info_df)
        .apply(info_df)
        .select(KEY, *ENCODED_ATTRIBUTES, LABEL)
    )


def prepare_attributes_joint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode training and roster attributes with a shared dictionary and write them separately."""
    with Output(spark, output, "prepare_attributes_joint") as out:
        roster = Roster(read_table(spark, data_dir, "roster"))
        roster_info_df = checkpoint(
            roster.listed(read_table(spark, data_dir, "score_info"))
        )
        combined_df = union_train_score(
            read_table(spark, data_dir, "train_info"), roster_info_df
        )
        encoded_df = AttributeEncoder.fit(combined_df).apply(combined_df)
        train_df, score_df = split_train_score(
            encoded_df.select("origin", KEY, *ENCODED_ATTRIBUTES, LABEL)
        )
        return _write_cohorts_separately(
            train_df, roster.per_entry(score_df), out, "attributes"
        )


def patient_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the training readings to the mean of each vital sign per patient."""
    return aggregate_reading_means(read_table(spark, data_dir, "train_tpr"))


def scaler_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write the scaler: the mean and variance of each vital across patients."""
    with Output(spark, output, "scaler_moments") as out:
        scaler = Scaler.fit(patient_means(spark, data_dir), VITALS)
        return out.write("moments", scaler.to_table(spark))


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each training patient's mean vitals to z-scores."""
    means_df, scaler = _training_means(spark, data_dir)
    return scaler.apply(means_df)


def prepare_readings_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the mean vitals of both cohorts with the scaler fitted on the training cohort."""
    train_means_df, scaler = _training_means(spark, data_dir)
    score_means_df = aggregate_reading_means(
        read_table(spark, data_dir, "score_tpr")
    ).drop("readings")
    return scaler.apply(union_train_score(train_means_df, score_means_df))


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the labelled training table: encoded attributes and standardized vitals."""
    with Output(spark, output, "feature_table") as out:
        return out.write("features", read_training_features(spark, data_dir, out))


def joint_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write matching feature tables for the training cohort and the roster."""
    with Output(spark, output, "joint_feature_table") as out:
        joint = read_joint_features(spark, data_dir, out)
        return _write_cohorts_separately(
            joint.train, joint.per_entry(joint.score, *FEATURES), out, "features"
        )


def scaled_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scaled: Sequence[str] = FEATURES,
) -> DataFrame:
    """Standardize both cohorts' features with training statistics to stabilize gradient descent."""
    validate_feature_names(scaled)
    with Output(spark, output, "scaled_feature_table") as out:
        joint = read_joint_features(spark, data_dir, out)
        combined_df = union_train_score(
            joint.train, joint.per_entry(joint.score, *FEATURES)
        )
        return Scaler.fit(joint.train, scaled).apply(combined_df)


def project_selected(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = ("bacteria_flag", "t", "p", "r", "nbps"),
) -> DataFrame:
    """Select the key, the given features and the label from the feature table."""
    validate_feature_names(features)
    with Output(spark, output, "project_selected") as out:
        return select_features(read_training_features(spark, data_dir, out), features)


def _training_means(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scaler]:
    means_df = checkpoint(patient_means(spark, data_dir).drop("readings"))
    return means_df, Scaler.fit(means_df, VITALS)


def _write_cohorts_separately(
    train_df: DataFrame, score_df: DataFrame, out: Output, suffix: str
) -> DataFrame:
    written_dfs = run_concurrently(
        out.spark,
        lambda: out.write(f"{TRAIN}_{suffix}", train_df),
        lambda: out.write(f"{SCORE}_{suffix}", score_df),
    )
    return union_train_score(*written_dfs)
