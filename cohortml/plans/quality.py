"""Data quality jobs that profile the inputs and report exclusions from training or scoring."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit

from cohortml.functions.cleaning import finite_or_null, first_matching_condition
from cohortml.operators.features import defect_conditions
from cohortml.operators.profiling import (
    profile_columns,
    estimate_category_counts,
    quantile_edges,
)
from cohortml.operators.readings import aggregate_reading_means
from cohortml.plans.cohorts import read_training_features
from cohortml.plans.inputs import Cohort, read_cohort
from cohortml.schema import FEATURES, KEY, SCORE, TEXT_COLUMNS, TRAIN, VITALS
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table

INPUT_TABLES = ("train_info", "train_tpr", "score_info", "score_tpr", "roster")

# Features that can be null. Missing text is its own category, so codes and flags are never null.
_REQUIRED_COLUMNS = ("gender", "age", *VITALS)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values in every input column; fail on a schema mismatch."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name))
        for name in INPUT_TABLES
    }
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in profiles.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality (dictionary size) of each text column, per cohort and combined."""
    info_by_cohort = {
        cohort: read_table(spark, data_dir, f"{cohort}_info")
        for cohort in (TRAIN, SCORE)
    }
    return estimate_category_counts(info_by_cohort, TEXT_COLUMNS, together="both")


def approx_split_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bins: int = 32,
    rank_error: float = 5e-4,
) -> DataFrame:
    """Compute approximate quantiles of every feature, as candidate thresholds and bin edges."""
    with Output(spark, output, "approx_split_candidates") as out:
        features_df = read_training_features(spark, data_dir, out)
        return quantile_edges(features_df, FEATURES, bins, rank_error)


def rejected_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients excluded from training, each with the first matching rejection reason."""
    rejection_conditions = {
        "no_info": isnull("has_info"),
        "no_readings": isnull("readings"),
        **defect_conditions(_REQUIRED_COLUMNS, labelled=True),
    }
    patients_df = _patients(read_cohort(spark, data_dir, TRAIN), how="full")
    reasons_df = patients_df.select(
        KEY, first_matching_condition(rejection_conditions).alias("reason"), "readings"
    )
    return reasons_df.filter("reason is not null").fillna({"readings": 0})


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each roster patient can be scored and, if not, the reason."""
    status_conditions = {
        "no_number": isnull(KEY),
        "no_info": isnull("has_info"),
        "no_readings": isnull("readings"),
        "incomplete": first_matching_condition(
            defect_conditions(_REQUIRED_COLUMNS, labelled=False)
        ).isNotNull(),
        "ok": lit(True),
    }
    entry_counts_df = (
        read_table(spark, data_dir, "roster")
        .groupBy(KEY)
        .agg(count("*").alias("entries"))
    )
    patients_df = _patients(read_cohort(spark, data_dir, SCORE), how="left")
    return entry_counts_df.join(patients_df, KEY, "left").select(
        KEY, "entries", first_matching_condition(status_conditions).alias("status")
    )


def _patients(cohort: Cohort, how: str) -> DataFrame:
    info_df = cohort.info.withColumns(
        {"age": finite_or_null("age"), "has_info": lit(True)}
    )
    return info_df.join(aggregate_reading_means(cohort.readings), KEY, how)
