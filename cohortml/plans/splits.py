"""Jobs that split the training cohort for cross-validation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortml.operators.folds import (
    FoldPlan,
    Split,
    fold_assignment,
    with_stable_folds,
    with_stratified_folds,
)
from cohortml.plans.cohorts import read_training_features
from cohortml.runtime import checkpoint, run_concurrently
from cohortml.schema import FEATURES, KEY, LABEL
from cohortml.sources.output import Output


def with_split_columns(df: DataFrame, plan: FoldPlan, split: Split) -> DataFrame:
    """Add ``folds`` for repeats up to and including the split's, plus its ``held_out`` flag."""
    if split not in plan.splits:
        raise ValueError(f"{plan} has no {split}")
    folds_df = checkpoint(
        with_stratified_folds(df, replace(plan, repeats=split.repeat_no + 1))
    )
    return folds_df.withColumn("held_out", split.held_out())


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Deterministically assign the training patients to stratified folds and write the result."""
    with Output(spark, output, "stratified_folds") as out:
        folds_df = with_stratified_folds(
            read_training_features(spark, data_dir, out), plan
        )
        return out.write("folds", fold_assignment(folds_df))


def stable_folds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Assign patients to roughly balanced folds; assignments do not change as the cohort grows."""
    with Output(spark, output, "stable_folds") as out:
        features_df = read_training_features(spark, data_dir, out)
        return fold_assignment(with_stable_folds(features_df, plan))


def fold_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
    repeat_no: int = 0,
    fold: int = 0,
) -> DataFrame:
    """Write the training and held-out rows of one CV split as separate tables."""
    with Output(spark, output, "fold_split") as out:
        features_df = read_training_features(spark, data_dir, out)
        flagged_df = with_split_columns(features_df, plan, Split(repeat_no, fold))
        split_df = flagged_df.select(KEY, "held_out", *FEATURES, LABEL)
        train_df, held_out_df = run_concurrently(
            spark,
            lambda: out.write("training_rows", split_df.filter("not held_out")),
            lambda: out.write("held_out_rows", split_df.filter("held_out")),
        )
        return train_df.unionByName(held_out_df)
