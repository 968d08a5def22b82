"""Jobs that score and select features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number

from cohortml.operators.folds import FoldPlan, count_training_rows
from cohortml.operators.selection import (
    compute_binned_mutual_information,
    check_feature_count,
    candidate_feature_counts,
    rank_features,
    rank_vector_features,
)
from cohortml.plans.cohorts import read_training_features
from cohortml.plans.validation import CrossValidation
from cohortml.schema import FEATURES
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table


def mutual_information(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each feature's mutual information with the label using k-nearest neighbours."""
    with Output(spark, output, "mutual_information") as out:
        ranking_df = rank_features(read_training_features(spark, data_dir, out))
        return ranking_df.select("feature", "position", "patients", "score")


def mutual_information_binned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen features cheaply using the mutual information between binned values and the label."""
    with Output(spark, output, "mutual_information_binned") as out:
        return compute_binned_mutual_information(
            read_training_features(spark, data_dir, out)
        )


def select_k_best(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 7
) -> DataFrame:
    """Select the top k features by score; ``position`` is renumbered within the selection."""
    check_feature_count(k, len(FEATURES))
    with Output(spark, output, "select_k_best") as out:
        ranking_df = rank_features(read_training_features(spark, data_dir, out))
        selected_position = row_number().over(
            Window.partitionBy("repeat_no", "fold").orderBy("position")
        )
        top_k_df = ranking_df.filter(col("score_rank") <= k)
        return top_k_df.select(
            "score_rank", "feature", selected_position.alias("position"), "score"
        )


def select_k_best_wide(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Select the top k dimensions of labelled vectors, for any vector size and set of classes."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    ranking_df = rank_vector_features(
        embeddings_df, col("embedding"), key="vec_id", label="label"
    )
    top_k_df = ranking_df.filter(col("score_rank") <= k)
    return top_k_df.select("score_rank", col("position").alias("dimension"), "score")


def cv_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Rank the features within each CV split, using only that split's training rows."""
    with (
        Output(spark, output, "cv_feature_ranking") as out,
        CrossValidation(read_training_features(spark, data_dir, out), plan, out) as cv,
    ):
        train_counts_df = count_training_rows(cv.folded, plan)
        ranking_df = cv.rank_features().join(train_counts_df, ["repeat_no", "fold"])
        return ranking_df.select(
            "repeat_no", "fold", "feature", "train_rows", "score", "score_rank"
        )


def cv_selection_frequency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Measure selection stability by counting the splits that rank each feature in the top k."""
    k_col = explode(lit(list(candidate_feature_counts(len(FEATURES))))).alias("k")
    return (
        cv_feature_ranking(spark, data_dir, output, plan)
        .select(k_col, "feature", "score_rank")
        .groupBy("k", "feature")
        .agg(expr("int(count_if(score_rank <= k)) as splits_chosen"))
    )
