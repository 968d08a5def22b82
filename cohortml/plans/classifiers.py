"""Jobs that fit naive Bayes, linear SVM and decision tree classifiers on all ten features."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortml.models.ensemble import (
    NAIVE_BAYES,
    SVM,
    TREE,
    VOTE,
    VOTERS,
    fit_classifiers,
    fit_on_all_rows,
    with_majority_vote,
)
from cohortml.models.scoring import Model, add_model_predictions, model_table, predict
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.models.tree import fit_trees
from cohortml.operators.folds import FoldPlan, Split
from cohortml.operators.metrics import measure
from cohortml.plans.cohorts import (
    build_joint_features,
    read_joint_features,
    read_training_features,
    build_training_features,
)
from cohortml.plans.inputs import FileInputs, read_cohort
from cohortml.plans.splits import with_split_columns
from cohortml.schema import CLASSES, FEATURES, KEY, LABEL, TRAIN
from cohortml.sources.output import Output


def naive_bayes_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write Gaussian naive Bayes: priors, and a mean and variance per class and feature."""
    with Output(spark, output, "naive_bayes_fit") as out:
        return _fit_model_table(NAIVE_BAYES, data_dir, out)


def linear_svm_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write a linear soft-margin SVM with C = 1."""
    with Output(spark, output, "linear_svm_fit") as out:
        return _fit_model_table(SVM, data_dir, out).drop("mean", "scale")


def decision_tree_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write a depth-2 decision tree using an exhaustive threshold search."""
    with Output(spark, output, "decision_tree_fit") as out:
        return _fit_model_table(TREE, data_dir, out)


def decision_tree_binned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 0.009,
) -> DataFrame:
    """Fit the tree in fewer passes, with each split's impurity within ``tolerance`` of the best."""
    with (
        Output(spark, output, "decision_tree_binned") as out,
        TrainingSet(read_training_features(spark, data_dir, out)) as training_set,
    ):
        (tree,) = fit_trees(training_set, [FitSpec()], tolerance=tolerance)
        return out.write(f"models/{TREE}", model_table(spark, tree))


def naive_bayes_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the roster with naive Bayes, returning predictions and the log odds of class 1."""
    with Output(spark, output, "naive_bayes_predict") as out:
        return _predict_roster(NAIVE_BAYES, "log_odds", data_dir, out)


def linear_svm_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the roster with the linear SVM, returning predictions and margins."""
    with Output(spark, output, "linear_svm_predict") as out:
        return _predict_roster(SVM, "margin", data_dir, out)


def decision_tree_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the roster with the decision tree, returning predictions and leaf node IDs."""
    with Output(spark, output, "decision_tree_predict") as out:
        return _predict_roster(TREE, "leaf", data_dir, out)


def majority_vote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the roster by majority vote of the three classifiers, including each model's vote."""
    with Output(spark, output, "majority_vote") as out:
        joint = read_joint_features(spark, data_dir, out)
        predictions_df = add_model_predictions(
            joint.score, _fit_and_write(joint.train, VOTERS, out)
        )
        return joint.per_entry(with_majority_vote(predictions_df), *VOTERS, VOTE)


def prediction_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the naive Bayes predictions to the result file and return its contents."""
    with Output(spark, output, "prediction_sink") as out:
        predictions_df = _predict_roster(NAIVE_BAYES, "log_odds", data_dir, out)
        return out.write_result(predictions_df.withColumnRenamed("prediction", LABEL))


def classification_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute training-set metrics for naive Bayes and the decision tree."""
    with Output(spark, output, "classification_metrics") as out:
        features_df = read_training_features(spark, data_dir, out)
        models = _fit_and_write(features_df, (NAIVE_BAYES, TREE), out)
        return measure(add_model_predictions(features_df, models), list(models))


def metrics_by_comorbidity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute naive Bayes metrics per comorbidity category to find underperforming subgroups."""
    with Output(spark, output, "metrics_by_comorbidity") as out:
        cohort = read_cohort(spark, data_dir, TRAIN)
        features_df = build_training_features(cohort, out)
        predictions_df = add_model_predictions(
            features_df, _fit_and_write(features_df, [NAIVE_BAYES], out)
        )
        metrics_df = measure(
            predictions_df, [NAIVE_BAYES], by=["comorbidity_code"]
        ).drop("model")
        return cohort.encoder().comorbidities().join(metrics_df, "comorbidity_code")


def external_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate naive Bayes and the decision tree on a labelled cohort loaded from workbooks."""
    with Output(spark, output, "external_validation") as out:
        external = FileInputs.from_archive(spark, data_dir, with_rosters=False).cohort(
            TRAIN, out
        )
        joint = build_joint_features(
            read_cohort(spark, data_dir, TRAIN), external, external.info, out
        )
        models = _fit_and_write(joint.train, (NAIVE_BAYES, TREE), out)
        labels_df = external.info.filter(col(LABEL).isin(*CLASSES)).select(KEY, LABEL)
        return measure(
            add_model_predictions(joint.score.join(labels_df, KEY), models),
            list(models),
        )


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
    repeat_no: int = 0,
    fold: int = 0,
) -> DataFrame:
    """Train the classifiers on one split and return predictions, null for non-holdout rows."""
    split = Split(repeat_no, fold)
    model_names = (*VOTERS, VOTE)
    with Output(spark, output, "holdout_predictions") as out:
        split_df = with_split_columns(
            read_training_features(spark, data_dir, out), plan, split
        )
        with TrainingSet(split_df) as training_set:
            fitted_models = fit_classifiers(training_set, [FitSpec(FEATURES, split)])
        models = {name: model for name, (model,) in fitted_models.items()}
        write_models(models, out)
        predictions_df = with_majority_vote(add_model_predictions(split_df, models))
        out.write_in_background(
            "held_out_metrics", measure(predictions_df.filter("held_out"), model_names)
        )
        prediction_exprs = [
            f"if(held_out, {name}, null) as {name}" for name in model_names
        ]
        return predictions_df.selectExpr(KEY, LABEL, "held_out", *prediction_exprs)


def write_models(
    models: Mapping[str, Model], out: Output, folder: str = "models"
) -> None:
    for name, model in models.items():
        out.write_in_background(f"{folder}/{name}", model_table(out.spark, model))


def _fit_and_write(
    features_df: DataFrame, model_names: Collection[str], out: Output
) -> dict[str, Model]:
    models = fit_on_all_rows(features_df, model_names)
    write_models(models, out)
    return models


def _fit_model_table(model_name: str, data_dir: str, out: Output) -> DataFrame:
    features_df = read_training_features(out.spark, data_dir, out)
    return model_table(
        out.spark, _fit_and_write(features_df, [model_name], out)[model_name]
    )


def _predict_roster(
    model_name: str, detail_col: str, data_dir: str, out: Output
) -> DataFrame:
    joint = read_joint_features(out.spark, data_dir, out)
    model = _fit_and_write(joint.train, [model_name], out)[model_name]
    return joint.per_entry(predict(joint.score, model), detail_col, "prediction")
