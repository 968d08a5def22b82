"""Classifier workflow: compare models by cross-validation, then score the roster."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, when

from cohortml.models.ensemble import (
    NAIVE_BAYES,
    TREE,
    VOTE,
    VOTERS,
    fit_classifiers,
    fit_on_all_rows,
    with_majority_vote,
)
from cohortml.models.naive_bayes import fit_naive_bayes
from cohortml.models.scoring import Sweep, add_model_predictions
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.folds import FoldPlan, fold_assignment, with_stratified_folds
from cohortml.operators.metrics import CONFUSION_CELLS, measure
from cohortml.operators.selection import select_top_features
from cohortml.plans.classifiers import write_models
from cohortml.plans.cohorts import (
    JointFeatures,
    build_joint_features,
    load_joint_features,
    publish,
    read_training_features,
    build_training_features,
)
from cohortml.plans.inputs import (
    SCORE_MODE,
    VALIDATE_MODE,
    FileInputs,
    Inputs,
    TableInputs,
    check_workflow_settings,
)
from cohortml.plans.validation import (
    CrossValidation,
    fits_by_feature_count,
    rank_in_splits,
)
from cohortml.runtime import run_concurrently, spread
from cohortml.schema import FEATURES, KEY, LABEL, SCORE, TRAIN
from cohortml.sources.output import Output
from cohortml.sources.store import TableStore, TableSpec
from cohortml.sources.tables import table_fingerprint

# Default number of top-ranked features that naive Bayes uses to score the roster.
SCORING_FEATURE_COUNT = 7

_SPLIT_RESULTS_TABLE = TableSpec(
    "repeat_no int, fold int, k int, features string, "
    "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, f1 double",
    combine=lambda results_df: results_df.dropDuplicates(["repeat_no", "fold", "k"]),
)


def run_classifiers(
    inputs: Inputs,
    mode: int = VALIDATE_MODE,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
    k: int = SCORING_FEATURE_COUNT,
) -> DataFrame:
    """Compare classifiers (mode 0) or score the roster with naive Bayes on k features (mode 1)."""
    check_workflow_settings(inputs, mode, k)
    with Output(inputs.spark, output, "classifiers") as out:
        if mode == VALIDATE_MODE:
            return compare(
                build_training_features(inputs.cohort(TRAIN, out), out), plan, out
            )
        predictions_df, features = _predict_roster(
            load_joint_features(inputs, out), NAIVE_BAYES, k, out
        )
        return publish(predictions_df, out, features=features)


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Cross-validate the three classifiers and their majority vote for each feature count."""
    return run_classifiers(TableInputs(spark, data_dir), VALIDATE_MODE, output, plan)


def score_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = SCORING_FEATURE_COUNT,
) -> DataFrame:
    """Train naive Bayes on the top k features, score the roster and write the result file."""
    return run_classifiers(TableInputs(spark, data_dir), SCORE_MODE, output, k=k)


def validate_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Compare the classifiers using the archived training workbooks as input."""
    inputs = FileInputs.from_archive(spark, data_dir, with_rosters=False)
    return run_classifiers(inputs, VALIDATE_MODE, output, plan)


def score_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = SCORING_FEATURE_COUNT,
) -> DataFrame:
    """Score the roster with naive Bayes using the archived workbooks and roster files as input."""
    inputs = FileInputs.from_archive(spark, data_dir, with_rosters=True)
    return run_classifiers(inputs, SCORE_MODE, output, k=k)


def select_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Refit the classifier and feature count with the best validation F1, and score the roster.

    Ties are broken by fewest features, then alphabetically by model name.
    """
    inputs = TableInputs(spark, data_dir)
    with Output(spark, output, "select_and_score") as out:
        train_cohort = inputs.cohort(TRAIN, out)
        features_df = build_training_features(train_cohort, out)
        comparison_df, joint_features = run_concurrently(
            spark,
            lambda: compare(features_df, plan, out),
            lambda: build_joint_features(
                train_cohort, inputs.cohort(SCORE, out), inputs.roster(out), out
            ),
        )
        best = comparison_df.orderBy(desc("f1"), "k", "model").first()
        predictions_df, features = _predict_roster(
            joint_features, best.model, best.k, out
        )
        return publish(
            predictions_df, out, model=best.model, k=best.k, features=features
        )


def cv_out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Return out-of-fold predictions for every patient in each repeat."""
    with (
        Output(spark, output, "cv_out_of_fold_predictions") as out,
        CrossValidation(read_training_features(spark, data_dir, out), plan, out) as cv,
    ):
        sweep = Sweep.over_feature_counts(
            [FitSpec(FEATURES, split) for split in plan.splits]
        )
        models = fit_classifiers(cv.training, sweep.fits, (NAIVE_BAYES, TREE))
        predictions_df = cv.label_held_out(sweep, models)
        return predictions_df.select(KEY, "repeat_no", "fold", LABEL, *models)


def cv_split_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
    fits_per_merge: int = 225,
) -> DataFrame:
    """Cross-validate naive Bayes and persist the metrics for each split and feature count.

    The job is resumable: a rerun with the same output reuses the stored cohort, folds and rankings
    to keep results consistent, and computes only the missing results. It fails if the plan or any
    input file has changed.
    """
    with Output(spark, output, "cv_split_metrics") as out:
        fingerprints = [
            table_fingerprint(spark, data_dir, name)
            for name in ("train_info", "train_tpr")
        ]
        out.claim(f"{plan} on {' and '.join(fingerprints)} in {data_dir}")
        features_df = out.write_once(
            "folded_features",
            lambda: with_stratified_folds(
                read_training_features(spark, data_dir, out), plan
            ),
        )
        ranking_df, _ = run_concurrently(
            spark,
            lambda: out.write_once(
                "rankings", lambda: rank_in_splits(features_df, plan)
            ),
            lambda: out.write_once("folds", lambda: fold_assignment(features_df)),
        )
        store = TableStore(spark, out.path("sweep"), {"results": _SPLIT_RESULTS_TABLE})
        completed_keys = set(
            store.read("results").select("repeat_no", "fold", "k").collect()
        )
        fits = fits_by_feature_count(ranking_df)
        pending_fits = [
            fit for fit in fits if (*fit.split, len(fit.features)) not in completed_keys
        ]

        with TrainingSet(features_df) as training_set:
            for batch in batched(pending_fits, fits_per_merge):
                results_df = _naive_bayes_results(
                    training_set, Sweep.over_feature_counts(list(batch))
                )
                store.merge(f"from {batch[0]}", {"results": results_df})
        return store.read("results")


def compare(features_df: DataFrame, plan: FoldPlan, out: Output) -> DataFrame:
    """Cross-validate all classifiers, then write and return their validation curves."""
    with CrossValidation(features_df, plan, out) as cv:
        sweep = cv.sweep_feature_counts()
        models = fit_classifiers(cv.training, sweep.fits)
        predictions_df = with_majority_vote(cv.label_held_out(sweep, models))
        curves_df = cv.curves(sweep, predictions_df, (*VOTERS, VOTE))
    confusion_cols = {
        cell: when(col("model") != VOTE, col(cell)) for cell in CONFUSION_CELLS
    }
    return out.write("comparison", curves_df.withColumns(confusion_cols))


def _predict_roster(
    joint_features: JointFeatures, name: str, k: int, out: Output
) -> tuple[DataFrame, str]:
    """Return roster predictions from a classifier or the majority vote, and the k features used."""
    features = select_top_features(joint_features.train, k)
    models = fit_on_all_rows(
        joint_features.train, VOTERS if name == VOTE else [name], features
    )
    write_models(models, out, "scoring_models")
    predictions_df = add_model_predictions(joint_features.score, models)
    if name == VOTE:
        predictions_df = with_majority_vote(predictions_df)
    roster_df = joint_features.per_entry(
        predictions_df.withColumnRenamed(name, "prediction"), "prediction"
    )
    return roster_df, ",".join(features)


def _naive_bayes_results(training_set: TrainingSet, sweep: Sweep) -> DataFrame:
    models = {NAIVE_BAYES: fit_naive_bayes(training_set, sweep.fits)}
    predictions_df = sweep.label_held_out(spread(training_set.rows), models)
    metrics_df = measure(predictions_df, [NAIVE_BAYES], sweep.keys)
    selections_df = broadcast(sweep.selection_table(training_set.rows.sparkSession))
    return selections_df.join(metrics_df.drop("model"), list(sweep.keys))
