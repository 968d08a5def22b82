"""Logistic regression workflow: cross-validation, penalty tuning and roster scoring.

Age and the comorbidity code are not scaled here. With either feature, gradient descent oscillates
for thousands of iterations and the result depends on floating-point rounding. Each job's ``damp``
lists the features whose oscillating fits are damped instead; the model tables flag those fits.
With ``damp=()`` every fit uses plain, undamped gradient descent.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    desc,
    expr,
    row_number,
    size,
    struct,
    when,
)

from cohortml.models.descent import Descent, fit_by_descent
from cohortml.models.logistic import LogisticModel, fit_l2
from cohortml.models.scoring import Sweep, model_table, predict
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.folds import FoldPlan
from cohortml.operators.selection import check_feature_count, select_top_features
from cohortml.plans.cohorts import (
    load_joint_features,
    publish,
    read_joint_features,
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
from cohortml.plans.logistic import PENALTIES, fit_gradient_descent
from cohortml.plans.validation import CrossValidation
from cohortml.schema import FEATURES, TRAIN
from cohortml.sources.output import Output

LOGISTIC = "logistic"

# Default number of top-ranked features used to score the roster.
SCORING_FEATURES = 5

# Without scaling, these features are far too large for the default learning rate.
UNSTABLE_FEATURES = ("age", "comorbidity_code")

# Cross-validation averages hundreds of fits, so this much error per weight is acceptable.
_VALIDATION_TOLERANCE = 1e-4

_COHORT_COLUMNS = ("k", "splits", "patients", "positives")


class _ValidationResult(NamedTuple):
    curves: DataFrame
    weights: DataFrame


def run_logistic(
    inputs: Inputs,
    mode: int = VALIDATE_MODE,
    output: str | None = None,
    descent: Descent = Descent(),
    plan: FoldPlan = FoldPlan(),
    k: int = SCORING_FEATURES,
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Cross-validate the model (mode 0), or fit it on k features and score the roster (mode 1)."""
    check_workflow_settings(inputs, mode, k)
    with Output(inputs.spark, output, LOGISTIC) as out:
        if mode == VALIDATE_MODE:
            features_df = build_training_features(inputs.cohort(TRAIN, out), out)
            return _cross_validate_descent(features_df, descent, damp, plan, out).curves
        joint = load_joint_features(inputs, out)
        model = fit_gradient_descent(
            joint.train, select_top_features(joint.train, k), descent, (), out, damp
        )
        predictions_df = joint.per_entry(
            predict(joint.score, model), "prediction", "probability"
        )
        return publish(predictions_df, out, features=",".join(model.features))


def validate_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    plan: FoldPlan = FoldPlan(),
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Cross-validate gradient-descent logistic regression for each feature count."""
    inputs = TableInputs(spark, data_dir)
    return run_logistic(inputs, VALIDATE_MODE, output, descent, plan, damp=damp)


def score_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    k: int = SCORING_FEATURES,
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Train on the top k features, predict roster probabilities and write the result file."""
    inputs = TableInputs(spark, data_dir)
    return run_logistic(inputs, SCORE_MODE, output, descent, k=k, damp=damp)


def validate_logistic_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    plan: FoldPlan = FoldPlan(),
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Cross-validate logistic regression on the archived training workbooks."""
    inputs = FileInputs.from_archive(spark, data_dir, with_rosters=False)
    return run_logistic(inputs, VALIDATE_MODE, output, descent, plan, damp=damp)


def score_logistic_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    k: int = SCORING_FEATURES,
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Score the roster with logistic regression, using the archived workbooks and roster files."""
    inputs = FileInputs.from_archive(spark, data_dir, with_rosters=True)
    return run_logistic(inputs, SCORE_MODE, output, descent, k=k, damp=damp)


def feature_weights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    k: int = SCORING_FEATURES,
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Return the scoring model's feature weights and whether each increases the predicted risk."""
    check_feature_count(k, len(FEATURES))
    with Output(spark, output, "feature_weights") as out:
        train_df = read_joint_features(spark, data_dir, out).train
        model = fit_gradient_descent(
            train_df, select_top_features(train_df, k), descent, (), out, damp
        )
        weights_df = model_table(spark, model).filter("position > 0")
        return weights_df.selectExpr(
            "position", "feature", "weight", "weight > 0 as positive"
        )


def cv_mean_weights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    plan: FoldPlan = FoldPlan(),
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Average the gradient-descent weights across CV splits, by feature count and position.

    ``damped_splits`` is the number of averaged fits that were damped.
    """
    with Output(spark, output, "cv_mean_weights") as out:
        features_df = read_training_features(spark, data_dir, out)
        return _mean_weights(
            _cross_validate_descent(features_df, descent, damp, plan, out).weights
        )


def validate_logistic_scaled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Cross-validate with per-split scaling and a true L2 penalty, so that all fits converge."""
    with Output(spark, output, "validate_logistic_scaled") as out:
        curves_df = _cross_validate(
            read_training_features(spark, data_dir, out), fit_l2, plan, out
        ).curves
        return out.write("curves", curves_df.select(*_COHORT_COLUMNS, "accuracy", "f1"))


def cv_mean_weights_scaled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Average the converged weights across CV splits, by feature count and position."""
    with Output(spark, output, "cv_mean_weights_scaled") as out:
        features_df = read_training_features(spark, data_dir, out)
        return _mean_weights(_cross_validate(features_df, fit_l2, plan, out).weights)


def tune_logistic_penalty(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Cross-validate each L2 penalty and flag the best by F1; ties go to the larger penalty."""
    splits, penalty_values = zip(
        *product(plan.splits, sorted(set(map(float, penalties))))
    )
    sweep = Sweep(
        [FitSpec(FEATURES, split) for split in splits],
        "penalty",
        "double",
        list(penalty_values),
    )
    with (
        Output(spark, output, "tune_logistic_penalty") as out,
        CrossValidation(read_training_features(spark, data_dir, out), plan, out) as cv,
    ):
        models = {LOGISTIC: fit_l2(cv.training, sweep.fits, penalty_values)}
        curves_df = cv.curves(sweep, cv.label_held_out(sweep, models), [LOGISTIC])
        rank_window = Window.partitionBy("model").orderBy(desc("f1"), desc("penalty"))
        is_best = (row_number().over(rank_window) == 1).alias("best")
        return curves_df.select(
            "penalty", "splits", "patients", "accuracy", "f1", is_best
        )


def _cross_validate(
    features_df: DataFrame,
    trainer: Callable[[TrainingSet, list[FitSpec]], list[LogisticModel]],
    plan: FoldPlan,
    out: Output,
) -> _ValidationResult:
    with CrossValidation(features_df, plan, out) as cv:
        sweep = cv.sweep_feature_counts()
        models = trainer(cv.training, sweep.fits)
        weights_df = sweep.model_table(out.spark, models)
        out.write_in_background("mean_weights", _mean_weights(weights_df))
        predictions_df = cv.label_held_out(sweep, {LOGISTIC: models})
        return _ValidationResult(
            cv.curves(sweep, predictions_df, [LOGISTIC]), weights_df
        )


def _cross_validate_descent(
    features_df: DataFrame,
    descent: Descent,
    damp: Sequence[str],
    plan: FoldPlan,
    out: Output,
) -> _ValidationResult:
    trainer = partial(
        fit_by_descent, descent=descent, accuracy=_VALIDATION_TOLERANCE, damp=damp
    )
    curves_df, weights_df = _cross_validate(features_df, trainer, plan, out)
    unstable_split = when(
        col("feature").isin(*UNSTABLE_FEATURES), struct("repeat_no", "fold")
    )
    unstable_counts_df = weights_df.groupBy("k").agg(
        size(collect_set(unstable_split)).alias("unstable_splits")
    )
    columns = (*_COHORT_COLUMNS, "unstable_splits", "accuracy", "f1")
    return _ValidationResult(
        out.write("curves", curves_df.join(unstable_counts_df, "k").select(*columns)),
        weights_df,
    )


def _mean_weights(weights_df: DataFrame) -> DataFrame:
    """Average weights by k and position; ``distinct_features`` > 1 if features vary by split."""
    damped_aggs = [expr("int(count_if(damped)) as damped_splits")] * (
        "damped" in weights_df.columns
    )
    return (
        weights_df.filter("position > 0")
        .groupBy("k", "position")
        .agg(
            expr("int(count(*)) as splits"),
            size(collect_set("feature")).alias("distinct_features"),
            avg("weight").alias("mean_weight"),
            *damped_aggs,
        )
        .withColumn("positive", col("mean_weight") > 0)
    )
