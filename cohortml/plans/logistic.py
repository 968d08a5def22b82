"""Jobs that fit logistic regression on all ten features."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortml.models.descent import Descent, run_first_updates, fit_by_descent
from cohortml.models.linear import INTERCEPT
from cohortml.models.logistic import LogisticModel, fit_l2, log_loss_gradient
from cohortml.models.scoring import model_table, predict
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.features import validate_feature_names
from cohortml.plans.cohorts import read_joint_features, read_training_features
from cohortml.runtime import create_local_dataframe
from cohortml.schema import FEATURES, VITALS
from cohortml.sources.output import Output

# Default grid of L2 penalties to fit and compare.
PENALTIES = (0.1, 1.0, 10.0, 100.0)

_TRACE_SCHEMA = "learning_rate double, update_no int, step_length double, weight_length double, log_loss double"
_EXAMPLE_WEIGHTS = MappingProxyType({INTERCEPT: -1.0, **dict.fromkeys(VITALS, 0.5)})


def logistic_gradient(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights: Mapping[str, float] = _EXAMPLE_WEIGHTS,
) -> DataFrame:
    """Compute the log-loss gradient at the given weights, summed over the training set."""
    with Output(spark, output, "logistic_gradient") as out:
        return log_loss_gradient(read_training_features(spark, data_dir, out), weights)


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    scaled: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train by gradient descent and write the weights. Reruns on the same output resume."""
    validate_feature_names(scaled)
    with Output(spark, output, "logistic_fit") as out:
        features_df = read_training_features(spark, data_dir, out)
        model = fit_gradient_descent(features_df, FEATURES, descent, scaled, out)
        return model_table(spark, model).select("position", "feature", "weight")


def logistic_fit_penalized(
    spark: SparkSession, data_dir: str, output: str | None = None, penalty: float = 1.0
) -> DataFrame:
    """Train by gradient descent with ``regularization=1``, which increases weight magnitudes."""
    return logistic_fit(
        spark, data_dir, output, Descent(regularization=1, penalty=penalty)
    )


def logistic_fit_l2(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Jointly train one model per penalty with standard L2 regularization, and write them."""
    with (
        Output(spark, output, "logistic_fit_l2") as out,
        TrainingSet(read_training_features(spark, data_dir, out)) as training_set,
    ):
        models = fit_l2(training_set, [FitSpec()] * len(penalties), penalties)
        rows = [
            (penalty, *row)
            for penalty, model in zip(penalties, models)
            for row in model.rows()
        ]
        models_df = create_local_dataframe(
            spark, rows, f"penalty double, {LogisticModel.SCHEMA}"
        )
        out.write_in_background("models/logistic_l2", models_df)
        return models_df.select("penalty", "position", "feature", "weight")


def logistic_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
) -> DataFrame:
    """Predict a probability and label per roster entry, using all ten features standardized."""
    with Output(spark, output, "logistic_predict") as out:
        joint = read_joint_features(spark, data_dir, out)
        model = fit_gradient_descent(joint.train, FEATURES, descent, FEATURES, out)
        return joint.per_entry(predict(joint.score, model), "probability", "prediction")


def logistic_descent_trace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learning_rates: Sequence[float] = (0.01, 0.1, 0.5),
    updates: int = 20,
) -> DataFrame:
    """Compare learning rates by loss and step length over the first ``updates`` iterations."""
    with (
        Output(spark, output, "logistic_descent_trace") as out,
        TrainingSet(read_training_features(spark, data_dir, out)) as training_set,
    ):
        trace = run_first_updates(
            training_set, list(map(Descent, learning_rates)), updates, FEATURES
        )
    rows = [
        (rate, update_no, step_length, np.linalg.norm(weights), mean_loss)
        for update_no, update in enumerate(trace, start=1)
        for rate, weights, step_length, mean_loss in zip(learning_rates, *update)
    ]
    return create_local_dataframe(spark, rows, _TRACE_SCHEMA)


def fit_gradient_descent(
    features_df: DataFrame,
    features: Sequence[str],
    descent: Descent,
    scaled: Sequence[str],
    out: Output,
    damp: Sequence[str] = (),
) -> LogisticModel:
    """Fit one model on all rows, writing training checkpoints and the final weights to ``out``."""
    with TrainingSet(features_df, features) as training_set:
        fit_specs = [FitSpec(training_set.features)]
        (model,) = fit_by_descent(
            training_set, fit_specs, descent, scaled, out.path("progress"), damp=damp
        )
    out.write_in_background("models/logistic", model_table(out.spark, model))
    return model
