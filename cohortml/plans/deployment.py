"""Jobs that train and save a model, then score new cohorts using only the saved artifacts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortml.models.descent import Descent
from cohortml.models.ensemble import NAIVE_BAYES, fit_on_all_rows
from cohortml.models.saved import SavedModel
from cohortml.operators.encoding import AttributeEncoder, Dictionaries
from cohortml.operators.features import Roster, assemble_features
from cohortml.operators.scaling import Scaler
from cohortml.operators.selection import select_top_features
from cohortml.plans.cohorts import publish, quarantine_invalid_rows
from cohortml.plans.inputs import Cohort, read_cohort
from cohortml.plans.logistic import fit_gradient_descent
from cohortml.plans.logistic_workflow import SCORING_FEATURES, UNSTABLE_FEATURES
from cohortml.runtime import run_concurrently, new_run_dir
from cohortml.schema import KEY, SCORE, TEXT_COLUMNS, TRAIN
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the encoder, scaler and naive Bayes model on the training tables and save them."""
    with Output(spark, model_dir, "train_and_save") as out:
        encoder, scaler, features_df = fit_preprocessing(
            read_cohort(spark, data_dir, TRAIN), out
        )
        models = fit_on_all_rows(features_df, [NAIVE_BAYES])
        SavedModel(encoder, scaler, models[NAIVE_BAYES]).save(spark, model_dir)


def train_and_save_logistic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    descent: Descent = Descent(),
    k: int = SCORING_FEATURES,
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> None:
    """Fit and save the encoder, scaler and a logistic regression on the top ``k`` features.

    The model is fitted the same way as in the logistic workflow.
    """
    with Output(spark, model_dir, "train_and_save_logistic") as out:
        encoder, scaler, features_df = fit_preprocessing(
            read_cohort(spark, data_dir, TRAIN), out
        )
        model = fit_gradient_descent(
            features_df, select_top_features(features_df, k), descent, (), out, damp
        )
        SavedModel(encoder, scaler, model).save(spark, model_dir)


def score_with_saved(
    spark: SparkSession, data_dir: str, model_dir: str, output: str | None = None
) -> DataFrame:
    """Score the entire scoring cohort with a saved model and write the predictions."""
    with Output(spark, output, "score_with_saved") as out:
        cohort, model = _load_cohort_and_model(spark, data_dir, model_dir)
        features_df = quarantine_invalid_rows(
            model.prepare(cohort.info, cohort.means()), out, f"{SCORE}_patients"
        )
        return out.write("predictions", model.score(features_df))


def label_roster_with_saved(
    spark: SparkSession, data_dir: str, model_dir: str, output: str | None = None
) -> DataFrame:
    """Score each roster entry with a saved model and write the result file."""
    with Output(spark, output, "label_roster_with_saved") as out:
        cohort, model = _load_cohort_and_model(spark, data_dir, model_dir)
        roster = Roster(read_table(spark, data_dir, "roster"))
        features_df = model.prepare(roster.listed(cohort.info), cohort.means())
        scored_df = roster.per_entry(
            model.score(quarantine_invalid_rows(features_df, out, f"{SCORE}_patients"))
        )
        predictions_df = scored_df.select(
            KEY, "prediction", *scored_df.drop(KEY, "prediction").columns
        )
        return publish(
            predictions_df, out, features=",".join(model.classifier.features)
        )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model, then reload it to score the scoring cohort."""
    output = output or new_run_dir(spark, "saved_model_scoring")
    train_and_save(spark, data_dir, f"{output}/model")
    return score_with_saved(spark, data_dir, f"{output}/model", output)


def saved_logistic_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    k: int = SCORING_FEATURES,
    damp: Sequence[str] = UNSTABLE_FEATURES,
) -> DataFrame:
    """Train and save a logistic regression model, then reload it to score the roster."""
    output = output or new_run_dir(spark, "saved_logistic_scoring")
    train_and_save_logistic(spark, data_dir, f"{output}/model", descent, k, damp)
    return label_roster_with_saved(spark, data_dir, f"{output}/model", output)


def fit_preprocessing(
    cohort: Cohort, out: Output
) -> tuple[AttributeEncoder, Scaler, DataFrame]:
    """Fit the encoder (all three dictionaries) and scaler; return both with the feature table."""
    encoder, scaler = run_concurrently(
        out.spark,
        lambda: AttributeEncoder.from_dictionaries(
            Dictionaries.fit(cohort.info, TEXT_COLUMNS)
        ),
        cohort.scaler,
    )
    assembled_df = assemble_features(
        encoder.apply(cohort.info), cohort.means(), labelled=True
    )
    return (
        encoder,
        scaler,
        scaler.apply(quarantine_invalid_rows(assembled_df, out, "patients")),
    )


def _load_cohort_and_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> tuple[Cohort, SavedModel]:
    """Load a saved model while concurrently computing the scoring cohort's mean readings."""
    cohort = read_cohort(spark, data_dir, SCORE)
    model, _ = run_concurrently(
        spark, lambda: SavedModel.load(spark, model_dir), cohort.means
    )
    return cohort, model
