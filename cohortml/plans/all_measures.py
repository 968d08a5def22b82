"""Jobs that use every numeric column of the workbook readings as an unscaled feature.

The extra measures are discovered automatically. Files are read from the ``workbooks`` archive
table in ``data_dir``, or directly from ``data_dir`` if ``from_folders`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from cohortml.models.optional_measures import OptionalMeasures, fit_with_optional
from cohortml.models.saved import SavedModel
from cohortml.operators.folds import FoldPlan
from cohortml.plans.classifier_workflow import compare
from cohortml.plans.cohorts import quarantine_invalid_rows, build_training_features
from cohortml.plans.deployment import fit_preprocessing
from cohortml.plans.ingest import read_workbooks
from cohortml.plans.inputs import FileInputs, build_workbook_cohort
from cohortml.runtime import new_run_dir
from cohortml.schema import KEY, SCORE, TRAIN
from cohortml.sources.output import Output
from cohortml.sources.workbooks import extract_measure_cells


def validate_all_measures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: FoldPlan = FoldPlan(),
    from_folders: bool = False,
) -> DataFrame:
    """Compare classifiers with all measures as candidate features, using complete cases only."""
    with Output(spark, output, "validate_all_measures") as out:
        parsed_df = _parse_cohort_workbooks(spark, data_dir, TRAIN, from_folders, out)
        measure_rows = (
            extract_measure_cells(parsed_df, with_vitals=False)
            .select("measure")
            .distinct()
            .collect()
        )
        headers = sorted(row.measure for row in measure_rows)
        # Headers are free text and may differ only in case, so they are unsafe as column names.
        column_to_header = {f"measure_{i}": header for i, header in enumerate(headers)}
        out.show_features_as(column_to_header)
        curves_df = compare(
            build_training_features(
                build_workbook_cohort(parsed_df, column_to_header), out
            ),
            plan,
            out,
        )
        measures_col = lit(",".join(headers)).alias("measures")
        return curves_df.select(
            "model", "k", measures_col, *curves_df.drop("model", "k").columns
        )


def train_on_all_measures(
    spark: SparkSession, data_dir: str, model_dir: str, from_folders: bool = False
) -> None:
    """Fit and save naive Bayes on the ten base features and all measures found in both classes."""
    with Output(spark, model_dir, "train_on_all_measures") as out:
        parsed_df = _parse_cohort_workbooks(spark, data_dir, TRAIN, from_folders, out)
        encoder, scaler, features_df = fit_preprocessing(
            build_workbook_cohort(parsed_df, {}), out
        )
        models = fit_with_optional(features_df, _extra_measure_means(parsed_df))
        SavedModel(encoder, scaler, *models).save(spark, model_dir)


def score_on_known_measures(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output: str | None = None,
    from_folders: bool = False,
) -> DataFrame:
    """Score workbooks with a saved model, ignoring measures missing from the model or patient."""
    with Output(spark, output, "score_on_known_measures") as out:
        model = SavedModel.load(spark, model_dir)
        optional_measures = model.optional or OptionalMeasures({})
        parsed_df = _parse_cohort_workbooks(spark, data_dir, SCORE, from_folders, out)
        cohort = build_workbook_cohort(parsed_df, {})
        features_df = quarantine_invalid_rows(
            model.prepare(cohort.info, cohort.means()), out, f"{SCORE}_patients"
        )
        evidence_df = optional_measures.evidence(_extra_measure_means(parsed_df))
        scored_df = model.score(features_df).join(evidence_df, KEY, "left")
        log_odds = col("log_odds") + coalesce("added", lit(0.0))
        predictions_df = scored_df.select(
            KEY,
            lit(",".join(optional_measures.densities)).alias("measures"),
            coalesce("measures_used", lit(0)).alias("measures_used"),
            log_odds.alias("log_odds"),
            (log_odds > 0).cast("int").alias("prediction"),
        )
        return out.write("predictions", predictions_df)


def score_all_measures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_folders: bool = False,
) -> DataFrame:
    """Train and save a model on all measures in the workbooks, then score with the saved model.

    With ``from_folders``, files are read from ``data_dir/train`` and ``data_dir/score``.
    """
    output = output or new_run_dir(spark, "score_all_measures")
    train_dir, score_dir = (
        f"{data_dir}/{kind}" if from_folders else data_dir for kind in (TRAIN, SCORE)
    )
    train_on_all_measures(spark, train_dir, f"{output}/model", from_folders)
    return score_on_known_measures(
        spark, score_dir, f"{output}/model", output, from_folders
    )


def _parse_cohort_workbooks(
    spark: SparkSession, data_dir: str, kind: str, from_folders: bool, out: Output
) -> DataFrame:
    files_df = read_workbooks(spark, data_dir, kind if from_folders else None)
    return FileInputs(spark, files_df).unpack(kind, out)


def _extra_measure_means(parsed_df: DataFrame) -> DataFrame:
    cells_df = extract_measure_cells(parsed_df, with_vitals=False)
    return cells_df.groupBy(KEY, "measure").agg(avg("value").alias("mean"))
