"""Persist fitted preprocessing and a classifier so that scoring needs no training data."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortml.models.logistic import LogisticModel
from cohortml.models.naive_bayes import NaiveBayes
from cohortml.models.optional_measures import OptionalMeasures
from cohortml.models.scoring import model_table, predict
from cohortml.operators.encoding import (
    DICTIONARY_SCHEMA,
    AttributeEncoder,
    Dictionaries,
)
from cohortml.operators.features import assemble_features
from cohortml.operators.scaling import MOMENTS_SCHEMA, Scaler
from cohortml.runtime import run_concurrently
from cohortml.schema import KEY
from cohortml.sources.folders import Journal


@dataclass(frozen=True)
class SavedModel:
    """A fitted encoder, scaler and classifier. Each patient is scored independently."""

    encoder: AttributeEncoder
    scaler: Scaler
    classifier: NaiveBayes | LogisticModel
    optional: OptionalMeasures | None = None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write a new version to ``model_dir``. It becomes current only once all writes succeed."""
        version = f"versions/{uuid.uuid4().hex}"
        tables = {
            "dictionaries": self.encoder.dictionaries.table,
            "moments": self.scaler.to_table(spark).coalesce(1),
            "model": model_table(spark, self.classifier).coalesce(1),
        }
        if self.optional:
            tables["optional"] = model_table(spark, self.optional).coalesce(1)
        path = f"{model_dir}/{version}"
        write_tasks = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        run_concurrently(spark, *write_tasks)
        Journal(spark, f"{model_dir}/journal").append(
            {
                "version": version,
                "features": self.classifier.features,
                "logistic": isinstance(self.classifier, LogisticModel),
                "optional": bool(self.optional),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SavedModel":
        """Load the latest committed version from ``model_dir``."""
        metadata = Journal(spark, f"{model_dir}/journal").last()
        if not metadata:
            raise FileNotFoundError(f"No model has been saved in {model_dir}")

        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(
                f"{model_dir}/{metadata['version']}/{name}"
            )

        def load_classifier() -> NaiveBayes | LogisticModel:
            if metadata.get("logistic"):
                return LogisticModel.from_table(
                    read_table("model", LogisticModel.SCHEMA)
                )
            return NaiveBayes.from_table(
                read_table("model", NaiveBayes.SCHEMA), metadata["features"]
            )

        dictionaries_df = read_table("dictionaries", DICTIONARY_SCHEMA)
        components = run_concurrently(
            spark,
            lambda: AttributeEncoder.from_dictionaries(
                Dictionaries.from_table(dictionaries_df)
            ),
            lambda: Scaler.from_table(read_table("moments", MOMENTS_SCHEMA)),
            load_classifier,
        )
        if metadata.get("optional"):
            components.append(
                OptionalMeasures.from_table(
                    read_table("optional", OptionalMeasures.SCHEMA)
                )
            )
        return cls(*components)

    def prepare(self, info_df: DataFrame, means_df: DataFrame) -> DataFrame:
        """Build features for new patients. The ``defect`` column names any missing feature."""
        return assemble_features(
            self.encoder.apply(info_df), self.scaler.apply(means_df), labelled=False
        )

    def score(self, features_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the key, ``extra_cols``, log odds or probability, and prediction for each row.

        ``features_df`` must have no missing features.
        """
        score_col = (
            "probability" if isinstance(self.classifier, LogisticModel) else "log_odds"
        )
        return predict(features_df, self.classifier).select(
            KEY, *extra_cols, score_col, "prediction"
        )
