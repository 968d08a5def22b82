"""Streaming inference with a saved model that stays fixed for the lifetime of the query."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortml.models.saved import SavedModel
from cohortml.operators.joins import key_counts, lookup
from cohortml.operators.readings import (
    add_totals,
    aggregate_delivery_totals,
    totals_to_means,
)
from cohortml.operators.versions import latest_batch, with_batch_no
from cohortml.runtime import checkpoint
from cohortml.schema import ENCODED_ATTRIBUTES, FEATURES, KEY, LABEL, TABLE_SCHEMAS
from cohortml.sources.buckets import BatchKeys, materialize_by_bucket
from cohortml.sources.store import TableStore, TableSpec
from cohortml.streaming.batches import merge_stream
from cohortml.streaming.readings import TOTALS_BY_PATIENT


class LivePredictions:
    """Per-patient predictions, upserted whenever new readings change a patient's mean vitals."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{KEY} bigint, readings bigint, log_odds double, prediction int, batch_no bigint"
        tables = {
            "totals": TOTALS_BY_PATIENT,
            "predictions": TableSpec(schema, latest_batch),
        }
        self.store = TableStore(spark, folder, tables)

    def start(
        self,
        readings: DataFrame,
        patient_info: DataFrame,
        model: SavedModel,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Score each patient in the static ``patient_info`` table once all features are available."""
        attributes = model.encoder.apply(patient_info).select(KEY, *ENCODED_ATTRIBUTES)
        compute_changes = partial(
            self._changes, materialize_by_bucket(attributes, [KEY]), model
        )
        return merge_stream(readings, self.store, compute_changes, interval)

    def current(self) -> DataFrame:
        return self.store.read("predictions").drop("batch_no")

    def _changes(
        self,
        attributes: DataFrame,
        model: SavedModel,
        readings: DataFrame,
        batch_no: int,
    ) -> dict[str, DataFrame]:
        batch_totals = checkpoint(aggregate_delivery_totals(readings))
        batch_keys = BatchKeys(batch_totals.select(KEY))
        totals = add_totals(
            self.store.read("totals", batch_keys).unionByName(batch_totals)
        )
        vitals = model.scaler.apply(totals_to_means(totals))
        features = vitals.join(batch_keys.rows_of(attributes), KEY).dropna(
            subset=FEATURES
        )
        predictions = with_batch_no(model.score(features, "readings"), batch_no)
        return {"totals": batch_totals, "predictions": predictions}


class RosterAnswers:
    """One response per roster request: the patient's predicted label, or null if there is none."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(
            spark, folder, {"answers": TableSpec(TABLE_SCHEMAS["roster"])}
        )

    def start(
        self, requests: DataFrame, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Serve requests from precomputed ``predictions`` to avoid rescoring patients."""
        labels = materialize_by_bucket(
            predictions.select(KEY, "prediction").toDF(KEY, LABEL), [KEY]
        )

        def compute_changes(batch: DataFrame, _: int) -> dict[str, DataFrame]:
            counts = checkpoint(key_counts(batch, KEY))
            batch_labels = BatchKeys(counts.select(KEY)).rows_of(labels)
            return {
                "answers": lookup(
                    batch.select(KEY), batch_labels, KEY, "left", counts=counts
                )
            }

        return merge_stream(requests, self.store, compute_changes, interval)

    def current(self) -> DataFrame:
        return self.store.read("answers")
