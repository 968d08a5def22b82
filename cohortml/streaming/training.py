"""Incrementally train a naive Bayes model on a stream of labelled patients."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortml.functions.cleaning import (
    finite_or_null,
    first_matching_condition,
    presence_flag,
)
from cohortml.models.naive_bayes import NaiveBayes
from cohortml.models.scoring import model_table
from cohortml.operators.encoding import FLAG_COLUMNS
from cohortml.operators.features import defect_conditions
from cohortml.operators.scaling import Moments, moments_of
from cohortml.schema import FEATURES, KEY, LABEL
from cohortml.sources.buckets import BatchKeys, materialize_by_bucket
from cohortml.sources.store import TableStore, TableSpec
from cohortml.streaming.batches import merge_stream

# Exclude the comorbidity code because unseen categories would renumber its encoding.
STREAM_FEATURES = tuple(name for name in FEATURES if name != "comorbidity_code")


class LiveNaiveBayes:
    """A model rebuilt from the stored per-class moments and published after each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        tables = dict.fromkeys(
            ("model", "moments"), TableSpec(NaiveBayes.SCHEMA, replaced=True)
        )
        self.store = TableStore(spark, folder, tables)

    def start(
        self, patients: DataFrame, vitals: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Train on a stream of labelled ``patients`` joined to static, standardized ``vitals``."""
        compute_changes = partial(self._changes, materialize_by_bucket(vitals, [KEY]))
        return merge_stream(patients, self.store, compute_changes, interval)

    def current(self) -> DataFrame:
        return self.store.read("model")

    def _changes(
        self, vitals: DataFrame, patients: DataFrame, _: int
    ) -> dict[str, DataFrame]:
        flags = {f"{name}_flag": presence_flag(name) for name in FLAG_COLUMNS}
        batch_moments = (
            patients.withColumns({"age": finite_or_null("age"), **flags})
            .join(BatchKeys(patients.select(KEY).distinct()).rows_of(vitals), KEY)
            .filter(
                first_matching_condition(
                    defect_conditions(STREAM_FEATURES, labelled=True)
                ).isNull()
            )
            .groupBy(LABEL)
            .agg(*map(moments_of, STREAM_FEATURES))
        )
        moments = {name: [Moments(), Moments()] for name in STREAM_FEATURES}
        for row in self.store.read("moments").collect():
            moments[row.feature][row[LABEL]] = Moments(
                row.patients, row.mean, row.variance
            )
        for row in batch_moments.collect():
            for name in STREAM_FEATURES:
                moments[name][row[LABEL]] += Moments(*row[name])
        models = {
            "model": NaiveBayes.from_moments(moments),
            "moments": NaiveBayes(moments),
        }
        spark = self.store.spark
        return {
            name: model_table(spark, model).coalesce(1)
            for name, model in models.items()
        }
