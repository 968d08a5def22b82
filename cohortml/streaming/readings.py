"""Incrementally update mean vitals and their moments as readings arrive.

Late data is always accepted, so there is no watermark. Results match the batch jobs regardless
of how the readings are ordered or split into micro-batches.
"""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cohortml.functions.cleaning import first_matching_condition
from cohortml.operators.readings import (
    TOTALS_SCHEMA,
    add_totals,
    aggregate_delivery_totals,
    totals_to_means,
)
from cohortml.operators.scaling import MOMENTS_SCHEMA, Moments, Scaler
from cohortml.runtime import checkpoint, run_concurrently
from cohortml.schema import KEY, READINGS_SCHEMA, VITALS
from cohortml.sources.buckets import BatchKeys
from cohortml.sources.store import TableStore, TableSpec
from cohortml.streaming.batches import merge_stream

_DAILY_KEY = (KEY, "reading_date")
_PATIENT_TOTALS = TableSpec(f"{KEY} bigint, {TOTALS_SCHEMA}", add_totals)

# Bucketed by patient, for jobs that look up the previous totals of the patients in a batch.
TOTALS_BY_PATIENT = replace(_PATIENT_TOTALS, looked_up_by=[KEY])

# If a batch shrinks a variance by more than this factor, cancellation has lost too much precision.
_MAX_VARIANCE_RATIO = 1e3


class PatientTotals:
    """Mean vitals per patient, merged from named deliveries without reprocessing earlier ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder, {"totals": _PATIENT_TOTALS})

    def merge(self, delivery: str, readings_df: DataFrame) -> None:
        """Merge the readings of a single delivery. See ``merge_backlog``."""
        self.merge_backlog(readings_df, lit(delivery))

    def merge_backlog(self, readings_df: DataFrame, delivery_col: Column) -> None:
        """Merge each delivery in ``delivery_col`` in name order, skipping those already merged.

        Only non-empty deliveries are recorded. If a recorded delivery arrives with different
        readings, this raises before merging anything, since its totals cannot be rolled back.
        """
        backlog_df = readings_df.withColumn("delivery", delivery_col)
        checksum = F.sum(xxhash64(to_json(struct(KEY, *VITALS))).cast("decimal(38)"))
        delivery_stats = (
            backlog_df.groupBy("delivery").agg(count("*"), checksum).collect()
        )
        pending = {}
        for name, row_count, checksum_value in sorted(delivery_stats):
            actual = f"{row_count} rows with checksum {checksum_value}"
            recorded = self.store.fingerprint(name)
            if recorded is None:
                pending[name] = actual
            elif recorded != actual:
                raise ValueError(
                    f"Delivery {name} was merged as {recorded}, and now has {actual}"
                )
        backlog_df = backlog_df.filter(col("delivery").isin(*pending))
        totals_df = checkpoint(aggregate_delivery_totals(backlog_df, (KEY, "delivery")))
        for name, fingerprint in pending.items():
            delivery_df = totals_df.filter(col("delivery") == name).drop("delivery")
            self.store.merge(name, {"totals": delivery_df}, fingerprint)

    def means(self) -> DataFrame:
        return totals_to_means(self.store.read("totals"))


class LiveMeans:
    """Mean vitals per patient. Sums and counts are additive, so each batch writes only a delta."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder, {"totals": _PATIENT_TOTALS})

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return merge_stream(readings_df, self.store, self._changes, interval)

    def current(self) -> DataFrame:
        return totals_to_means(self.store.read("totals")).drop("deliveries")

    def _changes(self, readings_df: DataFrame, _: int) -> dict[str, DataFrame]:
        return {"totals": aggregate_delivery_totals(readings_df)}


class LiveDailyMeans:
    """Mean vitals per patient and event date, including late-arriving readings."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{KEY} bigint, reading_date date, {TOTALS_SCHEMA}"
        tables = {
            "days": TableSpec(schema, partial(add_totals, keys=_DAILY_KEY)),
            "quarantine": TableSpec(f"{READINGS_SCHEMA}, defect string"),
        }
        self.store = TableStore(spark, folder, tables)

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return merge_stream(readings_df, self.store, self._changes, interval)

    def current(self) -> DataFrame:
        return totals_to_means(self.store.read("days"), _DAILY_KEY).drop("deliveries")

    def _changes(self, readings_df: DataFrame, _: int) -> dict[str, DataFrame]:
        defect = first_matching_condition(
            {name: isnull(name) for name in (KEY, "taken_at")}
        )
        dated_df = readings_df.withColumn("reading_date", col("taken_at").cast("date"))
        return {
            "days": aggregate_delivery_totals(dated_df, _DAILY_KEY),
            "quarantine": readings_df.withColumn("defect", defect).filter(
                "defect is not null"
            ),
        }


class LiveMoments:
    """Incrementally maintained scaler moments over the per-patient means.

    Each batch retracts its patients' previous means from the moments and adds their updated ones,
    which avoids re-aggregating the other patients.
    """

    def __init__(self, spark: SparkSession, folder: str):
        tables = {
            "totals": TOTALS_BY_PATIENT,
            "moments": TableSpec(MOMENTS_SCHEMA, replaced=True),
        }
        self.store = TableStore(spark, folder, tables)

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return merge_stream(readings_df, self.store, self._changes, interval)

    def scaler(self) -> Scaler:
        stored_moments = Scaler.from_table(self.store.read("moments")).moments
        return Scaler({vital: stored_moments.get(vital, Moments()) for vital in VITALS})

    def current(self) -> DataFrame:
        return self.scaler().to_table(self.store.spark).drop("scale")

    def _changes(self, readings_df: DataFrame, _: int) -> dict[str, DataFrame]:
        spark = self.store.spark
        delta_df = checkpoint(aggregate_delivery_totals(readings_df))
        previous_df = checkpoint(
            self.store.read("totals", BatchKeys(delta_df.select(KEY)))
        )
        current, retracted, added = run_concurrently(
            spark,
            self.scaler,
            lambda: _fit_scaler(previous_df),
            lambda: _fit_scaler(previous_df.unionByName(delta_df)),
        )
        pooled = {
            vital: current.moments[vital] + added.moments[vital] for vital in VITALS
        }
        updated = Scaler(
            {vital: pooled[vital] - retracted.moments[vital] for vital in VITALS}
        )
        if not all(
            _is_numerically_stable(pooled[vital], updated.moments[vital])
            for vital in VITALS
        ):
            updated = _fit_scaler(self.store.read("totals").unionByName(delta_df))
        return {"totals": delta_df, "moments": updated.to_table(spark).coalesce(1)}


def _fit_scaler(totals_df: DataFrame) -> Scaler:
    return Scaler.fit(totals_to_means(add_totals(totals_df)), VITALS)


def _is_numerically_stable(pooled: Moments, remaining: Moments) -> bool:
    return (
        not pooled.count
        or pooled.variance <= _MAX_VARIANCE_RATIO * remaining.variance < math.inf
    )
