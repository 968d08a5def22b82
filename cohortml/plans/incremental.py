"""Jobs that incrementally merge batches into stored tables. Reruns on the same output resume."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, percentile_approx

from cohortml.plans.ingest import read_workbooks
from cohortml.runtime import new_run_dir
from cohortml.sources.tables import read_table
from cohortml.streaming.readings import PatientTotals
from cohortml.streaming.workbooks import WorkbookTables


def info_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str | None = None,
    loads: int = 3,
) -> DataFrame:
    """Upsert the attribute sheets into a table holding the latest record for each patient.

    Files are processed in ``loads`` batches ordered by ``received_at``, so an interruption loses
    at most one batch of work.
    """
    if loads < 1:
        raise ValueError(f"loads must be at least 1, not {loads}")
    files_df = read_workbooks(spark, data_dir, kind)
    tables = WorkbookTables(
        spark, output or new_run_dir(spark, "info_upsert"), with_readings=False
    )
    for batch_df in _batch_by_received_time(files_df, loads):
        tables.merge(batch_df)
    tables.store.compact()
    return tables.patients()


def patient_means_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the training readings into stored means, one batch per ``charted_at`` quarter.

    A rerun adds any new quarters and rejects an already merged quarter whose readings changed.
    """
    readings_df = read_table(spark, data_dir, "train_tpr")
    totals = PatientTotals(spark, output or new_run_dir(spark, "patient_means_merge"))
    quarter = expr("coalesce('Q' || quarter(charted_at), 'undated')")
    totals.merge_backlog(readings_df, quarter)
    totals.store.compact()
    return totals.means()


def _batch_by_received_time(
    files_df: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split the files into batches of roughly equal size by ``received_at`` quantile."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = percentile_approx("received_at", quantiles).cast("array<string>")
    for upper_bound in (files_df.agg(upper_bounds).first()[0] or [])[:-1]:
        in_batch = col("received_at") <= lit(upper_bound).cast("timestamp_ntz")
        yield files_df.filter(in_batch)
        files_df = files_df.filter(~in_batch)
    yield files_df
