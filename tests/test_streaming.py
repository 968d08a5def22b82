"""Verify that each streaming job matches its batch equivalent after a crash and restart."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cohortml.models.ensemble import fit_on_all_rows
from cohortml.models.saved import SavedModel
from cohortml.operators.readings import aggregate_reading_means
from cohortml.plans import deployment, incremental, preparation
from cohortml.sources import workbooks
from cohortml.sources.folders import Folder, Journal
from cohortml.sources.store import TableStore
from cohortml.sources.tables import read_table
from cohortml.streaming.batches import read_table_stream
from cohortml.streaming.readings import (
    LiveDailyMeans,
    LiveMeans,
    LiveMoments,
    PatientTotals,
)
from cohortml.streaming.scoring import LivePredictions, RosterAnswers
from cohortml.streaming.training import STREAM_FEATURES, LiveNaiveBayes
from cohortml.streaming.workbooks import Inbox, WorkbookTables
from tests.support.builders import (
    make_cohort_workbook,
    make_dirty_rows,
    write_rows,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, record_calls


@pytest.fixture(scope="module")
def model_folder(spark, odd_tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    deployment.train_and_save(spark, odd_tables, model_dir)
    return model_dir


@pytest.fixture
def stream_of(spark, tmp_path):
    def create_input_stream(table_name, batches=None):
        batches = batches or [
            make_dirty_rows()[table_name][offset::3] for offset in range(3)
        ]
        for batch_id, rows in enumerate(batches):
            path = tmp_path / "inbox" / f"{batch_id}.parquet"
            write_rows(path, table_name, rows)
            os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
        return read_table_stream(
            spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
        )

    return create_input_stream


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Crash once before a batch commits, and once after it commits but before Spark checkpoints."""
    original_merge = TableStore.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise SimulatedCrash("stopped on purpose")

    fault_injectors = [
        lambda patch: record_calls(patch, Journal, "append", stop_after=1),
        lambda patch: patch.setattr(TableStore, "merge", merge_then_crash),
    ]

    def run_with_restarts(job_class, *inputs):
        for inject_fault in fault_injectors:
            with monkeypatch.context() as patch:
                inject_fault(patch)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    job_class(spark, f"{tmp_path}/tables").start(
                        *inputs
                    ).awaitTermination()
        job = job_class(spark, f"{tmp_path}/tables")
        job.start(*inputs).awaitTermination()
        assert job.store.deliveries() == ["batch 0", "batch 1", "batch 2"]
        return job

    return run_with_restarts


def test_patient_means_match_batch(spark, odd_tables, stream_of, run_with_stops):
    job = run_with_stops(LiveMeans, stream_of("train_tpr"))
    assert_same_rows(job.current(), preparation.patient_means(spark, odd_tables))


def test_moments_match_batch(spark, odd_tables, stream_of, run_with_stops):
    job = run_with_stops(LiveMoments, stream_of("train_tpr"))
    assert_same_rows(
        job.current(), preparation.scaler_moments(spark, odd_tables).drop("scale")
    )


def test_superseded_outlier_mean_does_not_affect_moments(spark, tmp_path, stream_of):
    temperatures = [[(1, 1e12), (2, 37.0), (3, 39.0)], [(1, 76.0 - 1e12)]]
    batches = [
        [(no, None, None, t, *[None] * 4) for no, t in batch] for batch in temperatures
    ]
    job = LiveMoments(spark, f"{tmp_path}/tables")
    job.start(stream_of("train_tpr", batches)).awaitTermination()
    empty_moments = [(vital, 0, None, None) for vital in ("p", "r", "nbps", "nbpd")]
    assert_same_rows(job.current(), [("t", 3, 38.0, 2 / 3), *empty_moments])


def test_late_arriving_readings_update_past_daily_means(stream_of, run_with_stops):
    end_of_day = datetime(2024, 3, 4, 23, 59, 59)
    midnight = datetime(2024, 3, 5)
    temperatures = [
        [(1, end_of_day, 36.0), (None, end_of_day, 1.0)],
        [(1, midnight, 39.0), (1, None, 2.0)],
        [(1, end_of_day, 37.5), (1, end_of_day, 37.5)],
    ]
    batches = [
        [(no, ts, None, t, *[None] * 4) for no, ts, t in batch]
        for batch in temperatures
    ]
    job = run_with_stops(LiveDailyMeans, stream_of("score_tpr", batches))

    daily_means_df = job.current().select(
        "patient_no", "reading_date", "readings", "t", "p"
    )
    expected = [
        (1, date(2024, 3, 4), 3, 37.0, None),
        (1, date(2024, 3, 5), 1, 39.0, None),
    ]
    assert_same_rows(daily_means_df, expected)
    quarantine_df = job.store.read("quarantine").select("t", "defect")
    assert_same_rows(quarantine_df, [(1.0, "patient_no"), (2.0, "taken_at")])


def test_predictions_match_batch(
    spark, odd_tables, model_folder, stream_of, run_with_stops
):
    info_df = read_table(spark, odd_tables, "score_info")
    model = SavedModel.load(spark, model_folder)
    job = run_with_stops(LivePredictions, stream_of("score_tpr"), info_df, model)
    means_df = aggregate_reading_means(read_table(spark, odd_tables, "score_tpr"))
    scores_df = deployment.score_with_saved(spark, odd_tables, model_folder)
    expected_df = means_df.select("patient_no", "readings").join(
        scores_df, "patient_no"
    )
    assert_same_rows(job.current(), expected_df)


def test_roster_responses_match_batch(
    spark, odd_tables, model_folder, stream_of, run_with_stops
):
    predictions_df = deployment.score_with_saved(spark, odd_tables, model_folder)
    job = run_with_stops(RosterAnswers, stream_of("roster"), predictions_df)
    labels = {row.patient_no: row.prediction for row in predictions_df.collect()}
    assert_same_rows(
        job.current(), [(no, labels.get(no)) for no, _ in make_dirty_rows()["roster"]]
    )


def test_naive_bayes_matches_batch(spark, odd_tables, stream_of, run_with_stops):
    vitals_df = preparation.prepare_readings(spark, odd_tables)
    job = run_with_stops(LiveNaiveBayes, stream_of("train_info"), vitals_df)
    features_df = preparation.feature_table(spark, odd_tables)
    expected_model = fit_on_all_rows(features_df, ["naive_bayes"], STREAM_FEATURES)[
        "naive_bayes"
    ]
    assert_same_rows(job.current(), expected_model.rows())


def test_ingests_late_workbooks_and_quarantines_unreadable_files(
    spark, tmp_path, run_with_stops
):
    def write_inbox_file(relative_path, epoch_day, content):
        path = tmp_path / "inbox" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (epoch_day * 86_400, epoch_day * 86_400))

    def build_patient_xlsx(age, readings):
        return make_cohort_workbook([(1, 0, age)], [(1, None, None, 37.0)] * readings)

    write_inbox_file("train/new.xlsx", 19_900, build_patient_xlsx(51, readings=2))
    write_inbox_file("score/new.xlsx", 19_901, build_patient_xlsx(70, readings=0))
    write_inbox_file("train/bad.xlsx", 19_902, b"made-up junk")
    inbox = Inbox(spark, str(tmp_path / "inbox"), files_per_batch=1)
    job = run_with_stops(WorkbookTables, inbox)

    write_inbox_file("train/old.xlsx", 19_000, build_patient_xlsx(50, readings=1))
    write_inbox_file("score/_hidden.xlsx", 19_001, build_patient_xlsx(69, readings=4))
    write_inbox_file("score/empty.xlsx", 19_002, b"")
    for _ in range(2):
        job.start(inbox).awaitTermination()
    patients_df = job.current().select("kind", "age", "file_name", "readings")
    assert_same_rows(
        patients_df, [("train", 51.0, "new.xlsx", 3), ("score", 70.0, "new.xlsx", 4)]
    )
    expected_quarantine = [
        ("bad.xlsx", "train", "unreadable"),
        ("empty.xlsx", "score", "unreadable"),
    ]
    assert_same_rows(job.store.read("quarantine/workbooks"), expected_quarantine)


def test_large_workbooks_are_repartitioned_and_empty_files_not_copied(
    spark, tmp_path, monkeypatch
):
    train_dir = tmp_path / "inbox" / "train"
    train_dir.mkdir(parents=True)
    # The contents are dummy bytes; only the file sizes matter.
    file_sizes = [0] + [10] * 60 + [1000] * 20
    for index, size in enumerate(file_sizes):
        (train_dir / f"{index}.xlsx").write_bytes(bytes(size))
    unpack_calls = record_calls(monkeypatch, workbooks, "unpack")
    copy_calls = record_calls(monkeypatch, Folder, "copy")
    job = WorkbookTables(spark, f"{tmp_path}/tables")
    job.start(Inbox(spark, str(train_dir.parent))).awaitTermination()

    batch_df, _ = unpack_calls[-1]
    large_files_per_partition = (
        batch_df.filter("length(content) = 1000").rdd.glom().map(len).collect()
    )
    assert sum(large_files_per_partition) == 20 and max(large_files_per_partition) <= 10
    assert not copy_calls
    assert job.store.read("quarantine/workbooks").count() == len(file_sizes)


def test_incremental_run_merges_new_quarters_and_rejects_changed_ones(
    spark, odd_tables, tmp_path
):
    def run_incremental_merge(dir_name, rows):
        input_dir = write_tables(tmp_path / dir_name, train_tpr=rows)
        return incremental.patient_means_merge(spark, input_dir, f"{tmp_path}/means")

    year_rows = make_dirty_rows()["train_tpr"]
    run_incremental_merge(
        "first quarter", [row for row in year_rows if row[2] and row[2].month <= 3]
    )
    expected_df = preparation.patient_means(spark, odd_tables)
    assert_same_rows(
        run_incremental_merge("year", year_rows).drop("deliveries"), expected_df
    )
    with pytest.raises(ValueError, match="was merged as"):
        run_incremental_merge("corrected", [(*year_rows[0][:-1], 1.0), *year_rows[1:]])


def test_merging_redelivered_readings_is_idempotent(spark, odd_tables, tmp_path):
    readings_df = read_table(spark, odd_tables, "train_tpr")
    totals = PatientTotals(spark, str(tmp_path))
    for condition in ("t > 37", "not t > 37 or t is null", "t > 37"):
        totals.merge(condition, readings_df.filter(condition))
    assert_same_rows(
        totals.means().drop("deliveries"), aggregate_reading_means(readings_df)
    )
