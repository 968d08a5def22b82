"""Incrementally ingest workbooks into the patient and readings tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, element_at, isnull, split
from pyspark.sql.streaming import StreamingQuery

from cohortml.operators.versions import get_latest_attributes, merge_attributes
from cohortml.runtime import checkpoint, balanced_task_count
from cohortml.schema import ATTRIBUTES, INFO_SCHEMA, KEY, LABEL, VITALS_SCHEMA
from cohortml.sources import workbooks
from cohortml.sources.buckets import BatchKeys
from cohortml.sources.folders import Folder
from cohortml.sources.store import TableStore, TableSpec
from cohortml.sources.strays import HIDDEN_PREFIXES, SkippedFile, find_skipped_files
from cohortml.streaming.batches import merge_stream

_SHEET_ROW_SCHEMA = "file_name string, sheet_row int, kind string"
_ATTRIBUTE_ROW_SCHEMA = (
    f"{_SHEET_ROW_SCHEMA}, {INFO_SCHEMA}, target int, received_at timestamp_ntz"
)

_TABLES = {
    "files": TableSpec(workbooks.REPORT_SCHEMA, looked_up_by=workbooks.FILE_KEY),
    "patients": TableSpec(
        f"{_ATTRIBUTE_ROW_SCHEMA}, versions bigint", merge_attributes
    ),
    "quarantine/workbooks": TableSpec("file_name string, kind string, status string"),
    "quarantine/unnumbered": TableSpec(_ATTRIBUTE_ROW_SCHEMA),
}
_READINGS_TABLES = {
    "readings": TableSpec(f"{_SHEET_ROW_SCHEMA}, {KEY} bigint, {VITALS_SCHEMA}")
}


class Inbox:
    """Streaming source of the .xlsx files in a folder's subfolders. ``kind`` is the subfolder name."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        reader = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("pathGlobFilter", workbooks.FILE_PATTERN)
            # By default, Spark ignores files more than a week older than the newest file.
            .option("maxFileAge", "36500d")
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        kind = element_at(split("path", "/"), -2)
        self.stream = workbooks.to_workbook_rows(reader.load(f"{folder}/*"), kind)
        self._spark, self._folder = spark, folder

    def strays(self) -> list[SkippedFile]:
        """List the workbooks in the inbox that Spark's file source skips."""
        return [
            skipped_file
            for kind in Folder(self._spark, self._folder).subfolders()
            if not kind.startswith(HIDDEN_PREFIXES)
            for skipped_file in find_skipped_files(
                self._spark, f"{self._folder}/{kind}", workbooks.FILE_SUFFIX
            )
        ]


class WorkbookTables:
    """Tables holding the latest version of each patient, all readings, and a log of ingested files.

    The log is committed atomically with the data, so each file is ingested exactly once, even if a
    load is rerun, loads overlap, or a file is redelivered.
    """

    def __init__(self, spark: SparkSession, folder: str, with_readings: bool = True):
        self.store = TableStore(
            spark, folder, _TABLES | (_READINGS_TABLES if with_readings else {})
        )
        self._sheets = workbooks.SHEETS if with_readings else [workbooks.INFO_SHEET]

    def merge(self, files: DataFrame) -> None:
        """Ingest ``files``, skipping any that have already been loaded."""
        self.store.merge(f"load {uuid.uuid4().hex}", self._changes(files))

    def start(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that ingests files as they arrive in ``inbox``.

        Spark's file source skips empty and hidden files, so these are listed separately at startup
        and on every micro-batch.
        """
        spark, seen_files = self.store.spark, set()

        def poll_skipped_files() -> list[SkippedFile]:
            skipped_files = [file for file in inbox.strays() if file not in seen_files]
            seen_files.update(skipped_files)
            return skipped_files

        def compute_changes(files: DataFrame, _: int) -> dict[str, DataFrame]:
            num_partitions = balanced_task_count(files)
            if skipped_files := poll_skipped_files():
                files = files.unionByName(
                    workbooks.read_skipped_files(spark, skipped_files)
                )
            # Repartition and checkpoint: the scan assigns all the largest files to one task, and
            # reopens every file each time it is evaluated.
            return self._changes(
                checkpoint(files.repartition(num_partitions, *workbooks.FILE_KEY))
            )

        if pending_files := poll_skipped_files():
            self.merge(workbooks.read_skipped_files(spark, pending_files))
        return merge_stream(inbox.stream, self.store, compute_changes, interval)

    def patients(self) -> DataFrame:
        """Return the latest attributes, source file and version count per kind and patient."""
        stored = self.store.read("patients")
        return stored.select("kind", KEY, *ATTRIBUTES, LABEL, "file_name", "versions")

    def current(self) -> DataFrame:
        """Return each patient with a count of their stored readings."""
        readings = self.store.read("readings")
        counts = readings.groupBy("kind", KEY).agg(count("*").alias("readings"))
        patients = self.patients().drop("versions")
        return patients.join(counts, ["kind", KEY], "left").fillna({"readings": 0})

    def _changes(self, files: DataFrame) -> dict[str, DataFrame]:
        loaded_files = self.store.read(
            "files", BatchKeys(files.select(workbooks.FILE_KEY))
        )
        new_files = files.join(loaded_files, workbooks.FILE_KEY, "left_anti")
        # Rebalance so that many small workbooks do not produce many small output files.
        unpacked = checkpoint(
            workbooks.unpack(new_files, self._sheets).hint("rebalance")
        )
        report = workbooks.build_file_report(unpacked)
        attributes = workbooks.extract_attribute_rows(unpacked)
        return {
            "files": report,
            "patients": get_latest_attributes(attributes),
            "readings": workbooks.extract_reading_rows(unpacked),
            "quarantine/workbooks": workbooks.get_invalid_files(report),
            "quarantine/unnumbered": attributes.filter(isnull(KEY)),
        }
