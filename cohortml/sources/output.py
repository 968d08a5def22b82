"""Write a job's tables and result file to its output directory."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Future, wait

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    map_from_arrays,
    split,
    transform,
)

from cohortml.runtime import submit_in_background, new_run_dir
from cohortml.schema import KEY, LABEL
from cohortml.sources.folders import Folder, Journal

logger = logging.getLogger(__name__)

# Header and schema of the result file.
RESULT_HEADER = ("No", "Target")
RESULT_SCHEMA = "No bigint, Target int"

_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")


class Output:
    """Writes named tables under ``folder``, or under a new shared run directory if none is given.

    Use as a context manager. Exiting the block waits for background writes and propagates their
    errors, so all output is complete when the job returns.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = folder or new_run_dir(spark, job_name)
        self._writes: list[Future] = []
        self._shown_names: Mapping[str, str] = {}
        logger.info("%s writes to %s", job_name, self.folder)

    def __enter__(self) -> "Output":
        return self

    def __exit__(self, exc_type, *_) -> None:
        wait(self._writes)
        if exc_type is None:
            for future in self._writes:
                future.result()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def show_features_as(self, display_names: Mapping[str, str]) -> None:
        """Set the display names that replace feature names in tables written after this call."""
        self._shown_names = display_names

    def claim(self, settings: str) -> None:
        """Record a resumable job's settings, and raise if it is resumed with different ones."""
        journal = Journal(self.spark, self.path("settings"))
        if not journal.entries():
            journal.append(settings)
        if journal.entries() != [settings]:
            raise ValueError(
                f"{self.folder} belongs to a run with {journal.entries()[0]}"
            )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table, overwriting any existing one, and read it back."""
        self._write_parquet(name, df)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_in_background(self, name: str, df: DataFrame) -> None:
        """Asynchronously write a table that the rest of the job does not read."""
        self._writes.append(
            submit_in_background(self.spark, lambda: self._write_parquet(name, df))
        )

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table if a previous run completed it; otherwise build and write it."""
        if Folder(self.spark, self.path(name)).holds("_SUCCESS"):
            return self.spark.read.parquet(self.path(name))
        return self.write(name, build())

    def write_result(self, labels_df: DataFrame) -> DataFrame:
        """Write the labels as CSV, overwriting any existing result, and read them back."""
        path = self._replaceable("result")
        result_df = labels_df.select(KEY, LABEL).toDF(*RESULT_HEADER)
        result_df.write.csv(path, mode="overwrite", header=True, lineSep="\n")
        return self.spark.read.csv(path, schema=RESULT_SCHEMA, header=True).toDF(
            KEY, LABEL
        )

    def _write_parquet(self, name: str, df: DataFrame) -> None:
        if self._shown_names:
            df = _with_display_names(df, self._shown_names)
        if df.isLocal():
            df = df.coalesce(1)
        df.write.parquet(self._replaceable(name), mode="overwrite")
        logger.info("Wrote %s", self.path(name))

    def _replaceable(self, name: str) -> str:
        """Return the table path after checking that it contains only Spark output files."""
        path = self.path(name)
        for entry in Folder(self.spark, path).names():
            if not entry.startswith(_SPARK_FILE_PREFIXES):
                raise FileExistsError(f"Refusing to replace {path}: it holds {entry}")
        return path


def _with_display_names(df: DataFrame, display_names: Mapping[str, str]) -> DataFrame:
    name_map = map_from_arrays(
        lit(list(display_names)), lit(list(display_names.values()))
    )

    def replace_names(column: str) -> Column:
        mapped = transform(
            split(column, ","), lambda name: coalesce(name_map[name], name)
        )
        return array_join(mapped, ",")

    name_columns = {"feature", "features", "defect"}.intersection(df.columns)
    return df.withColumns({column: replace_names(column) for column in name_columns})
