"""Input sources for a job's cohorts and roster: Parquet tables or raw files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cohortml.operators.encoding import AttributeEncoder
from cohortml.operators.readings import aggregate_reading_means
from cohortml.operators.scaling import Scaler
from cohortml.operators.selection import check_feature_count
from cohortml.operators.versions import get_latest_attributes
from cohortml.runtime import checkpoint, run_concurrently, compute_once
from cohortml.schema import ATTRIBUTES, FEATURES, KEY, LABEL, VITALS
from cohortml.sources import rosters, workbooks
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table

VALIDATE_MODE = 0
SCORE_MODE = 1


class Cohort:
    """Patient attributes and readings, with the encoder and scaler fitted on them.

    ``encoder``, ``means`` and ``scaler`` are computed lazily and memoized, so a job scans the
    readings only once. The scaler is fitted on per-patient means so that every patient has equal
    weight. The means of ``extra_measures`` become additional, unscaled features.
    """

    def __init__(
        self, info: DataFrame, readings: DataFrame, extra_measures: Sequence[str] = ()
    ):
        means_df = aggregate_reading_means(
            readings, measures=(*VITALS, *extra_measures)
        ).drop("readings")
        self.info = info
        self.readings = readings
        self.encoder = compute_once(lambda: AttributeEncoder.fit(info))
        self.means = compute_once(lambda: checkpoint(means_df))
        self.scaler = compute_once(lambda: Scaler.fit(self.means(), VITALS))


def read_cohort(
    spark: SparkSession, data_dir: str, kind: str, extra_measures: Sequence[str] = ()
) -> Cohort:
    """Read the ``train`` or ``score`` cohort from a directory of input tables."""
    info_df, readings_df = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, f"{kind}_info"),
        lambda: read_table(spark, data_dir, f"{kind}_tpr", extra_measures),
    )
    return Cohort(info_df, readings_df, extra_measures)


def build_workbook_cohort(
    parsed_df: DataFrame, extra_columns: Mapping[str, str]
) -> Cohort:
    """Build a cohort from each patient's latest attributes and all readings.

    ``extra_columns`` specifies additional reading columns, which are matched by header.
    """
    info_df = get_latest_attributes(workbooks.extract_attribute_rows(parsed_df)).select(
        KEY, *ATTRIBUTES, LABEL
    )
    return Cohort(
        checkpoint(info_df),
        workbooks.extract_reading_rows(parsed_df, extra_columns),
        list(extra_columns),
    )


class Inputs(Protocol):
    """A source of cohorts and a roster that quarantines unreadable input in ``out``."""

    spark: SparkSession
    extra_measures: Sequence[str]

    def cohort(self, kind: str, out: Output) -> Cohort: ...

    def roster(self, out: Output) -> DataFrame: ...


@dataclass(frozen=True)
class TableInputs:
    """Input source backed by Parquet tables."""

    spark: SparkSession
    data_dir: str
    extra_measures: Sequence[str] = ()

    def cohort(self, kind: str, out: Output) -> Cohort:
        return read_cohort(self.spark, self.data_dir, kind, self.extra_measures)

    def roster(self, out: Output) -> DataFrame:
        return read_table(self.spark, self.data_dir, "roster")


@dataclass(frozen=True)
class FileInputs:
    """Input source backed by raw workbooks and roster file lines."""

    spark: SparkSession
    files: DataFrame
    roster_lines: DataFrame | None = None
    extra_measures: Sequence[str] = ()

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        train_dir: str,
        score_dir: str | None = None,
        roster_dir: str | None = None,
        extra_measures: Sequence[str] = (),
    ) -> "FileInputs":
        """Read directories of training workbooks and, optionally, scoring workbooks and rosters."""
        files_df = workbooks.read_workbook_folders(spark, train_dir, score_dir)
        lines_df = rosters.read_roster_folder(spark, roster_dir) if roster_dir else None
        return cls(spark, files_df, lines_df, extra_measures)

    @classmethod
    def from_archive(
        cls, spark: SparkSession, data_dir: str, with_rosters: bool
    ) -> "FileInputs":
        """Read file contents from the archive tables ``workbooks`` and ``roster_files``."""
        files_df = read_table(spark, data_dir, "workbooks")
        if not with_rosters:
            return cls(spark, files_df)
        return cls(
            spark,
            files_df,
            rosters.split_lines(read_table(spark, data_dir, "roster_files")),
        )

    def cohort(self, kind: str, out: Output) -> Cohort:
        return build_workbook_cohort(
            self.unpack(kind, out), {name: name for name in self.extra_measures}
        )

    def unpack(self, kind: str, out: Output) -> DataFrame:
        """Parse workbooks of one kind; quarantine invalid files and null-key attribute rows."""
        parsed_df = checkpoint(workbooks.unpack(self.files.filter(col("kind") == kind)))
        invalid_files_df = workbooks.get_invalid_files(
            workbooks.build_file_report(parsed_df)
        )
        out.write_in_background(f"quarantine/{kind}_workbooks", invalid_files_df)
        null_key_df = workbooks.extract_attribute_rows(parsed_df).filter(isnull(KEY))
        out.write_in_background(f"quarantine/{kind}_unnumbered", null_key_df)
        return parsed_df

    def roster(self, out: Output) -> DataFrame:
        if self.roster_lines is None:
            raise ValueError("Scoring needs roster files")
        roster_df, malformed_df = rosters.parse_lines(self.roster_lines)
        out.write_in_background("quarantine/roster_lines", malformed_df)
        return checkpoint(roster_df.drop("file_name"))


def check_workflow_settings(inputs: Inputs, mode: int, k: int) -> None:
    """Validate a workflow's settings before it reads or writes any data."""
    if mode not in (VALIDATE_MODE, SCORE_MODE):
        raise ValueError(
            f"mode must be {VALIDATE_MODE} to validate or {SCORE_MODE} to score"
        )
    reserved_names = {KEY, LABEL, *ATTRIBUTES, *FEATURES}
    for name in inputs.extra_measures:
        if not name.isidentifier() or name.lower() in reserved_names:
            raise ValueError(
                f"An extra measure needs a plain name of its own, not {name!r}"
            )
        reserved_names.add(name.lower())
    check_feature_count(k, len(FEATURES) + len(inputs.extra_measures))
