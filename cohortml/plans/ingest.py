"""Jobs that ingest raw workbooks and roster files.

By default the files are read from the archive tables ``workbooks`` and ``roster_files`` in
``data_dir``. If ``kind`` is set, the workbook jobs instead read ``data_dir`` as a directory of
.xlsx files of that kind.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from cohortml.plans.cohorts import build_training_features
from cohortml.plans.inputs import FileInputs
from cohortml.runtime import checkpoint
from cohortml.schema import KEY, TRAIN
from cohortml.sources import rosters, workbooks
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table


def workbook_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Validate each workbook, report its row counts and quarantine invalid files."""
    with Output(spark, output, "workbook_report") as out:
        parsed_df = workbooks.unpack(read_workbooks(spark, data_dir, kind), sheets=())
        report_df = out.write("report", workbooks.build_file_report(parsed_df))
        out.write_in_background(
            "quarantine/workbooks", workbooks.get_invalid_files(report_df)
        )
        return report_df


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Load the vital-sign sheets of all workbooks into one typed table."""
    with Output(spark, output, "workbook_ingest") as out:
        parsed_df = _parse_and_quarantine(
            read_workbooks(spark, data_dir, kind), workbooks.READINGS_SHEET, out
        )
        return out.write("readings", workbooks.extract_reading_rows(parsed_df))


def workbook_ingest_named(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Load all workbooks' attribute sheets into one typed table, mapping columns by position."""
    with Output(spark, output, "workbook_ingest_named") as out:
        parsed_df = _parse_and_quarantine(
            read_workbooks(spark, data_dir, kind), workbooks.INFO_SHEET, out
        )
        return out.write(
            "attributes",
            workbooks.extract_attribute_rows(parsed_df).drop("received_at"),
        )


def workbook_measure_means(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    """Average each numeric vital-sign column per patient, including columns not in the schema."""
    files_df = read_workbooks(spark, data_dir, kind)
    cells_df = workbooks.extract_measure_cells(
        workbooks.unpack(files_df, [workbooks.READINGS_SHEET])
    )
    return cells_df.groupBy("kind", KEY, "measure").agg(
        count("*").alias("readings"), avg("value").alias("mean")
    )


def workbook_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Build and write the feature table directly from the training workbooks."""
    with Output(spark, output, "workbook_feature_table") as out:
        cohort = FileInputs(spark, read_workbooks(spark, data_dir, kind)).cohort(
            TRAIN, out
        )
        return out.write("features", build_training_features(cohort, out))


def roster_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: bool = False,
) -> DataFrame:
    """Read the roster files and quarantine malformed lines.

    If ``csv_folder`` is true, ``data_dir`` is read as a directory of raw CSV files.
    """
    with Output(spark, output, "roster_scan") as out:
        if csv_folder:
            lines_df = rosters.read_roster_folder(spark, data_dir)
        else:
            lines_df = rosters.split_lines(read_table(spark, data_dir, "roster_files"))
        roster_df, malformed_df = rosters.parse_lines(lines_df)
        out.write_in_background("quarantine/roster_lines", malformed_df)
        return out.write("roster", roster_df)


def read_workbooks(spark: SparkSession, data_dir: str, kind: str | None) -> DataFrame:
    if kind is None:
        return read_table(spark, data_dir, "workbooks")
    return workbooks.read_workbook_folder(spark, data_dir, kind)


def _parse_and_quarantine(files_df: DataFrame, sheet: str, out: Output) -> DataFrame:
    parsed_df = checkpoint(workbooks.unpack(files_df, [sheet]))
    invalid_files_df = workbooks.get_invalid_files(
        workbooks.build_file_report(parsed_df)
    )
    out.write_in_background("quarantine/workbooks", invalid_files_df)
    return parsed_df
