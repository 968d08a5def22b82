"""Read rosters: CSV files that list the patients to score, with an empty label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from cohortml.schema import KEY, LABEL
from cohortml.sources.strays import find_skipped_files, stage_skipped_files

# Two optionally quoted fields: an integer key and an integer or empty label. Spark's CSV parser
# is too lenient for this validation because it also accepts non-ASCII digits.
_VALID_LINE_PATTERN = r'\A("?)([+-]?[0-9]+)\1,("?)([+-]?[0-9]+|)\3\z'


def read_roster_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-header lines of every .csv file in a folder. Large files are read in splits."""
    lines_df = _read_lines(spark, folder, "*.[cC][sS][vV]")
    hidden_files = [
        file for file in find_skipped_files(spark, folder, ".csv") if file.size
    ]
    if not hidden_files:
        return lines_df
    original_name = lit([file.name for file in hidden_files])[
        col("file_name").cast("int")
    ]
    staged_df = _read_lines(spark, stage_skipped_files(spark, hidden_files), "*")
    return lines_df.union(staged_df.withColumn("file_name", original_name))


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_name`` and ``content`` rows into one row per line, skipping the header."""
    lines_df = files_df.select("file_name", posexplode(split("content", r"\r?\n")))
    return lines_df.where("pos > 0").select("file_name", col("col").alias("line"))


def parse_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid roster entries and the malformed lines. Empty lines are dropped."""
    key, label = (
        regexp_extract("line", _VALID_LINE_PATTERN, group) for group in (2, 4)
    )
    parsed_df = lines_df.where(col("line") != "").withColumns(
        {KEY: key.try_cast("bigint"), LABEL: label.try_cast("int")}
    )
    is_valid = col(KEY).isNotNull() & ((label == "") | col(LABEL).isNotNull())
    valid_df = parsed_df.where(is_valid).select("file_name", KEY, LABEL)
    return valid_df, parsed_df.where(~is_valid).select("file_name", "line")


def _read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    lines_df = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        (col("_metadata.file_block_start") == 0).alias("in_first_part"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines_df.mapInPandas(_skip_headers, "file_name string, line string")


def _skip_headers(frames):
    """Drop the first line of each file. Relies on scans preserving line order within a split."""
    seen_files = set()
    for frame in frames:
        names = frame["file_name"][frame["in_first_part"]].drop_duplicates()
        yield frame.drop(
            index=names.index[~names.isin(seen_files)], columns="in_first_part"
        )
        seen_files.update(names)
