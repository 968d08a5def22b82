"""Parse delivered workbooks into typed attribute and reading rows.

``unpack`` opens each file once, on the executors, and emits one row per sheet row. The report
and extract functions are views over its output.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    get,
    lit,
    map_concat,
    map_from_arrays,
    substring_index,
    when,
)

from cohortml.runtime import arrow_schema, create_local_dataframe, spread
from cohortml.schema import KEY, LABEL, SCORE, TEXT_COLUMNS, TRAIN, VITALS
from cohortml.sources.strays import SkippedFile, find_skipped_files, stage_skipped_files
from cohortml.sources.xlsx import SheetRow, Workbook

# Sheet names and the required headers of the readings sheet.
INFO_SHEET = "Info"
READINGS_SHEET = "TPR"
SHEETS = (INFO_SHEET, READINGS_SHEET)
KEY_HEADER = "No"
VITAL_HEADERS = ("T", "P", "R", "NBPS", "NBPD")

STATUS_OK = "ok"
FILE_KEY = ["kind", "file_name"]
FILE_SUFFIX = ".xlsx"
FILE_PATTERN = "*.[xX][lL][sS][xX]"
REPORT_SCHEMA = (
    "file_name string, kind string, status string, info_rows bigint, tpr_rows bigint"
)

_READING_HEADERS = (KEY_HEADER, *VITAL_HEADERS)

# 1-based column positions in the attribute sheet: key, gender, age and label, then the text fields.
_INFO_NUMERIC_POSITIONS = (1, 2, 3, 7)
_INFO_TEXT_POSITIONS = (4, 5, 6)

# Every file produces one row with its status and counts; valid files also produce their sheet rows.
# Sheet rows contain the cells listed above, plus a reading's extra numeric cells keyed by header.
_PARSED_SCHEMA = (
    "file_name string, kind string, received_at timestamp_ntz, "
    "status string, info_rows bigint, tpr_rows bigint, sheet string, sheet_row int, "
    "texts array<string>, numbers array<string>, further map<string,string>"
)
_CELLS_PER_BATCH = 100_000


def read_workbook_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read all .xlsx files in a folder as workbook rows of one kind, ``train`` or ``score``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", FILE_PATTERN)
        .load(folder)
    )
    scanned_df = to_workbook_rows(files, lit(kind))
    skipped_files = find_skipped_files(spark, folder, FILE_SUFFIX)
    return (
        scanned_df.unionByName(read_skipped_files(spark, skipped_files, kind))
        if skipped_files
        else scanned_df
    )


def read_skipped_files(
    spark: SparkSession, strays: Sequence[SkippedFile], kind: str | None = None
) -> DataFrame:
    """Read files that a scan skips as workbook rows. ``kind`` defaults to the folder name."""
    metadata_rows = [
        (index, file.name, kind or file.folder_name, 1000 * file.modified_ms)
        for index, file in enumerate(strays)
    ]
    metadata_df = create_local_dataframe(
        spark, metadata_rows, "number int, file_name string, kind string, micros bigint"
    )
    if not any(file.size for file in strays):
        return metadata_df.select(
            *FILE_KEY, _received_at("micros"), lit(b"").alias("content")
        )
    staged_df = spark.read.format("binaryFile").load(stage_skipped_files(spark, strays))
    staged_df = staged_df.selectExpr(
        "int(substring_index(path, '/', -1)) as number", "content"
    )
    content = coalesce("content", lit(b"")).alias("content")
    return metadata_df.join(staged_df, "number", "left").select(
        *FILE_KEY, _received_at("micros"), content
    )


def read_workbook_folders(
    spark: SparkSession, training: str, scoring: str | None
) -> DataFrame:
    """Read the workbooks in a training folder and an optional scoring folder."""
    training_df = read_workbook_folder(spark, training, TRAIN)
    return (
        training_df.unionByName(read_workbook_folder(spark, scoring, SCORE))
        if scoring
        else training_df
    )


def to_workbook_rows(files: DataFrame, kind: Column) -> DataFrame:
    """Convert a binary file scan to workbook rows. ``received_at`` is the file's mtime in UTC."""
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        kind.alias("kind"),
        _received_at("unix_micros(modificationTime)"),
        "content",
    )


def unpack(workbooks: DataFrame, sheets: Collection[str] = SHEETS) -> DataFrame:
    """Validate every workbook and return the rows of the given ``sheets`` from the valid ones.

    An invalid file is reported through its status and never fails the job.
    """
    schema = arrow_schema(_PARSED_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, cell_count = [], 0
        # A batch can contain thousands of files, so copy them out of Arrow one at a time.
        for file in (
            file.as_py() for batch in batches for file in batch.to_struct_array()
        ):
            for row in parse_workbook_file(sheets=sheets, **file):
                buffer.append(row)
                cell_count += len(_READING_HEADERS) + len(row.get("further", ()))
                if cell_count >= _CELLS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, cell_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files_df = spread(workbooks.select(*FILE_KEY, "received_at", "content"))
    return files_df.mapInArrow(parse_batches, _PARSED_SCHEMA)


def parse_workbook_file(
    content: bytes, sheets: Collection[str] = SHEETS, **metadata
) -> Iterator[dict]:
    """Yield the ``unpack`` output rows for a single file.

    No row may be emitted until the whole file has been validated. Files with more cells than fit
    in one batch are therefore read twice instead of being buffered in memory.
    """
    headers, row_counts, buffer, cell_count = {}, dict.fromkeys(SHEETS, 0), [], 0
    try:
        workbook = Workbook(content)
        for sheet, row in _iter_sheet_rows(workbook, SHEETS):
            if (sheet, row.number) == (READINGS_SHEET, 1):
                headers = headers or _deduplicate_headers(row.texts)
            row_counts[sheet] += row.number > 1
            if (
                sheet in sheets
                and (cell_count := cell_count + len(row.texts)) <= _CELLS_PER_BATCH
            ):
                buffer.append((sheet, row))
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise ZIP, decompression, XML or cell parsing errors.
        yield {**metadata, "status": "unreadable"}
        return
    status = _validate_workbook(workbook, headers.values())
    if status != STATUS_OK:
        yield {**metadata, "status": status}
        return
    yield dict(
        metadata,
        status=STATUS_OK,
        info_rows=row_counts[INFO_SHEET],
        tpr_rows=row_counts[READINGS_SHEET],
    )

    column_by_header = {name: column for column, name in headers.items()}
    numeric_columns = {
        INFO_SHEET: _INFO_NUMERIC_POSITIONS,
        READINGS_SHEET: [*map(column_by_header.get, _READING_HEADERS)],
    }
    extra_headers = {
        column: name for column, name in headers.items() if name not in _READING_HEADERS
    }
    rows = (
        buffer if cell_count <= _CELLS_PER_BATCH else _iter_sheet_rows(workbook, sheets)
    )
    for sheet, (row_number, texts, numbers) in rows:
        if row_number == 1:
            continue
        row = dict(
            metadata,
            sheet=sheet,
            sheet_row=row_number,
            numbers=[*map(numbers.get, numeric_columns[sheet])],
        )
        if sheet == INFO_SHEET:
            row["texts"] = [*map(texts.get, _INFO_TEXT_POSITIONS)]
        elif extra_headers:
            row["further"] = [
                (extra_headers[column], cell)
                for column, cell in numbers.items()
                if column in extra_headers
            ]
        yield row


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its status and, if valid, the row counts of both sheets."""
    status_df = parsed_df.filter(col("status").isNotNull())
    return status_df.select("file_name", "kind", "status", "info_rows", "tpr_rows")


def get_invalid_files(report_df: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their status as the reason."""
    return report_df.filter(col("status") != STATUS_OK).select(
        "file_name", "kind", "status"
    )


def extract_attribute_rows(parsed_df: DataFrame) -> DataFrame:
    """Extract attribute rows, mapping columns by position. Only training files have labels."""
    return parsed_df.filter(col("sheet") == INFO_SHEET).select(
        "file_name",
        "sheet_row",
        "kind",
        _parse_integer("get(numbers, 0)", "bigint").alias(KEY),
        _parse_integer("get(numbers, 1)", "int").alias("gender"),
        _parse_double("get(numbers, 2)").alias("age"),
        *[get("texts", i).alias(name) for i, name in enumerate(TEXT_COLUMNS)],
        when(col("kind") == TRAIN, _parse_integer("get(numbers, 3)", "int")).alias(
            LABEL
        ),
        "received_at",
    )


def extract_reading_rows(
    parsed_df: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract reading rows, mapping columns by header. For duplicate headers, the first is used.

    ``extra_columns`` maps additional output column names to their source headers.
    """
    return parsed_df.filter(col("sheet") == READINGS_SHEET).select(
        "file_name",
        "sheet_row",
        "kind",
        _parse_integer("numbers[0]", "bigint").alias(KEY),
        *[
            _parse_double(f"numbers[{i}]").alias(name)
            for i, name in enumerate(VITALS, start=1)
        ],
        *[
            col("further")[header].try_cast("double").alias(name)
            for name, header in (extra_columns or {}).items()
        ],
    )


def extract_measure_cells(parsed_df: DataFrame, with_vitals: bool = True) -> DataFrame:
    """Unpivot the readings to one row per numeric cell, dropping rows with a null patient key.

    Measures are named by their header. Duplicate headers in a sheet are suffixed .1, .2 and so on.
    """
    measures = coalesce("further", create_map())
    if with_vitals:
        vitals = map_from_arrays(
            lit([*VITAL_HEADERS]), F.slice("numbers", 2, len(VITALS))
        )
        measures = map_concat(vitals, measures)
    key = _parse_integer("numbers[0]", "bigint").alias(KEY)
    return (
        parsed_df.filter(col("sheet") == READINGS_SHEET)
        .select("kind", key, measures.alias("measures"))
        .select("kind", KEY, explode("measures").alias("measure", "digits"))
        .select("kind", KEY, "measure", _parse_double("digits").alias("value"))
        .filter(col(KEY).isNotNull() & col("value").isNotNull())
    )


def _iter_sheet_rows(
    workbook: Workbook, sheets: Collection[str]
) -> Iterator[tuple[str, SheetRow]]:
    return ((sheet, row) for sheet in sheets for row in workbook.rows(sheet))


def _deduplicate_headers(headers: dict[int, str]) -> dict[int, str]:
    """Make headers unique by giving each duplicate after the leftmost the next unused suffix."""
    unique_headers = {}
    used_names = set(headers.values())
    suffixes = {}
    for column, header in sorted(headers.items()):
        name = header
        while header in suffixes and name in used_names:
            suffixes[header] += 1
            name = f"{header}.{suffixes[header]}"
        suffixes.setdefault(header, 0)
        unique_headers[column] = name
        used_names.add(name)
    return unique_headers


def _validate_workbook(workbook: Workbook, headers: Collection[str]) -> str:
    if not workbook.has(INFO_SHEET):
        return "no_info"
    if not workbook.has(READINGS_SHEET):
        return "no_tpr"
    return STATUS_OK if set(_READING_HEADERS) <= set(headers) else "missing_column"


def _received_at(micros_expr: str) -> Column:
    return F.expr(
        f"timestamp_ntz '1970-01-01' + {micros_expr} * interval 1 microsecond as received_at"
    )


def _parse_double(expr: str) -> Column:
    return F.expr(f"try_cast({expr} as double)")


def _parse_integer(expr: str, integer_type: str) -> Column:
    """Parse 12, 12.0 or 1.2E1 as an integer, casting via decimal so long keys keep precision."""
    as_decimal = f"try_cast({expr} as decimal(38, 19))"
    is_integral = f"{as_decimal} % 1 = 0 and try_cast({expr} as double) % 1 = 0"
    return F.expr(
        f"coalesce(try_cast({expr} as {integer_type}),"
        f" if({is_integral}, try_cast({as_decimal} as {integer_type}), null))"
    )
