"""Test data builders. All patients, conditions and files are synthetic."""

import io
import math
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortml.runtime import create_local_dataframe
from cohortml.schema import TABLE_SCHEMAS

INFO_HEADER = [
    "No",
    "Gender",
    "Age",
    "Comorbidities",
    "Antibiotics",
    "Bacteria",
    "Target",
]
READINGS_HEADER = ["No", "T", "P", "R", "NBPS", "NBPD"]

EDGE_CASE_TEXTS = [None, "", " ", "0", "a", "B", "a ", "\u00e9", "e\u0301", 'x,"y"\nz']
# These two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS += ["\uff21", "\U00020000"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the input table's declared schema."""
    fields = dict(field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema), path
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_cohort_rows(patient_nos: range, seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate labelled patient attributes and readings, with shifted vitals for positive patients."""
    rng = np.random.default_rng(seed)
    info, readings = [], []
    for patient_no in patient_nos:
        label = int(rng.random() < 0.3)
        texts = [
            EDGE_CASE_TEXTS[rng.integers(count)]
            for count in (len(EDGE_CASE_TEXTS), 4, 3 + 2 * label)
        ]
        gender = int(rng.integers(2))
        age = float(rng.integers(20, 90))
        info.append((patient_no, gender, age, *texts, label))
        baseline = rng.normal(size=5) + label * np.array([1.2, 1.0, 0.7, -0.5, 0.0])
        for _ in range(rng.integers(1, 5)):
            z_scores = baseline + rng.normal(size=5) / 3
            vitals = [37, 80, 18, 120, 70] + z_scores * [0.6, 12, 3, 15, 9]
            measured_at = datetime(2024, 1, 1) + timedelta(
                hours=int(rng.integers(8700))
            )
            readings.append(
                (
                    patient_no,
                    measured_at,
                    measured_at + timedelta(hours=1),
                    *vitals.round(1).tolist(),
                )
            )
    return info, readings


def make_dirty_rows() -> dict[str, list[tuple]]:
    """Generate all input tables with every kind of data quality issue their schemas allow."""
    tables = {}
    for split, patient_nos in (("train", range(1, 241)), ("score", range(231, 291))):
        info, readings = make_cohort_rows(patient_nos, seed=len(patient_nos))
        info += [
            (901, None, 50.0, "only in a dropped row", None, None, 0),
            (902, 1, math.nan, None, None, None, 1),
            (903, 1, math.inf, None, None, None, 0),
            (904, 0, 60.0, None, None, None, None),
            (905, 0, 61.0, None, None, None, 9),
            (906, 0, 62.0, "no readings", None, None, 1),
            (907, 1, 63.0, "no pressure", None, None, 0),
            (-(2**62), 1, 0.0, f"only in {split}", f"new {split} drug", "x" * 5000, 1),
        ]
        normal_vitals = (36.8, 70.0, 16.0, 118.0, 72.0)
        readings += [
            (no, None, None, *normal_vitals)
            for no in (*range(901, 906), -(2**62), 999, None)
        ]
        readings += [(907, None, None, 37.0, 75.0, 17.0, math.nan, None)]
        readings += [
            (patient_nos[0], None, None, math.inf, -math.inf, None, math.nan, None)
        ]
        readings += readings[:1] * (len(readings) // 2)
        tables[f"{split}_info"], tables[f"{split}_tpr"] = info, readings

    tables["score_info"].append((950, 1, 40.0, "A patient off the roster", None, None))
    roster_nos = [
        *range(231, 280),
        *[235] * 30,
        *range(901, 908),
        -(2**62),
        999,
        12345,
        None,
        None,
    ]
    tables["roster"] = [
        *[(patient_no, None) for patient_no in roster_nos],
        (240, 1),
        (241, 7),
    ]
    tables["roster_files"] = [
        (
            "a.csv",
            '\ufeffNo,Target\r\n1,\r\n"2",""\r\n\r\n+3,-1\r\nNo,Target\r\n4,,x\r\n1,',
        ),
        ("b.csv", f"No,Target\n 5,\n6\n,\n{2**63},\n{-(2**63)},\n7,{2**31}\n8.0,\n"),
        ("c.csv", "No,Target"),
    ]
    return tables


def make_feature_table(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, folds: np.ndarray | None = None
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a DataFrame with feature columns x0, x1, ... and the names of those columns."""
    feature_cols = tuple(f"x{i}" for i in range(x.shape[1]))
    schema = "patient_no bigint, target int, " + ", ".join(
        f"{name} double" for name in feature_cols
    )
    rows = [(i, int(y[i]), *x[i].tolist()) for i in range(len(y))]
    if folds is not None:
        rows = [(*row, fold) for row, fold in zip(rows, folds.tolist())]
        schema += ", folds array<smallint>"
    return create_local_dataframe(spark, rows, schema), feature_cols


def workbook(sheets: dict[str, list], shared_strings: bool = True) -> bytes:
    """Build an .xlsx file. Each sheet is a list of rows or raw row XML; None cells are omitted."""
    string_table = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, int | float | Decimal):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        string_table.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        non_null = [
            (chr(65 + i), value) for i, value in enumerate(values) if value is not None
        ]
        cells = "".join(
            render_cell(f"{column}{row_number}", value) for column, value in non_null
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="id{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{items}</Relationships>'

    parts = {}
    for i, rows in enumerate(sheets.values()):
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*item) for item in enumerate(rows, 1))
        )
        parts[f"xl/tab{i}.xml"] = _xml_document(
            "worksheet", f"<sheetData>{xml}</sheetData>"
        )
    targets = [("worksheet", f"/{part}") for part in parts]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="id{i}"/>' for i, name in enumerate(sheets)
    )
    parts["xl/book.xml"] = _xml_document("workbook", f"<sheets>{sheets_xml}</sheets>")
    parts["xl/strings.xml"] = _xml_document("sst", "".join(string_table))
    parts["xl/_rels/book.xml.rels"] = render_relationships(
        *targets, ("sharedStrings", "strings.xml")
    )
    parts["_rels/.rels"] = render_relationships(("officeDocument", "xl/book.xml"))

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_cohort_workbook(info: list[tuple], readings: list[tuple]) -> bytes:
    """Build a workbook from patient attributes and readings given in the input table schemas."""
    vitals = [(patient_no, *values) for patient_no, _, _, *values in readings]
    return workbook({"Info": [INFO_HEADER, *info], "TPR": [READINGS_HEADER, *vitals]})


def _xml_document(tag: str, content: str) -> str:
    return f'<{tag} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{content}</{tag}>'
