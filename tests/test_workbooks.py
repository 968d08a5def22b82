import tracemalloc
from datetime import datetime
from decimal import Decimal

import pytest

from cohortml.plans import incremental, ingest
from cohortml.runtime import create_local_dataframe
from cohortml.schema import TABLE_SCHEMAS
from cohortml.sources.folders import Journal
from cohortml.sources.workbooks import unpack, parse_workbook_file
from cohortml.sources.xlsx import Workbook
from cohortml.streaming.workbooks import WorkbookTables
from tests.support.builders import INFO_HEADER, READINGS_HEADER, workbook, write_tables
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, record_calls
from tests.support.memory import collect_with_peak_memory

MONDAY = datetime(2024, 3, 4)
TUESDAY = datetime(2024, 3, 5)
HEADERS_ONLY = {"Info": [INFO_HEADER], "TPR": [READINGS_HEADER]}

EDGE_CASE_SHEETS = {
    "Notes": [["ignored"]],
    "TPR": [
        ["NBPD", "Time", "No", "T", "P", "R", "NBPS", "SpO2", "T", None],
        [70, "noon", 1, 36.5, 80, 16, 120, 98, 38.5, 5],
        [],
        ["", None, 1, "high", None, None, None, 96],
        [None, " "],
        [71, None, 2.5, 37],
        [72, None, "3", 37],
        [None, None, 2**63 - 1],
    ],
    "Info": [
        ["whatever", "the", "header", "says"],
        [1, 0, 64.5, " Two\nlines ", 12, "\U00020000", 1],
        ["", ""],
        [Decimal("1.2E1"), Decimal("1.0"), "old", "", " ", None, 9],
        [2**63, 2**31, None, None, None, None, 0.5],
        [None] * 7 + ["beyond the columns"],
    ],
}


def write_workbook_archive(tmp_path, kind="train", **contents):
    files = [(name, kind, MONDAY, content) for name, content in contents.items()]
    return write_tables(tmp_path, workbooks=files)


def make_patient_workbook(*rows):
    return workbook({**HEADERS_ONLY, "Info": [INFO_HEADER, *rows]})


def test_report_assigns_first_matching_status_to_each_file(spark, tmp_path):
    # The corrupt and malformed files are synthetic test cases.
    folder = write_workbook_archive(
        tmp_path,
        odd=workbook(EDGE_CASE_SHEETS),
        headers=workbook(HEADERS_ONLY),
        cut=workbook(EDGE_CASE_SHEETS)[:-40],
        text=b"not a workbook",
        nothing=b"",
        broken_xml=workbook({"Info": "<row>"}),
        wrong_case=workbook({"info": [], "tpr": []}),
        one_sheet=workbook({"Info": []}),
        padded=workbook({"Info": [], "TPR": [["No ", *READINGS_HEADER[1:]]]}),
        late_header=workbook({"Info": [], "TPR": [[], READINGS_HEADER]}),
    )
    error_statuses = {
        **dict.fromkeys(["cut", "text", "nothing", "broken_xml"], "unreadable"),
        "wrong_case": "no_info",
        "one_sheet": "no_tpr",
        "padded": "missing_column",
        "late_header": "missing_column",
    }
    quarantined = [(name, "train", status) for name, status in error_statuses.items()]
    valid_files = [("odd", "train", "ok", 4, 6), ("headers", "train", "ok", 0, 0)]

    report = ingest.workbook_report(spark, folder, f"{tmp_path}/out")
    assert_same_rows(
        report, valid_files + [(*file, None, None) for file in quarantined]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine/workbooks"), quarantined
    )


def test_reading_columns_are_mapped_by_header(spark, tmp_path):
    readings = ingest.workbook_ingest(
        spark, write_workbook_archive(tmp_path, a=workbook(EDGE_CASE_SHEETS), b=b"junk")
    )
    expected = [
        (2, 1, 36.5, 80.0, 16.0, 120.0, 70.0),
        (4, 1, None, None, None, None, None),
        (5, None, None, None, None, None, None),
        (6, None, 37.0, None, None, None, 71.0),
        (7, None, 37.0, None, None, None, 72.0),
        (8, 2**63 - 1, None, None, None, None, None),
    ]
    assert_same_rows(readings.drop("file_name", "kind"), expected)


@pytest.mark.parametrize(
    ("kind", "shared_strings"), [("train", True), ("score", False)]
)
def test_attribute_columns_are_mapped_by_position(
    spark, tmp_path, kind, shared_strings
):
    folder = write_workbook_archive(
        tmp_path, kind, a=workbook(EDGE_CASE_SHEETS, shared_strings)
    )
    first_target, second_target = (1, 9) if kind == "train" else (None, None)
    expected = [
        (2, 1, 0, 64.5, " Two\nlines ", "12", "\U00020000", first_target),
        (4, 12, 1, None, None, " ", None, second_target),
        (5, *[None] * 7),
        (6, *[None] * 7),
    ]
    attributes = ingest.workbook_ingest_named(spark, folder)
    assert_same_rows(attributes.drop("file_name", "kind"), expected)


def test_any_numeric_column_with_a_header_is_a_measure(spark, tmp_path):
    folder = write_workbook_archive(
        tmp_path, a=workbook(EDGE_CASE_SHEETS), resent=workbook(EDGE_CASE_SHEETS)
    )
    means = {
        "T": 36.5,
        "T.1": 38.5,
        "SpO2": 97,
        "P": 80,
        "R": 16,
        "NBPS": 120,
        "NBPD": 70,
    }
    cell_counts = dict.fromkeys(means, 2) | {"SpO2": 4}
    expected = [("train", 1, name, cell_counts[name], means[name]) for name in means]
    assert_same_rows(ingest.workbook_measure_means(spark, folder), expected)


def test_parses_rich_text_and_cells_without_references():
    text_runs = "<r><t>a</t></r><r><t>b_x000D_</t></r><rPh><t>hint</t></rPh>"
    xml = (
        f'<row><c t="inlineStr"><is>{text_runs}</is></c><c/><c t="b"><v>1</v></c></row>'
        '<row><c r="AA2"><f>1+1</f><v>2</v></c></row>'
    )
    expected = [(1, {1: "ab\r", 3: "1"}, {}), (2, {27: "2"}, {27: "2"})]
    assert list(Workbook(workbook({"Sheet": xml})).rows("Sheet")) == expected


def test_duplicate_headers_get_first_unused_suffix():
    sheet = [[*READINGS_HEADER, "X", "X", "X.1", "X", "No"], list(range(11))]
    *_, reading = parse_workbook_file(workbook({"Info": [], "TPR": sheet}))
    assert dict(reading["further"]) == {
        "X": "6",
        "X.2": "7",
        "X.1": "8",
        "X.3": "9",
        "No.1": "10",
    }


def test_two_pass_parse_of_large_files_matches_buffered_parse(monkeypatch):
    content = workbook(EDGE_CASE_SHEETS)
    buffered_rows = list(parse_workbook_file(content))
    monkeypatch.setattr("cohortml.sources.workbooks._CELLS_PER_BATCH", 5)
    monkeypatch.setattr("cohortml.sources.xlsx._READ_BYTES", 7)
    assert list(parse_workbook_file(content)) == buffered_rows
    without_readings = [row for row in buffered_rows if row.get("sheet") != "TPR"]
    assert list(parse_workbook_file(content, ["Info"])) == without_readings


def test_cells_in_last_column_keep_peak_memory_bounded(monkeypatch):
    monkeypatch.setattr("cohortml.sources.workbooks._CELLS_PER_BATCH", 1_000)
    last_column_xml = "".join(
        f'<row r="{n}"><c r="XFD{n}"><v>1</v></c></row>' for n in range(2, 20_002)
    )
    content = workbook({"Info": last_column_xml, "TPR": [READINGS_HEADER]})
    tracemalloc.start()
    row_count = sum(1 for _ in parse_workbook_file(content))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 20_001 and peak_bytes < 8 << 20


def test_unpack_does_not_copy_input_batch(spark, monkeypatch):
    # Dummy file contents; only their size matters.
    rows = [(f"{i}.xlsx", "train", MONDAY, bytes(100_000)) for i in range(100)]
    files_df = create_local_dataframe(spark, rows, TABLE_SCHEMAS["workbooks"])
    map_calls = record_calls(monkeypatch, type(files_df), "mapInArrow")
    unpack(files_df)
    ((_, map_fn, _),) = map_calls

    (report,), peak_bytes = collect_with_peak_memory(
        map_fn(files_df.toArrow().combine_chunks().to_batches())
    )
    assert report["status"].to_pylist() == ["unreadable"] * len(rows)
    assert peak_bytes < 1 << 20


def test_report_includes_every_workbook_in_directory(spark, tmp_path):
    valid_names = ["ward 7+100%.XLSX", "_ward7.xlsx", ".hidden.xlsx"]
    for name in valid_names:
        (tmp_path / name).write_bytes(workbook(EDGE_CASE_SHEETS))
    (tmp_path / "empty.xlsx").touch()
    (tmp_path / "notes.txt").write_text("not picked up")
    expected = [(name, "score", "ok", 4, 6) for name in valid_names]
    report = ingest.workbook_report(spark, str(tmp_path), kind="score")
    assert_same_rows(
        report, [*expected, ("empty.xlsx", "score", "unreadable", None, None)]
    )


WORKBOOK_VERSIONS = [
    (
        "z",
        "train",
        MONDAY,
        make_patient_workbook([1, 0, 50, "old"], [2, 0, 51], [None, 1, 52]),
    ),
    ("a", "train", TUESDAY, make_patient_workbook([1, 1, 60], [3, 0, 61])),
    (
        "b",
        "train",
        TUESDAY,
        make_patient_workbook([3, 0, 70], [3, 1, 71, None, None, None, 1]),
    ),
    ("c", "score", MONDAY, make_patient_workbook([1, 0, 80])),
]
EXPECTED_LATEST = [
    ("train", 1, 1, 60.0, None, None, None, None, "a", 2),
    ("train", 2, 0, 51.0, None, None, None, None, "z", 1),
    ("train", 3, 1, 71.0, None, None, None, 1, "b", 3),
    ("score", 1, 0, 80.0, None, None, None, None, "c", 1),
]


def test_upsert_keeps_the_latest_version(spark, tmp_path):
    folder = write_tables(tmp_path, workbooks=WORKBOOK_VERSIONS)
    assert_same_rows(incremental.info_upsert(spark, folder), EXPECTED_LATEST)


def test_upsert_handles_out_of_order_overlapping_and_interrupted_loads(
    spark, tmp_path, monkeypatch
):
    def load_files(files):
        tables = WorkbookTables(spark, str(tmp_path))
        tables.merge(create_local_dataframe(spark, files, TABLE_SCHEMAS["workbooks"]))
        return tables

    load_files(WORKBOOK_VERSIONS[2:])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        record_calls(patch, Journal, "append", stop_after=0)
        load_files(WORKBOOK_VERSIONS[:3])
    tables = load_files(WORKBOOK_VERSIONS[:3])
    assert_same_rows(tables.patients(), EXPECTED_LATEST)
    missing_key_df = tables.store.read("quarantine/unnumbered")
    assert_same_rows(missing_key_df.select("file_name", "sheet_row"), [("z", 4)])
