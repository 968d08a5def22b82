import pytest

from cohortml.plans.ingest import roster_scan
from cohortml.runtime import session_settings
from tests.support.builders import write_tables
from tests.support.compare import assert_same_rows

# These malformed lines are synthetic test data.
MALFORMED_LINES = [
    "No,Target",
    ",",
    "4",
    "4,,",
    " 4,",
    "4x,",
    "4.0,",
    '"4,',
    "4,x",
    "\u0664,",
]
MALFORMED_LINES += [f"{2**63},", f"4,{2**31}"]
FILES = {
    "ward 1+2%.csv": '\ufeffNo,Target\r\n1,\r\n"2",""\r\n\r\n1,\r\n+3,"-1"',
    "bad.csv": "\n".join(["No,Target", *MALFORMED_LINES, ""]),
    "no header.csv": "8,\n9,\n",
    "only header.csv": "No,Target\r\n",
    "_hidden name.csv": "No,Target\n10,",
    "empty.csv": "",
}
EXPECTED_ENTRIES = [
    *[
        ("ward 1+2%.csv", *entry)
        for entry in [(1, None), (2, None), (1, None), (3, -1)]
    ],
    ("no header.csv", 9, None),
    ("_hidden name.csv", 10, None),
]


@pytest.mark.parametrize("csv_folder", [False, True])
def test_parses_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path, csv_folder
):
    data_dir = write_tables(tmp_path / "in", roster_files=list(FILES.items()))
    for name, content in FILES.items():
        (tmp_path / "in" / name).write_bytes(content.encode())

    assert_same_rows(
        roster_scan(spark, data_dir, f"{tmp_path}/out", csv_folder), EXPECTED_ENTRIES
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/roster_lines")
    assert_same_rows(quarantine_df, [("bad.csv", line) for line in MALFORMED_LINES])


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "No,Target\n" + "".join(f"{n},\n" for n in range(30_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 90_000}):
        entries_df = roster_scan(spark, str(tmp_path), csv_folder=True)
    assert len(entries_df.inputFiles()) > 1
    assert sorted(row.patient_no for row in entries_df.collect()) == list(range(30_000))
