from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.java_gateway import JavaMember
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortml.plans.preparation import feature_table
from cohortml.runtime import (
    CHECKPOINT_DIR_KEY,
    session_settings,
    get_shared_dir,
    create_local_dataframe,
)
from cohortml.schema import KEY
from cohortml.sources import buckets
from cohortml.sources.buckets import BatchKeys
from cohortml.sources.folders import Folder, Journal
from cohortml.sources.output import Output
from cohortml.sources.store import TableStore, TableSpec
from cohortml.sources.strays import find_skipped_files
from cohortml.sources.tables import read_table
from tests.support.builders import write_tables
from tests.support.compare import assert_same_rows
from tests.support.faults import record_calls

SCHEMA = "patient_no bigint, target bigint"
TABLES = {
    "sums": TableSpec(
        SCHEMA, lambda df: df.groupBy(KEY).agg(F.sum("target").alias("target"))
    ),
    "log": TableSpec(SCHEMA),
    "last": TableSpec(SCHEMA, replaced=True),
}


def test_store_merge_is_idempotent_across_compactions(spark, tmp_path):
    for batch_id in (0, 1, 0, 2, 3, 1):
        store = TableStore(spark, str(tmp_path), TABLES, compact_every=2)
        batch_df = create_local_dataframe(
            spark, [(batch_id % 2, 10 + batch_id)], SCHEMA
        )
        store.merge(f"delivery {batch_id}", dict.fromkeys(TABLES, batch_df))

    assert store.deliveries() == [f"delivery {batch_id}" for batch_id in range(4)]
    assert_same_rows(store.read("sums"), [(0, 22), (1, 24)])
    assert_same_rows(store.read("log"), [(0, 10), (1, 11), (0, 12), (1, 13)])
    assert_same_rows(store.read("last"), [(1, 13)])
    active_files = [file for name in TABLES for file in store.read(name).inputFiles()]
    assert {Path(path).parent.name for path in store.superseded()} == set(TABLES)
    assert not any(
        folder in file for folder in store.superseded() for file in active_files
    )


def count_scanned_rows(df):
    """Run the query and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_small_batches_avoid_full_store_scan_and_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 32 << 10)
    tables = {"sums": replace(TABLES["sums"], looked_up_by=[KEY])}
    store = TableStore(spark, str(tmp_path), tables, compact_every=2)
    store.merge(
        "history", {"sums": spark.range(200_000).selectExpr(f"id {KEY}", "1L target")}
    )
    initial_files = set(store.read("sums").inputFiles())
    batch_df = create_local_dataframe(spark, [(i * 7, 1) for i in range(12)], SCHEMA)
    for batch_id in range(6):
        store.merge(f"batch {batch_id}", {"sums": batch_df})

    files = set(store.read("sums").inputFiles())
    assert initial_files < files and len({Path(file).parent for file in files}) <= 3
    journal_reads = record_calls(monkeypatch, Journal, "_entry")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = TableStore(spark, str(tmp_path), tables).read(
            "sums", BatchKeys(batch_df.select(KEY))
        )
        assert 12 <= count_scanned_rows(matched_df) < 50_000
    assert_same_rows(matched_df, [(i * 7, 7) for i in range(12)])
    assert len({entry_no for _, entry_no in journal_reads}) == 1


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("bacteria"), "train_info.bacteria is absent"),
        (lambda df: df.withColumn("age", lit("old")), "train_info.age is string"),
    ],
)
def test_schema_error_names_missing_or_mistyped_column(
    spark, odd_tables, tmp_path, change, complaint
):
    data_dir = write_tables(tmp_path, train_tpr=[])
    invalid_df = change(read_table(spark, odd_tables, "train_info"))
    invalid_df.write.parquet(f"{data_dir}/train_info.parquet")
    with pytest.raises(ValueError, match=complaint):
        feature_table(spark, data_dir)


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("entry", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("entry", b"second")
    assert folder.read("entry") == b"first"


def test_finds_skipped_files_without_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    skipped_files = {
        "empty.xlsx": 0,
        "_both.XLSX": 0,
        "_a [1].xlsx": 3,
        ".line\nbreak.xlsx": 2,
    }
    other_files = {
        f"{prefix}{i}_.xlsx": 1 for prefix in " %-0Z[^`a\xe9" for i in range(200)
    }
    other_files |= {"empty.txt": 0, "_SUCCESS": 0}
    for name, size in (skipped_files | other_files).items():
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "_folder.xlsx").mkdir()

    jvm_calls = record_calls(monkeypatch, JavaMember, "__call__")
    found = find_skipped_files(spark, str(tmp_path), ".xlsx")
    assert len(jvm_calls) < len(other_files) / 5
    assert sorted((file.name, file.size) for file in found) == sorted(
        skipped_files.items()
    )
    for folder in ("_folder.xlsx", "absent"):
        assert find_skipped_files(spark, str(tmp_path / folder), ".xlsx") == []


def test_write_result_overwrites_previous_result(spark, tmp_path):
    for rows in (
        [(patient_no, 0) for patient_no in range(9)],
        [(5, 1), (5, 1), (2**40, 0)],
    ):
        with Output(spark, str(tmp_path), "test") as out:
            written_df = out.write_result(create_local_dataframe(spark, rows, SCHEMA))

    assert_same_rows(written_df, rows)
    file_contents = [
        path.read_bytes() for path in Path(tmp_path, "result").glob("*.csv")
    ]
    assert all(content.startswith(b"No,Target\n") for content in file_contents)
    lines = sorted(
        line for content in file_contents for line in content.splitlines(True)[1:]
    )
    assert lines == [b"1099511627776,0\n", b"5,1\n", b"5,1\n"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    notes = tmp_path / "features" / "notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep me")
    with pytest.raises(FileExistsError), Output(spark, str(tmp_path), "test") as out:
        out.write("features", spark.range(1))
    assert notes.read_text() == "keep me"


def test_background_write_failure_propagates(spark, tmp_path):
    failing_df = spark.range(1).selectExpr("int(raise_error('broken')) as n")
    out = Output(spark, str(tmp_path), "test")
    with pytest.raises(PySparkException, match="broken"), out:
        out.write_in_background("table", failing_df)


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
