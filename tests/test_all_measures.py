"""Test the jobs that discover measures from workbooks. All patients and measures are synthetic."""

import numpy as np
import pandas as pd
import pytest

from cohortml.operators.folds import FoldPlan
from cohortml.plans.all_measures import score_all_measures, validate_all_measures
from cohortml.plans.preparation_sql import JOINT_FEATURE_TABLE
from cohortml.schema import FEATURES
from tests.support import brute_force
from tests.support.builders import (
    INFO_HEADER,
    READINGS_HEADER,
    make_cohort_rows,
    make_cohort_workbook,
    workbook,
    write_tables,
)
from tests.support.compare import assert_same_rows, query_to_pandas

COHORTS = {
    "train": make_cohort_rows(range(200), seed=1),
    "score": make_cohort_rows(range(500, 540), seed=2),
}

# Two names differ only in case, one collides with a feature, and one is not a valid column name.
MEASURES = ["O2 `%'.x", "SpO2", "age", "spo2"]
PLAN = FoldPlan(folds=2, repeats=1)


def make_extra_measures(split: str, headers: list[str]) -> pd.DataFrame:
    """Generate one value per patient and header, higher for positives and with some missing."""
    info = COHORTS[split][0]
    rng = np.random.default_rng(0)
    labels = np.array([row[-1] for row in info])
    values = pd.DataFrame(index=[row[0] for row in info])
    for header in headers:
        samples = (90 + 40 * rng.normal(size=len(info)) + 30 * labels).round(2)
        is_missing = (
            labels == 0 if header == "positives only" else rng.random(len(info)) < 0.1
        )
        values[header] = np.where(is_missing, np.nan, samples)
    return values


def write_cohort_workbooks(folder, split: str, headers: list[str]) -> pd.DataFrame:
    (info, readings), values = COHORTS[split], make_extra_measures(split, headers)
    cells = values.astype(object).where(values.notna(), None)
    rows = [
        (patient_no, *vitals, *cells.loc[patient_no])
        for patient_no, _, _, *vitals in readings
    ]
    sheets = {
        "Info": [INFO_HEADER, *info],
        "TPR": [[*READINGS_HEADER, *headers], *rows],
    }
    (folder / split).mkdir()
    (folder / split / "cohort.xlsx").write_bytes(workbook(sheets))
    (folder / split / "junk.xlsx").write_bytes(b"made-up junk")
    return values


@pytest.fixture(scope="module")
def ten_features(tmp_path_factory) -> pd.DataFrame:
    table_names = ["train_info", "train_tpr", "score_info", "score_tpr"]
    tables = dict(zip(table_names, [*COHORTS["train"], *COHORTS["score"]]))
    roster = [(row[0], None) for row in tables["score_info"]]
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables, roster=roster)
    return (
        query_to_pandas(JOINT_FEATURE_TABLE, data_dir)
        .set_index("patient_no")
        .sort_index()
    )


def test_validation_uses_all_measures_as_candidates_on_complete_cases(
    spark, tmp_path, ten_features
):
    values = write_cohort_workbooks(tmp_path, "train", MEASURES[::-1])[
        MEASURES
    ].dropna()
    result_df = validate_all_measures(
        spark, f"{tmp_path}/train", f"{tmp_path}/out", PLAN, True
    )
    rows = {(row.model, row.k): row for row in result_df.collect()}
    patients = ten_features.loc[values.index]
    x = np.hstack([patients[list(FEATURES)], values]).astype(float)
    y = patients.target.to_numpy(int)
    assert len(rows) == 4 * 13
    assert {row[2:6] for row in rows.values()} == {
        (",".join(MEASURES), 2, len(y), y.sum())
    }

    folds = (
        pd.read_parquet(tmp_path / "out/folds")
        .set_index("patient_no")
        .fold[values.index]
    )
    metrics = [
        brute_force.metrics(
            y[held_out],
            brute_force.naive_bayes_log_odds(x[~held_out], y[~held_out], x[held_out])
            > 0,
        )
        for held_out in (folds == 0, folds == 1)
    ]
    assert rows["naive_bayes", 14][6:8] == pytest.approx(np.mean(metrics, axis=0)[4:])
    selections = pd.read_parquet(tmp_path / "out/selections").query("k == 14")
    assert set(selections.features) == {",".join([*FEATURES, *MEASURES])}
    assert set(pd.read_parquet(tmp_path / "out/quarantine/patients").defect) == set(
        MEASURES
    )


def test_scoring_ignores_measures_missing_from_model_or_patient(
    spark, tmp_path, ten_features
):
    train_measures = write_cohort_workbooks(
        tmp_path, "train", [*MEASURES, "positives only"]
    )[MEASURES]
    score_measures = write_cohort_workbooks(
        tmp_path, "score", ["new", *MEASURES[1:], "positives only"]
    )
    score_measures = score_measures.reindex(columns=MEASURES)
    x, x_test = (
        np.hstack([ten_features.loc[values.index, list(FEATURES)], values]).astype(
            float
        )
        for values in (train_measures, score_measures)
    )
    y = ten_features.target[train_measures.index].to_numpy(int)
    scores = []
    for label in (0, 1):
        variance = np.nanvar(x[y == label], axis=0) + 1e-9 * np.nanvar(x, axis=0).max()
        centered = x_test - np.nanmean(x[y == label], axis=0)
        deviance = np.nansum(
            np.log(2 * np.pi * variance) + centered**2 / variance, axis=1
        )
        scores.append(np.log(np.mean(y == label)) - deviance / 2)
    expected = [
        (patient_no, ",".join(MEASURES), n_measures, log_odds, int(log_odds > 0))
        for (patient_no, n_measures), log_odds in zip(
            score_measures.count(axis=1).items(), scores[1] - scores[0]
        )
    ]
    assert_same_rows(
        score_all_measures(spark, str(tmp_path), from_folders=True), expected
    )


def test_scoring_uses_base_features_when_no_extra_measures_exist(
    spark, tmp_path, ten_features
):
    for split, cohort in COHORTS.items():
        (tmp_path / split).mkdir()
        (tmp_path / split / "cohort.xlsx").write_bytes(make_cohort_workbook(*cohort))
    train_pdf, score_pdf = (
        ten_features[ten_features.origin == split] for split in COHORTS
    )
    x, x_test = (pdf[list(FEATURES)].to_numpy(float) for pdf in (train_pdf, score_pdf))
    log_odds = brute_force.naive_bayes_log_odds(
        x, train_pdf.target.to_numpy(int), x_test
    )
    expected = [
        (patient_no, "", 0, logit, int(logit > 0))
        for patient_no, logit in zip(score_pdf.index, log_odds)
    ]
    assert_same_rows(
        score_all_measures(spark, str(tmp_path), from_folders=True), expected
    )
