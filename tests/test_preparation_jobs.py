"""Test the outputs, input validation and approximations of the preparation and quality jobs."""

import numpy as np
import pandas as pd
import pytest

from cohortml.plans import preparation, quality
from cohortml.plans.preparation_sql import FEATURE_TABLE
from cohortml.schema import TEXT_COLUMNS
from tests.support.builders import make_dirty_rows, write_tables
from tests.support.compare import assert_same_rows, query_to_pandas


@pytest.fixture(params=["odd_tables", "sample_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def test_quarantine_records_invalid_column(spark, odd_tables, tmp_path):
    preparation.joint_feature_table(spark, odd_tables, str(tmp_path))
    missing = {901: "gender", 902: "age", 903: "age", 906: "t", 907: "nbps"}
    invalid_labels = {904: "target", 905: "target"}
    for origin, defects in (("score", missing), ("train", missing | invalid_labels)):
        quarantine_pdf = pd.read_parquet(tmp_path / "quarantine" / f"{origin}_patients")
        assert dict(zip(quarantine_pdf.patient_no, quarantine_pdf.defect)) == defects
        assert not set(
            pd.read_parquet(tmp_path / f"{origin}_features").patient_no
        ) & set(defects)


def test_only_listed_columns_are_scaled(spark, odd_tables):
    scaled_pdf = preparation.scaled_feature_table(
        spark, odd_tables, scaled=["age"]
    ).toPandas()
    ages = scaled_pdf[scaled_pdf.origin == "train"].age
    assert (ages.mean(), ages.var(ddof=0)) == pytest.approx((0, 1))
    assert set(scaled_pdf.gender) == {0, 1}


@pytest.mark.parametrize(
    "features", [["pulse"], ["patient_no"], ["t", "target"], ["t", "t"]]
)
def test_projection_rejects_unknown_or_duplicate_features(spark, odd_tables, features):
    with pytest.raises(ValueError, match="feature"):
        preparation.project_selected(spark, odd_tables, features=features)


@pytest.mark.parametrize(
    ("columns", "problem"),
    [({}, "is absent"), ({"target": ["1"]}, "is string, not int")],
)
def test_input_validation_reports_schema_mismatch(spark, tmp_path, columns, problem):
    data_dir = write_tables(tmp_path, **make_dirty_rows())
    pd.DataFrame({"patient_no": [1], **columns}).to_parquet(tmp_path / "roster.parquet")
    with pytest.raises(ValueError, match=f"roster.target {problem}"):
        quality.input_validation(spark, data_dir)


def test_approx_category_counts_are_within_five_percent(spark, any_tables):
    train, score = (
        query_to_pandas(f"FROM {origin}_info", any_tables)
        for origin in ("train", "score")
    )
    tables = {"train": train, "score": score, "both": pd.concat([train, score])}
    rows = quality.approx_category_counts(spark, any_tables).collect()
    assert len(rows) == 9
    for row in rows:
        texts = [text for text in tables[row.origin][row.column_name] if text]
        assert row.filled_rows == len(texts)
        assert row.categories == pytest.approx(len(set(texts)), rel=0.05, abs=2)


def test_approx_category_counts_are_zero_without_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, train_info=[(1, 0, 5.0, "", None, None, 0)], score_info=[]
    )
    expected = [
        (origin, name, 0, 0)
        for origin in ("train", "score", "both")
        for name in TEXT_COLUMNS
    ]
    assert_same_rows(quality.approx_category_counts(spark, data_dir), expected)


def test_quantile_edges_are_within_rank_tolerance(spark, any_tables):
    features_pdf = query_to_pandas(FEATURE_TABLE, any_tables)
    rows = quality.approx_split_candidates(spark, any_tables).collect()
    assert len(rows) == 310
    for row in rows:
        values = features_pdf[row.feature].to_numpy(float)
        tolerance = 0.001 * len(features_pdf) + 1
        assert (
            row.patients == len(features_pdf) and np.abs(values - row.edge).min() < 1e-7
        )
        assert (values < row.edge - 1e-7).sum() <= row.cut / 32 * len(
            features_pdf
        ) + tolerance
        assert (values <= row.edge + 1e-7).sum() >= row.cut / 32 * len(
            features_pdf
        ) - tolerance
