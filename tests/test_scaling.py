import math
from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortml.operators.readings import aggregate_reading_means
from cohortml.operators.scaling import Moments, Scaler
from cohortml.runtime import create_local_dataframe
from tests.support.compare import assert_same_rows

VALUES = st.lists(st.floats(-100, 100), max_size=8)


def means(spark, readings):
    df = create_local_dataframe(spark, readings, "patient_no bigint, t double")
    return aggregate_reading_means(df, measures=["t"]).drop("readings")


def moments(values):
    return (
        Moments(len(values), np.mean(values), np.var(values)) if values else Moments()
    )


def test_scaler_weights_patients_equally(spark):
    readings = [(1, 36.0), (1, 38.0), (2, 38.0), (2, math.nan), (3, 39.0), (None, 9.0)]
    train_df = means(spark, readings)
    scaler = Scaler.fit(train_df, ["t"])
    z = math.sqrt(1.5)
    assert_same_rows(scaler.apply(train_df), [(1, -z), (2, 0.0), (3, z)])
    assert_same_rows(scaler.apply(means(spark, [(4, 40.0)])), [(4, 2 * z)])


def test_constant_vital_has_unit_scale_despite_rounding_error(spark):
    train_df = means(
        spark,
        [(patient_no, 36.6) for patient_no in range(1, 40) for _ in range(patient_no)],
    )
    scaler = Scaler.fit(train_df, ["t"])
    assert scaler.moments["t"].scale == 1
    assert {row.t for row in scaler.apply(train_df).collect()} == {0.0}
    assert_same_rows(scaler.apply(means(spark, [(1, 38.6)])), [(1, 2.0)])


def test_all_missing_vital_stays_null_after_table_round_trip(spark):
    fitted = Scaler.fit(means(spark, [(1, math.nan)]), ["t"])
    scaler = Scaler.from_table(fitted.to_table(spark))
    assert_same_rows(scaler.to_table(spark), [("t", 0, None, None, None)])
    assert_same_rows(scaler.apply(means(spark, [(1, 37.0)])), [(1, None)])


@settings(deadline=None, database=None)
@given(VALUES, VALUES)
def test_moments_add_and_subtract_match_direct_computation(first, second):
    merged = moments(first) + moments(second)
    assert_same_rows([astuple(merged)], [astuple(moments(first + second))])
    assert_same_rows(
        [astuple(merged - moments(second))], [astuple(moments(first))], 1e-8
    )


def test_small_variance_with_large_mean_is_not_treated_as_constant():
    assert moments([1e6, 1e6 + 0.002]).scale == pytest.approx(0.001)
