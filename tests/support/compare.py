"""Compare tables as multisets of rows, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(_approx(value, tolerance) for value in expected_row)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with _connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with _connect(data_dir) as connection:
        return connection.sql(sql).df()


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _approx(value, tolerance: float):
    if isinstance(value, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not affect row order."""
    exact_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_key, [f"{value:z.6f}" for value in row if isinstance(value, float)]
