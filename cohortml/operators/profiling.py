"""Single-pass table profiling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from cohortml.functions.cleaning import finite_or_null, null_if_empty
from cohortml.runtime import run_concurrently, create_local_dataframe
from cohortml.schema import CLASSES, LABEL

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, missing values and invalid labels (neither 0 nor 1) for each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(_usable_value(name, data_type).isNull()).alias("missing"),
            count_if(_is_invalid_label(name)).alias("invalid"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def estimate_category_counts(
    tables: Mapping[str, DataFrame], columns: Sequence[str], together: str
) -> DataFrame:
    """Count non-empty values and estimate the cardinality of each column in each table.

    Results for all tables combined are reported under the origin ``together``. Each table is
    scanned once; the combined estimate comes from the union of their HyperLogLog sketches.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(null_if_empty(name)).alias("filled_rows"),
            hll_sketch_agg(null_if_empty(name), _HLL_LG_CONFIG_K).alias("sketch"),
        )
        for name in columns
    ]
    sketch_dfs = [
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("origin", explode(lit([origin, together])))
        for origin, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, sketch_dfs)
        .groupBy("origin", "column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("categories"),
        )
    )


def quantile_edges(
    df: DataFrame, features: Sequence[str], num_bins: int, relative_error: float
) -> DataFrame:
    """Compute approximate edges that divide each feature into ``num_bins`` equal-frequency bins."""
    probabilities = [edge_no / num_bins for edge_no in range(1, num_bins)]
    patient_count, quantiles = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: df.approxQuantile(list(features), probabilities, relative_error),
    )
    rows = [
        (feature, edge_no, patient_count, edge)
        for feature, edges in zip(features, quantiles)
        for edge_no, edge in enumerate(edges, start=1)
    ]
    schema = "feature string, cut int, patients bigint, edge double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def _is_invalid_label(col_name: str) -> Column:
    return ~col(col_name).isin(*CLASSES) if col_name == LABEL else lit(False)


def _usable_value(col_name: str, data_type: str) -> Column:
    if data_type in ("double", "float"):
        return finite_or_null(col_name)
    return null_if_empty(col_name) if data_type == "string" else col(col_name)
