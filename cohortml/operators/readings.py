"""Aggregate repeated readings into means.

All aggregations use map-side partial aggregation, so a skewed key (a monitored patient with a
large share of all readings) shuffles only one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from cohortml.functions.cleaning import finite_or_null
from cohortml.schema import KEY, VITALS

TOTALS_SCHEMA = "readings bigint, deliveries bigint, " + ", ".join(
    f"{vital}_sum double, {vital}_count bigint" for vital in VITALS
)


def aggregate_reading_means(
    readings_df: DataFrame,
    keys: Sequence[str] = (KEY,),
    measures: Sequence[str] = VITALS,
) -> DataFrame:
    """Compute the row count and the mean of each measure's finite values per non-null key."""
    mean_exprs = [avg(finite_or_null(name)).alias(name) for name in measures]
    return (
        _drop_null_keys(readings_df, keys)
        .groupBy(*keys)
        .agg(count("*").alias("readings"), *mean_exprs)
    )


def aggregate_delivery_totals(
    readings_df: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Compute one delivery's sums and counts, which unlike means are additive across deliveries."""
    agg_exprs = [
        count("*").alias("readings"),
        lit(1).cast("bigint").alias("deliveries"),
    ]
    for vital in VITALS:
        agg_exprs.append(F.sum(finite_or_null(vital)).alias(f"{vital}_sum"))
        agg_exprs.append(count(finite_or_null(vital)).alias(f"{vital}_count"))
    return _drop_null_keys(readings_df, keys).groupBy(*keys).agg(*agg_exprs)


def add_totals(totals: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Sum the totals of multiple deliveries into one row per key."""
    sum_exprs = [
        expr(f"sum({name}) as {name}") for name in totals.columns if name not in keys
    ]
    return totals.groupBy(*keys).agg(*sum_exprs)


def totals_to_means(totals: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Convert totals to means, keeping the reading and delivery counts."""
    mean_exprs = [
        f"try_divide({vital}_sum, {vital}_count) as {vital}" for vital in VITALS
    ]
    return totals.selectExpr(
        *keys, "readings", "int(deliveries) as deliveries", *mean_exprs
    )


def _drop_null_keys(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return readings_df.filter(" and ".join(f"`{key}` is not null" for key in keys))
