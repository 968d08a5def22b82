"""Standardize columns with their mean and population standard deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cohortml.runtime import create_local_dataframe

MOMENTS_SCHEMA = (
    "vital string, patients bigint, mean double, variance double, scale double"
)

# Means of identical readings can differ by floating-point error. A standard deviation this small
# relative to the mean is treated as noise and must not be scaled up to unit variance.
_ZERO_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Count, mean and population variance. The mean and variance are None if the count is 0."""

    count: int = 0
    mean: float | None = None
    variance: float | None = None

    @property
    def constant(self) -> bool:
        return math.sqrt(self.variance) <= _ZERO_VARIANCE_TOLERANCE * abs(self.mean)

    @property
    def scale(self) -> float | None:
        """The standard deviation, or 1 for a constant column."""
        if not self.count:
            return None
        return 1.0 if self.constant else math.sqrt(self.variance)

    def __add__(self, other: "Moments") -> "Moments":
        """Return the pooled moments of both sets of values."""
        return self._pooled(other, other.count) if self.count else other

    def __sub__(self, other: "Moments") -> "Moments":
        """Return the moments after removing the values summarized by ``other``."""
        return self._pooled(other, -other.count)

    def z_score(self, name: str) -> Column:
        if not self.count:
            return lit(None).cast("double")
        centred_sql = f"(`{name}` - double('{self.mean!r}'))"
        if self.constant:
            return expr(
                f"if(abs({centred_sql}) <= {100 * _ZERO_VARIANCE_TOLERANCE} * abs(`{name}`), 0D, {centred_sql})"
            )
        return expr(f"{centred_sql} / double('{self.scale!r}')")

    def _pooled(self, other: "Moments", weight: int) -> "Moments":
        count = self.count + weight
        if not weight:
            return self
        if not count:
            return Moments()
        fraction = weight / count
        delta = other.mean - self.mean
        variance = (1 - fraction) * (
            self.variance + fraction * delta * delta
        ) + fraction * other.variance
        return Moments(count, self.mean + fraction * delta, max(variance, 0.0))


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that is fitted on one DataFrame and can be applied to any other."""

    moments: dict[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's moments over its non-null values in a single aggregation."""
        (stats_row,) = df.agg(*map(moments_of, columns)).collect()
        return cls({name: Moments(*values) for name, values in zip(columns, stats_row)})

    @classmethod
    def from_table(cls, moments_df: DataFrame) -> "Scaler":
        rows = moments_df.select("vital", "patients", "mean", "variance").collect()
        return cls({name: Moments(*values) for name, *values in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, moments.count, moments.mean, moments.variance, moments.scale)
            for name, moments in self.moments.items()
        ]
        return create_local_dataframe(spark, rows, MOMENTS_SCHEMA)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with z-scores, inlining the moments as literals."""
        return df.withColumns(
            {name: moments.z_score(name) for name, moments in self.moments.items()}
        )


def moments_of(name: str) -> Column:
    """Return an aggregate expression that computes the fields of ``Moments`` as a struct."""
    value_sql = f"double(`{name}`)"
    return expr(
        f"struct(count({value_sql}), avg({value_sql}), var_pop({value_sql})) as `{name}`"
    )
