"""Special mathematical functions that are not built into Spark."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# At or above this value, the asymptotic series is accurate to 1e-14.
_ASYMPTOTIC_THRESHOLD = 32


def digamma(col_name: str) -> Column:
    """Compute the digamma function of a column of positive integers."""
    exact_values = accumulate(
        (1 / n for n in range(1, _ASYMPTOTIC_THRESHOLD)), initial=-np.euler_gamma
    )
    lookup_table = ", ".join(f"{value!r}D" for value in exact_values)
    n = f"double(`{col_name}`)"
    series = (
        f"ln({n}) - 1 / (2 * {n})"
        f" - 1 / (12 * pow({n}, 2)) + 1 / (120 * pow({n}, 4)) - 1 / (252 * pow({n}, 6))"
    )
    return expr(
        f"if({n} < {_ASYMPTOTIC_THRESHOLD}, element_at(array({lookup_table}), int({n})), {series})"
    )
