"""Column expressions for detecting and filling missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

PLACEHOLDER = "0"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return expr(f"if(abs(`{col_name}`) < double('inf'), `{col_name}`, null)")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are not considered empty."""
    return expr(f"nullif(`{col_name}`, '')")


def fill_empty(col_name: str, placeholder: str = PLACEHOLDER) -> Column:
    """Replace nulls and empty strings with ``placeholder``."""
    return coalesce(null_if_empty(col_name), lit(placeholder))


def presence_flag(col_name: str) -> Column:
    """Return 1 if the value is neither null nor empty, otherwise 0."""
    return null_if_empty(col_name).isNotNull().cast("int")


def first_matching_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
