"""Column expressions on texts that stay inside the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

from cohortml.llm.words import NON_SPACE


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once.

    An alias would not do: the optimizer may copy it into a lambda, and compute it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def split_on_whitespace(text: Column) -> Column:
    """The runs between ASCII white space; none for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"{NON_SPACE}+"), 0)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def run_starts(items: Column, length: int) -> Column:
    """The positions, from 0, at which ``length`` consecutive ``items`` start."""
    last = size(items) - length
    return when(last >= 0, sequence(lit(0), last)).otherwise(array())
