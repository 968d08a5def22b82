"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortml.runtime import create_local_dataframe

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Return null, empty, whitespace-only, very long and unusual texts, each with a unique id."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ÄÖ é\u00a0nbsp \u2003 日本語 🙂 \x00 \x1f",
        "x" * 20_000,
        random_text(-1, 30_000, 10**6),
        "again " * 300,
    ]
    return list(enumerate(texts, first_id))


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output and intermediate columns."""
    internal_names = (
        "text_hash",
        "count",
        "col",
        "rows",
        "row",
        "size",
        "a.b",
        "with space",
    )
    return df.select(
        "*", *[lit("mine").alias(name) for name in (*names, *internal_names)]
    )
