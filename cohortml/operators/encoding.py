"""Encode categorical string attributes as integers.

Nulls and empty strings share a single missing category; every other distinct string is its own
category. Each column's codes start at 0: the missing category first, then in code point order.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from cohortml.functions.cleaning import finite_or_null, null_if_empty
from cohortml.operators.joins import lookup
from cohortml.runtime import checkpoint, run_concurrently, create_local_dataframe

CODED_COLUMN = "comorbidities"
FLAG_COLUMNS = ("antibiotics", "bacteria")

DICTIONARY_SCHEMA = "column_name string, code bigint, category string, patients bigint"

# Estimated size of a broadcast hash table entry: the string's bytes plus a fixed overhead.
_ENTRY_BYTES_SQL = "coalesce(octet_length(category), 0) + 64"


@dataclass(frozen=True)
class Dictionaries:
    """A ``column_name, code, category, patients`` lookup table with per-column size statistics."""

    table: DataFrame
    groups: Counter
    size_bytes: Counter

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Dictionaries":
        """Assign consecutive codes to each column's categories, at any cardinality.

        Distinct values are range-partitioned, sorted and numbered within each partition. Only
        per-partition statistics are collected, to compute the offsets that make the codes global.
        """
        sort_cols = ("column_name", "category")
        categories_df = df.select(*[_group(name).alias(name) for name in columns])
        counts_df = (
            categories_df.unpivot([], list(columns), *sort_cols)
            .groupBy(*sort_cols)
            .count()
        )
        indexed_df = checkpoint(
            counts_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {"part": spark_partition_id(), "row": monotonically_increasing_id()}
            )
        )
        partition_stats_df = indexed_df.groupBy("column_name", "part").agg(
            F.min("row"), F.count("*"), F.sum(expr(_ENTRY_BYTES_SQL))
        )
        cardinalities = Counter()
        size_bytes = Counter()
        offsets = []
        for name, partition_id, first_row_id, count, size in sorted(
            partition_stats_df.collect()
        ):
            offsets.append((name, partition_id, cardinalities[name] - first_row_id))
            cardinalities[name] += count
            size_bytes[name] += size
        offsets = create_local_dataframe(
            df.sparkSession, offsets, "column_name string, part int, shift long"
        )
        table = indexed_df.join(broadcast(offsets), ["column_name", "part"]).select(
            "column_name",
            expr("row + shift as code"),
            null_if_empty("category").alias("category"),
            col("count").alias("patients"),
        )
        return cls(table, cardinalities, size_bytes)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Dictionaries":
        stats_df = table.groupBy("column_name").agg(
            F.count("*"), F.sum(expr(_ENTRY_BYTES_SQL))
        )
        cardinalities, size_bytes = Counter(), Counter()
        for name, count, size in stats_df.collect():
            cardinalities[name], size_bytes[name] = count, size
        return cls(table, cardinalities, size_bytes)

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Encode ``input_col`` and add an ``unseen`` flag. Unseen values get the next unused code."""
        codes_df = self.table.filter(col("column_name") == input_col).select(
            _group("category").alias("_group"), col("code").alias(output_col)
        )
        keyed_df = df.withColumn("_group", _group(input_col))
        encoded_df = lookup(
            keyed_df, codes_df, "_group", "left", self.size_bytes[input_col]
        ).drop("_group")
        return encoded_df.withColumns(
            {
                output_col: coalesce(output_col, lit(self.groups[input_col])),
                "unseen": isnull(output_col),
            }
        )


@dataclass(frozen=True)
class AttributeEncoder:
    """Label-encodes comorbidities and flags antibiotics and bacteria values outside category 0.

    A flag only needs its column's first category rather than a full dictionary. This is the
    missing category if present, and otherwise the lexicographically smallest value.
    """

    dictionaries: Dictionaries
    first_groups: dict[str, str | None]

    @classmethod
    def fit(cls, info_df: DataFrame) -> "AttributeEncoder":
        min_categories_df = info_df.agg(
            *[F.min(_group(name)).alias(name) for name in FLAG_COLUMNS]
        )
        dictionaries, (first_categories,) = run_concurrently(
            info_df.sparkSession,
            lambda: Dictionaries.fit(info_df, [CODED_COLUMN]),
            min_categories_df.collect,
        )
        return cls(dictionaries, first_categories.asDict())

    @classmethod
    def from_dictionaries(cls, dictionaries: Dictionaries) -> "AttributeEncoder":
        first_categories_df = dictionaries.table.filter("code = 0").select(
            "column_name", _group("category")
        )
        return cls(dictionaries, dict(first_categories_df.collect()))

    def comorbidities(self) -> DataFrame:
        """Return the code-to-comorbidity mapping, with null for the missing category."""
        codes_df = self.dictionaries.table.filter(col("column_name") == CODED_COLUMN)
        return codes_df.select("code", "category").toDF(
            "comorbidity_code", CODED_COLUMN
        )

    def apply(self, info_df: DataFrame) -> DataFrame:
        """Add the comorbidity code, flags and ``unseen``, and replace non-finite ages with null."""
        flags = {
            f"{name}_flag": when(
                _group(name) != self.first_groups.get(name), 1
            ).otherwise(0)
            for name in FLAG_COLUMNS
        }
        flagged_df = info_df.withColumns({"age": finite_or_null("age"), **flags})
        return self.dictionaries.encode(flagged_df, CODED_COLUMN, "comorbidity_code")


def _group(name: str) -> Column:
    """Coalesce nulls to an empty string, which sorts first and, unlike null, matches in joins."""
    return expr(f"coalesce(`{name}`, '')")
