"""Hash-bucketed Parquet tables that support key lookups without a full scan.

Rows are sorted by the hash bucket of their key and written in small row groups. Predicate pushdown
skips row groups with none of the requested buckets, so a lookup reads about one row group per key.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from cohortml.runtime import new_run_dir

BUCKET_COLUMN = "key_bucket"
ROW_GROUP_BYTES = 1 << 20

# Also caps the number of bucket IDs that a lookup collects to the driver.
_NUM_BUCKETS = 1 << 14


def write_by_bucket(rows: DataFrame, key: Sequence[str], path: str) -> None:
    """Write ``rows`` with ``BUCKET_COLUMN`` added, storing each bucket contiguously in one file."""
    sorted_df = (
        rows.withColumn(BUCKET_COLUMN, _hash_bucket(key))
        .repartition(BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )
    sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def materialize_by_bucket(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Write a bucketed copy of a static table to the shared directory, for micro-batch lookups."""
    path = new_run_dir(rows.sparkSession, "lookup")
    write_by_bucket(rows, key, path)
    return rows.sparkSession.read.schema(
        rows.withColumn(BUCKET_COLUMN, lit(0)).schema
    ).parquet(path)


class BatchKeys:
    """The lookup keys of a batch and their hash buckets."""

    def __init__(self, keys: DataFrame):
        self._keys = keys

    @cached_property
    def _buckets(self) -> list[int]:
        return self._keys.agg(collect_set(_hash_bucket(self._keys.columns))).first()[0]

    def rows_of(self, bucketed_df: DataFrame) -> DataFrame:
        """Return the rows matching these keys from a table bucketed on the same key columns."""
        buckets_sql = ", ".join(map(str, self._buckets)) or "null"
        pruned_df = bucketed_df.filter(f"{BUCKET_COLUMN} in ({buckets_sql})").drop(
            BUCKET_COLUMN
        )
        return pruned_df.join(self._keys, self._keys.columns, "left_semi").select(
            pruned_df.columns
        )


def _hash_bucket(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(_NUM_BUCKETS)).cast("int")
