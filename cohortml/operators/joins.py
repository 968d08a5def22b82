"""A many-to-one join that handles data skew by broadcasting or salting hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cohortml.runtime import create_local_dataframe

# Broadcast size threshold, and the maximum rows per task for a single join key.
BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 1_000_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` for each value of ``key``, including null."""
    return rows.groupBy(key).count()


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    table_bytes: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on ``key``; ``how`` is inner or left.

    The lookup table is broadcast if ``table_bytes`` is within the broadcast threshold. Otherwise
    each hot key, including null, is salted across several tasks and its lookup row is replicated
    for each salt. Pass precomputed ``key_counts`` as ``counts`` to avoid recounting the rows.
    """
    if table_bytes is not None and table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, how)
    hot_keys = _find_hot_keys(key_counts(rows, key) if counts is None else counts, key)
    if not hot_keys:
        return rows.join(lookup_df, key, how)

    salt_counts_df = broadcast(
        create_local_dataframe(rows.sparkSession, hot_keys, "_hash bigint, _shares int")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(key))
        return (
            hashed_df.join(salt_counts_df, "_hash", "left")
            .drop("_hash")
            .fillna({"_shares": 1})
        )

    # Salt by input partition ID because, unlike a random value, it is stable across task retries.
    salted_df = with_salt_count(rows.withColumn("_salt", spark_partition_id()))
    salted_df = salted_df.withColumn("_salt", pmod(F.hash("_salt"), "_shares")).drop(
        "_shares"
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _shares - 1))")
    )
    return salted_df.join(replicated_df.drop("_shares"), [key, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(counts: DataFrame, key: str) -> list:
    """Return the hash and salt count of the most frequent keys exceeding ``ROWS_PER_TASK``."""
    hot_keys_df = counts.filter(col("count") > ROWS_PER_TASK)
    top_keys_df = hot_keys_df.orderBy(desc("count")).limit(_MAX_SALTED_KEYS)
    return top_keys_df.select(
        xxhash64(key), ceil(col("count") / ROWS_PER_TASK)
    ).collect()
