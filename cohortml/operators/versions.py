"""Deduplicate records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cohortml.schema import KEY


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with ``sum_cols`` summed over all versions.

    Uses an aggregation instead of a window so that keys with many versions are reduced before
    the shuffle.
    """
    other_cols = [
        name for name in rows.columns if name not in (*keys, *order_cols, *sum_cols)
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_winner"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    return latest_df.select(*keys, "_winner.*", *sum_cols).select(*rows.columns)


def with_batch_no(rows: DataFrame, batch_no: int) -> DataFrame:
    return rows.withColumn("batch_no", lit(batch_no).cast("bigint"))


def latest_batch(rows: DataFrame) -> DataFrame:
    """Return each patient's row from the latest batch that updated it."""
    return get_latest_records(rows, [KEY], ["batch_no"])


def get_latest_attributes(attributes_df: DataFrame) -> DataFrame:
    """Return the last row of the latest file for each kind and patient, with a version count."""
    valid_df = attributes_df.filter(col(KEY).isNotNull())
    return merge_attributes(valid_df.withColumn("versions", lit(1).cast("bigint")))


def merge_attributes(versions: DataFrame) -> DataFrame:
    """Merge the results of ``get_latest_attributes`` from multiple loads."""
    return get_latest_records(
        versions, ("kind", KEY), ("received_at", "file_name", "sheet_row"), ["versions"]
    )
