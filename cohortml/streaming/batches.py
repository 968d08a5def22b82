"""Merge streaming micro-batches into a table store with exactly-once semantics.

Job state is persisted in the table store rather than held in executor memory.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortml.schema import TABLE_SCHEMAS
from cohortml.sources.store import TableStore


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of an input table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def merge_stream(
    stream_df: DataFrame,
    store: TableStore,
    compute_changes: Callable[[DataFrame, int], Mapping[str, DataFrame]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges ``compute_changes(batch_df, batch_id)`` into the store per batch.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped; otherwise it
    processes the available data and terminates. The checkpoint is kept in the store's folder, so a
    restart resumes from the saved offsets. Replayed batches are deduplicated by batch ID.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = f"batch {batch_id}"
        if store.fingerprint(delivery) is None:
            store.merge(delivery, compute_changes(batch_df, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option("checkpointLocation", f"{store.path}/stream")
        .foreachBatch(merge_batch)
        .trigger(**trigger)
        .start()
    )
