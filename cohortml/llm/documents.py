"""Key documents by ID and text hash so that results join back to rows with null or duplicate IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text`` to avoid column name collisions."""
    text = col("text").cast("string")
    return documents_df.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def join_document_results(
    documents_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    """Join documents (aliased ``rows``) to their results (aliased ``found``) on the document key.

    The results grow with the corpus, so a shuffle hash join is used instead of a broadcast.
    """
    same_id = col("rows.doc_id").cast("long").eqNullSafe(col("found.doc_id"))
    same_text = xxhash64(col("rows.text").cast("string")) == col("found.text_hash")
    hinted_df = results_df.alias("found").hint("shuffle_hash")
    return documents_df.alias("rows").join(hinted_df, same_id & same_text, how)


def sample_by_hash(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample up to ``size`` rows by the hash of ``key``, regardless of order and partitioning.

    Rows are pre-filtered so that only about twice ``size`` of them reach the sort.
    """
    key_hash = xxhash64(key)
    candidates_df = df.filter(pmod(key_hash, lit(max(df.count(), 1))) < 2 * size)
    return candidates_df.orderBy(key_hash).limit(size)
