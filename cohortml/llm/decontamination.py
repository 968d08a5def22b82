"""Detect and drop training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from cohortml.llm.documents import DOCUMENT_KEY, join_document_results
from cohortml.llm.positional_index import build_index, indexed_documents, search
from cohortml.llm.storage import Scratch, keep

WINDOW_WORDS = 10


def contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of ``documents_df`` and return its ``contamination_report``."""
    with Scratch(documents_df.sparkSession, "decontamination") as scratch:
        index_df = build_index(documents_df, scratch.new_path())
        return keep(
            contamination_report(index_df, benchmark_df, window, slop), "contamination"
        )


def contamination_report(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report how much of each indexed document is covered by matching benchmark windows.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings,
    the matched word ``spans`` and ``contaminated``. See ``search`` for how windows are matched.

    Every indexed row yields one output row, including duplicates and rows with a null ID. Null and
    empty texts have no words and are never flagged, and an empty benchmark flags nothing. Duplicate
    benchmark items count once. Extra columns in either table are ignored.
    """
    hits_df = (
        search(index_df, benchmark_df, window, slop)
        .groupBy(struct(*DOCUMENT_KEY).alias("document"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
        )
    )
    documents_df = indexed_documents(index_df).withColumn(
        "document", struct(*DOCUMENT_KEY)
    )
    return documents_df.join(hits_df.hint("shuffle_hash"), "document", "left").select(
        *DOCUMENT_KEY,
        "n_words",
        coalesce(_count_covered_words(col("spans")), lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all input columns."""
    report_df = contamination(documents_df, benchmark_df, window, slop)
    return join_document_results(
        documents_df, report_df.filter("contaminated"), "left_anti"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
