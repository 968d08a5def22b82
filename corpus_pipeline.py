"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is written as Parquet and read back as the next stage's ``docs``. All stages except the last preserve
the input schema. Every stage accepts empty input; see the operators in ``cohortml.llm`` for how
nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cohortml.llm.decontamination import drop_contaminated
from cohortml.llm.near_dedup import drop_near_duplicates
from cohortml.llm.packing import split_into_pieces, pack_pieces
from cohortml.llm.quality import (
    drop_low_quality,
    fit_likelihood_ratio,
    sample_trusted_documents,
)
from cohortml.llm.queries import read_corpus_table
from cohortml.llm.storage import Scratch, keep
from cohortml.llm.substring_dedup import drop_repeated_passages
from cohortml.runtime import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to those labelled as high quality."""
    trusted_docs = sample_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, fit_likelihood_ratio(trusted_docs, docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and drop documents left empty."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence."""
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.write(stage(spark, spread(docs), sf_dir))
        return keep(last_stage(spark, spread(docs), sf_dir), "packed-corpus")
