"""Run each operator on its full table in a data directory and return a summary row per input."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from cohortml.llm.chat import decode_conversations, format_conversations
from cohortml.llm.decontamination import contamination
from cohortml.llm.expressions import split_on_whitespace
from cohortml.llm.near_dedup import SimilarityConfig, near_duplicates
from cohortml.llm.packing import split_into_pieces, pack_pieces
from cohortml.llm.prefix_counts import count_prefix_tokens
from cohortml.llm.quality import (
    fit_likelihood_ratio,
    score_quality,
    sample_trusted_documents,
)
from cohortml.llm.substring_dedup import remove_repeats
from cohortml.llm.token_store import read_tokens, write_tokens
from cohortml.llm.urls import RULE_SCHEMA, apply_url_rules
from cohortml.runtime import arrow_schema, new_run_dir, create_local_dataframe, spread

TOKEN_LIMIT = 512
STORE_END_ID = 2

# Each rule is (verdict, host suffix, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams, and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams from earlier documents, and hash the rest."""
    remaining_text = concat_ws(" ", split_on_whitespace(col("text")))
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences and its CRC32."""
    pieces = split_into_pieces(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates by four-word shingles at a similarity of 0.8."""
    groups = near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of the text decoded from their ids and masks."""
    decoded = decode_conversations(format_conversations(turns))
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts = decoded.withColumns(
        {"n_turns": size("turns"), "turns": concat_ws("", lines)}
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "overflow"
    )
    return sorted_parts.mapInArrow(
        partial(_digest_batches, arrow_schema(_DIGEST_SCHEMA)), _DIGEST_SCHEMA
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and its score against the trusted documents."""
    documents = _read_documents(spark, data_dir)
    trusted = sample_trusted_documents(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = score_quality(documents, fit_likelihood_ratio(trusted, documents))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest match in ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in ``TOKEN_LIMIT`` tokens."""
    counts = count_prefix_tokens(_read_documents(spark, data_dir), budget=TOKEN_LIMIT)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "chars_in_budget")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and checksum their token ids."""
    path = output_path or new_run_dir(spark, "token-store")
    write_tokens(_read_documents(spark, data_dir), path, STORE_END_ID)
    return read_tokens(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for row_batch in batched(rows, 1_000):
        yield pa.record_batch(list(zip(*row_batch)), schema=schema)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    """Hash a conversation incrementally, so it does not have to fit in memory."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
