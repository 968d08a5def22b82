"""Test the full-table reports on the sample tables against SQL and the tokenizer library."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pytest

from cohortml.llm import queries, queries_sql
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def token_ids(spark, sample_tables, encode):
    rows = (
        queries.read_corpus_table(spark, sample_tables, "documents")
        .orderBy("doc_id")
        .collect()
    )
    return {row.doc_id: encode(row.text) for row in rows}


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["benchmark overlap", "repeated passages", "near duplicates", "urls"],
)
def test_report_matches_sql(spark, sample_tables, query, sql):
    assert_matches_sql(query(spark, sample_tables), sql, sample_tables)


def test_token_counts(spark, sample_tables, token_ids):
    counts_df = queries.token_counts(spark, sample_tables).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(
        counts_df,
        [(doc_id, len(ids), len(ids) > 512) for doc_id, ids in token_ids.items()],
    )


def test_stored_tokens(spark, sample_tables, token_ids):
    ids = [[*doc_tokens, 2] for doc_tokens in token_ids.values()]
    expected = zip(
        token_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(crc32, ids)
    )
    assert_same_rows(queries.stored_tokens(spark, sample_tables), expected)


def test_packing_preserves_tokens_with_minimal_padding(spark, sample_tables, token_ids):
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    for row in pieces:
        assert row.ids_crc32 == crc32(
            [*token_ids[row.doc_id], 0][row.start :][: row.length]
        )
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= 1.01 * math.ceil(
        total_tokens / 2048
    )
