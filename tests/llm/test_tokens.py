"""Test chunked encoding, prefix counts and the token store against the tokenizer library."""

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cohortml.llm import token_store, tokens
from cohortml.llm.prefix_counts import (
    PrefixCounter,
    longest_prefix,
    count_prefix_tokens,
    tokens_in_prefix,
)
from cohortml.llm.token_store import read_tokens, write_tokens
from cohortml.llm.tokens import Decoder, Encoder, load_tokenizer, broadcast_tokenizer
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# Exercise pre-tokenizer lookahead and lookbehind: contractions, whitespace and special tokens.
FRAGMENTS = [
    *"' 're 'll 've 's r e l the ing aaa 12 ! . <| |> <|endoftext|>".split(),
    *"é ß 日本 🙂 \x00 \u0301".split(" "),
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *[" "] * 5,
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=20
)

# Single-byte tokens (which can form invalid UTF-8), regular tokens, and special or out-of-range IDs.
TOKEN_IDS = st.integers(0, 255) | st.integers(0, 50_255) | st.integers(50_256, 50_260)


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_dir):
    return Encoder(broadcast_tokenizer(spark))


@pytest.fixture(scope="module")
def counter(spark, tokenizer_dir):
    return PrefixCounter(broadcast_tokenizer(spark))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def codecs(request, spark, tokenizer_dir):
    broadcast = broadcast_tokenizer(
        spark, os.path.join(tokenizer_dir, request.param), ["<|日本|>"]
    )
    return load_tokenizer(broadcast), Encoder(broadcast), Decoder(broadcast)


def encode_per_text(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | TRICKY_TEXTS, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_per_text(encoder, texts) == [[*encode(text), 7] for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(TRICKY_TEXTS | st.just("a <|日本|>🙂"), max_size=4))
def test_token_spans_match_library_offsets(codecs, texts):
    tokenizer, encoder, _ = codecs
    expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    starts_and_encodings = zip(accumulate(map(len, texts), initial=0), expected)
    ids, offsets, spans = encoder.encode_with_offsets(texts)
    assert ids.tolist() == [token_id for enc in expected for token_id in enc.ids]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert spans.tolist() == [
        [start + a, start + b]
        for start, enc in starts_and_encodings
        for a, b in enc.offsets
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_IDS, max_size=8), max_size=4))
def test_decoding_arbitrary_ids_matches_library(codecs, sequences):
    tokenizer, _, decoder = codecs
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int32
    )
    offsets = np.array(list(accumulate(map(len, sequences), initial=0)))
    assert decoder.decode(ids, offsets) == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_full_cache_does_not_affect_encoding(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    for seed in range(5):
        assert encode_per_text(encoder, [random_text(seed, 300, 200)]) == [
            [*encode(random_text(seed, 300, 200)), 7]
        ]


def test_non_byte_level_tokenizer_encodes_full_text_and_rejects_prefix_counts(
    spark, tokenizer_dir
):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    text = "Some  Words, here"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_per_text(Encoder(broadcast_tokenizer(spark, path)), [text, None]) == [
        [*expected, 7],
        [7],
    ]
    with pytest.raises(ValueError, match="byte-level"):
        count_prefix_tokens(documents(spark, []), path)


@settings(deadline=None, max_examples=1500)
@given(TRICKY_TEXTS)
def test_prefix_counts_match_encoding_each_prefix(counter, encode, text):
    deltas = np.frombuffer(counter.steps(pa.array([text]))[0].as_py(), "<i2")
    assert np.cumsum(deltas).tolist() == [
        len(encode(text[: n + 1])) for n in range(len(text))
    ]


def test_prefix_counts_handle_edge_cases(spark, encode):
    rows = [*edge_case_documents(), (None, "no id"), (1, "twice"), (1, "twice")]
    counts_df = count_prefix_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "prefix_steps")
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert not count_prefix_tokens(documents(spark, [])).collect()


def test_stored_counts_support_prefix_and_token_budget_lookups(spark, encode, tmp_path):
    text = "Unbelievably, they're internationalising 日本語."
    counts_df = count_prefix_tokens(documents(spark, [(1, text), (2, None)]), budget=7)
    counts_df.write.parquet(f"{tmp_path}/counts")
    lookups_df = spark.read.parquet(f"{tmp_path}/counts").selectExpr(
        "*", "explode(sequence(0, 50)) n"
    )
    lookup_cols = [
        lookup("prefix_steps", col("n"))
        for lookup in (tokens_in_prefix, longest_prefix)
    ]
    counts = [len(encode(text[:n])) for n in range(len(text) + 1)]
    expected = [
        (
            1,
            n,
            len(encode(text[:n])),
            max(length for length, count in enumerate(counts) if count <= n),
        )
        for n in range(51)
    ]
    expected_for_null = [(2, n, 0, 0) for n in range(51)]
    assert_same_rows(
        lookups_df.select("doc_id", "n", *lookup_cols), expected + expected_for_null
    )
    assert {row.chars_in_budget for row in lookups_df.collect()} == {expected[7][3], 0}


def read_stored_tokens(spark, path, doc_ids=None):
    rows = read_tokens(spark, str(path), doc_ids).collect()
    return [
        (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist())
        for r in rows
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_store_round_trips_with_full_scan_and_id_lookup(
    spark, encode, tmp_path, monkeypatch, end_id
):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 600)
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice")]
    rows += [(n, random_text(n, n % 40)) for n in range(300)] + edge_case_documents()
    write_tokens(
        with_conflicting_columns(documents(spark, rows), "shard", "start"),
        str(tmp_path),
        end_id,
    )
    ids = [[*encode(text), end_id] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), doc_tokens)
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]
    assert_same_rows(read_stored_tokens(spark, tmp_path), expected)
    doc_ids = [-5, 17, 299, 12_345]
    assert_same_rows(
        read_stored_tokens(spark, tmp_path, doc_ids),
        [row for row in expected if row[0] in doc_ids],
    )


def test_start_offsets_are_contiguous_across_shards(
    spark, tokenizer_dir, tmp_path, large_table_plans
):
    write_tokens(documents(spark, [(n, "a b") for n in range(100)]), str(tmp_path), 2)
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 1
    assert sorted(row[:2] for row in read_stored_tokens(spark, tmp_path)) == [
        (n, 3 * n) for n in range(100)
    ]


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tokenizer_dir, tmp_path
):
    docs_df = documents(
        spark, [(n, random_text(n, 25, vocabulary=40)) for n in range(800)]
    )
    sizes = {}
    for name, sample_size in (("trained", 500), ("plain", 0)):
        write_tokens(
            docs_df,
            f"{tmp_path}/{name}",
            2,
            sample_documents=sample_size,
            dictionary_bytes=8192,
        )
        blocks_df = spark.read.parquet(f"{tmp_path}/{name}/blocks")
        sizes[name] = blocks_df.agg(F.sum(F.length("frames"))).first()[0]
    assert sizes["trained"] < 0.8 * sizes["plain"]

    (tmp_path / "mixed").mkdir()
    for subdir, source in (
        ("blocks", "trained"),
        ("shards", "trained"),
        ("dictionary", "plain"),
    ):
        (tmp_path / "mixed" / subdir).symlink_to(tmp_path / source / subdir)
    with pytest.raises(PythonException, match="needs the dictionary"):
        read_stored_tokens(spark, tmp_path / "mixed")


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(
    spark, tokenizer_dir, tmp_path
):
    write_tokens(documents(spark, []), str(tmp_path), 2)
    assert read_stored_tokens(spark, tmp_path) == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path), 2)
