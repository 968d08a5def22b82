import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortml.llm import substring_dedup
from cohortml.llm.arrays import lengths_to_offsets
from cohortml.llm.fm_index import FMIndex
from cohortml.llm.substring_dedup import drop_repeated_passages, remove_repeats
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.compare import assert_same_rows


def texts_with_doc_ids(alphabet_size: int):
    symbols = st.lists(st.integers(0, alphabet_size - 1), max_size=30)
    return st.lists(st.tuples(st.integers(0, 5), symbols), min_size=1, max_size=12)


def flatten_texts(texts):
    doc_ids, symbols = zip(*texts)
    return (
        np.array(sum(symbols, []), int),
        lengths_to_offsets(list(map(len, symbols))),
        np.array(doc_ids),
    )


@settings(deadline=None, max_examples=200)
@given(texts_with_doc_ids(3), texts_with_doc_ids(4), st.integers(1, 5))
def test_matching_statistics_match_reference(indexed_texts, query_texts, min_length):
    expected = []
    for query_id, text in query_texts:
        earlier_texts = [
            bytes(symbols) for doc_id, symbols in indexed_texts if doc_id < query_id
        ]
        for start in range(len(text)):
            lengths = range(min_length, len(text) - start + 1)
            suffix = bytes(text[start:])
            expected.append(
                max(
                    (n for n in lengths for e in earlier_texts if suffix[:n] in e),
                    default=0,
                )
            )
    index = FMIndex(*flatten_texts(indexed_texts), alphabet=4)
    assert (
        index.matching_statistics(*flatten_texts(query_texts), min_length).tolist()
        == expected
    )


def reference_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*[words[i:] for i in range(window)]))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            tokenize_words(text) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def collect_results(df):
    return [
        (r.doc_id, r.n_words, r.n_removed, tokenize_words(r.text)) for r in df.collect()
    ]


@pytest.mark.parametrize(
    "window, vocabulary, crowded", [(13, 2, 2048), (13, 2, 3), (4, 9, 5)]
)
def test_remove_repeats_matches_reference(
    spark, monkeypatch, window, vocabulary, crowded
):
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", crowded)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2_000)
    rows = [
        (seed * 7 % 120 - 60, random_text(seed, seed % 90, vocabulary))
        for seed in range(120)
    ]
    result_df = remove_repeats(documents(spark, rows), window)
    assert_same_rows(
        collect_results(result_df), reference_substring_dedup(rows, window)
    )


def test_handles_edge_cases_and_high_frequency_passage(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", 20)
    common = random_text(1, 60)
    rare = random_text(2, 20)
    rows = [
        (n, f"{random_text(100 + n, n % 25)} {common} {random_text(900 + n, 9)}")
        for n in range(80)
    ]
    rows += [
        (500, f"{rare} {rare}"),
        (500, f"{rare} {rare}"),
        (500, rare),
        (None, common),
        (None, rare),
    ]
    rows += edge_case_documents() + edge_case_documents(first_id=9_500)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "spans", "holder", "removed_spans"
    )
    result_df = remove_repeats(docs_df)
    assert_same_rows(collect_results(result_df), reference_substring_dedup(rows, 13))
    assert result_df.columns == [*docs_df.columns, "n_removed"]


def test_removes_only_duplicate_span_and_trailing_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta  b\nc\n\ny \n"),
        (3, "a b c a b c"),
        (4, None),
        (5, " "),
    ]
    result_df = remove_repeats(documents(spark, rows), window=3)
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "text", "removed_spans.start", "removed_spans.end"
        ),
        [
            (1, "a b c", [], []),
            (2, " x\ty \n", [1], [4]),
            (3, "", [0], [6]),
            (4, None, [], []),
            (5, " ", [], []),
        ],
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words", "spans")
    deduplicated_df = drop_repeated_passages(docs_df, window=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeats(documents(spark, [])).collect()
