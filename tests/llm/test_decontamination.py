import re

import pytest

from cohortml.llm import positional_index
from cohortml.llm.decontamination import contamination, drop_contaminated
from cohortml.llm.positional_index import build_index, search
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# A synthetic 14-word benchmark item.
QUESTION = "Which of these, if any, is THE largest prime below one hundred and one?"


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def match_end(words, start, phrase, slop):
    if words[start] != phrase[0]:
        return None
    search_window = words[start : start + len(phrase) + slop]
    end = 0
    for term in phrase:
        if term not in search_window[end:]:
            return None
        end = search_window.index(term, end) + 1
    return start + end


def reference_contamination(rows, items, window, slop=0):
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item in items:
            item = terms(item)
            length = min(window, len(item))
            for phrase in {
                tuple(item[i : i + length]) for i in range(len(item) - length + 1)
            }:
                for start in range(len(words) if phrase else 0):
                    if end := match_end(words, start, phrase, slop):
                        hit_positions.update(range(start, end))
                        matched_ids.add("" if item_id is None else str(item_id))
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        )


def select_report_columns(report):
    return report.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize("window, slop", [(4, 0), (1, 0), (5, 2)])
def test_contamination_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, window, slop
):
    monkeypatch.setattr(positional_index, "ITEM_BLOCK_CHARS", 150)
    rows = [(seed, random_text(seed, seed % 70, vocabulary=5)) for seed in range(150)]
    items = [
        (seed, random_text(1000 + seed, 2 + seed, vocabulary=6)) for seed in range(12)
    ]
    report = contamination(
        documents(spark, rows), benchmark(spark, items), window, slop
    )
    assert_same_rows(
        select_report_columns(report),
        reference_contamination(rows, items, window, slop),
    )


def test_handles_edge_case_rows(spark):
    contaminated_text = f"intro {QUESTION.upper()} outro"
    halves = [(3, QUESTION[:35]), (4, QUESTION[35:])]
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "clean"),
        (None, contaminated_text),
        *halves,
        *edge_case_documents(),
    ]
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, QUESTION),
        (None, "one"),
        (2, None),
        (3, "?!"),
    ]
    df = with_conflicting_columns(
        documents(spark, rows, 1), "n_hit", "spans", "item_id"
    )
    report = contamination(
        df, with_conflicting_columns(benchmark(spark, items), "doc_id")
    )
    assert_same_rows(
        select_report_columns(report), reference_contamination(rows, items, 10)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    df = documents(spark, [(1, "a b"), (2, "c d")], 1).sortWithinPartitions("doc_id")
    report = contamination(df, benchmark(spark, [(1, "b c")]), slop=1)
    assert not report.filter("contaminated").count()


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        (None, None),
        (2, "ok"),
        (2, "ok"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "contaminated")
    clean_df = drop_contaminated(df, benchmark(spark, [(1, QUESTION)]))
    assert clean_df.columns == df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [row for row in rows if row[1] != QUESTION]
    )


def test_empty_tables(spark):
    assert not contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).collect()
    report = contamination(
        documents(spark, [(1, "a"), (2, None)]), benchmark(spark, [])
    )
    assert_same_rows(
        select_report_columns(report), [(1, 1, 0, [], False), (2, 0, 0, [], False)]
    )


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    build_index(
        documents(spark, [(1, "the quick brown fox"), (2, "a quick fox")]),
        f"{tmp_path}/i",
    )
    index = spark.read.parquet(f"{tmp_path}/i")
    items = benchmark(spark, [(7, "Quick fox")])
    for slop, expected in [(0, [(2, 1, 3)]), (1, [(1, 1, 4), (2, 1, 3)])]:
        assert_same_rows(
            search(index, items, slop=slop).select("doc_id", "start", "end"), expected
        )
