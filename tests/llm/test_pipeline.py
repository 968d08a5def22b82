import numpy as np
import pytest

import corpus_pipeline
from cohortml.runtime import create_local_dataframe
from tests.llm import corpora
from tests.llm.corpora import with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def prose(seed, num_words):
    """Generate text from a small shared vocabulary to mimic documents in the same language."""
    return corpora.random_text(seed, num_words, vocabulary=40)


def write_corpus(spark, folder, texts, benchmark_items):
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    labels = [(doc_id, 1, 0) for doc_id, _ in texts if doc_id and doc_id >= 100]
    tables = {
        "documents": with_conflicting_columns(
            create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
            "kept",
            "n_words",
            "ids",
        ),
        "labels": create_local_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, encode, tmp_path):
    original = prose(1, 200)
    passage = prose(2, 60)
    question = prose(3, 15)
    unique_text = prose(4, 70)
    clean_docs = {n: prose(n, 300) for n in range(100, 200)}
    clean_docs |= {1: original, 5: f"{prose(5, 70)} {passage}", None: prose(6, 60)}
    dirty_docs = {
        2: original,
        3: f"{original} and two",
        6: f"{passage} {unique_text}",
        7: passage,
        8: f"{prose(8, 70)} {question}",
        9: "too short",
        10: None,
        11: prose(11, 90).replace(" ", "!! | "),
    }
    texts = [*clean_docs.items(), *dirty_docs.items(), (1, original)]
    folder = write_corpus(spark, tmp_path, texts, [(0, question)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining_ids = {*clean_docs, *dirty_docs}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{9, 10, 11}, {2, 3}, {7}, {8}]
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids, name
    assert not docs.filter("n_chars != length(text)").count()

    tokens_by_doc = {}
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("piece").collect()
    ):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0]
        for doc_id, text in (clean_docs | {6: unique_text}).items()
    }


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [])
    ).collect()
