import math
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from cohortml.llm.quality import (
    LikelihoodRatio,
    drop_low_quality,
    fit_likelihood_ratio,
    score_quality,
    sample_trusted_documents,
)
from cohortml.llm.queries import read_corpus_table
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.compare import assert_same_rows

NEUTRAL_MODEL = LikelihoodRatio((0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_including_edge_cases(spark):
    rows = [
        (seed, random_text(seed, seed, 2 + seed % 9).replace("w0 ", "#\n"))
        for seed in range(120)
    ]
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    rows += [
        *edge_case_documents(),
        (None, "a\n\n \na\na\r\n<|>\n"),
        *[(1, half_repeated)] * 2,
    ]
    df = with_conflicting_columns(documents(spark, rows), "n_words", "kept")
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_quality(df, NEUTRAL_MODEL).select("doc_id", *METRIC_COLUMNS, "kept"),
        expected,
    )
    filtered_df = drop_low_quality(df, NEUTRAL_MODEL)
    assert filtered_df.dtypes == df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    num_buckets = 1 << 13
    corpus = documents(spark, [(1, "a b"), (2, "a c")])
    model = fit_likelihood_ratio(corpus.filter("doc_id = 1"), corpus, num_buckets)

    def log_ratio(trusted_count, raw_count):
        raw_prob = (raw_count + 1) / (6 + num_buckets)
        return math.log(
            (trusted_count + num_buckets * raw_prob) / (3 + num_buckets) / raw_prob
        )

    expected = [(n, (log_ratio(1, 2) + 2 * log_ratio(2 - n, 1)) / 3) for n in (1, 2)]
    assert_same_rows(
        score_quality(corpus, model).select("doc_id", "quality_score"), expected, 1e-6
    )


def test_score_threshold_is_inclusive(spark):
    df = documents(spark, [(1, random_text(1, 60))])
    model = LikelihoodRatio((-250_000,))
    assert [
        drop_low_quality(df, model, threshold).count() for threshold in (-0.25, -0.249)
    ] == [1, 0]


def test_filter_agrees_with_held_out_labels(spark, sample_tables):
    corpus, labels = (
        read_corpus_table(spark, sample_tables, n) for n in ("documents", "labels")
    )
    trusted_docs = sample_trusted_documents(corpus, labels.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        corpus, fit_likelihood_ratio(trusted_docs, corpus)
    ).filter("NOT base_failed")
    held_out = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_trusted_sample_is_capped_and_empty_sample_yields_zero_weights(spark):
    corpus = documents(spark, [(n, random_text(n, 60)) for n in range(30)])
    rows = [
        (0, None, 0),
        (1, 1, 1),
        (2, 0, 0),
        (None, 1, 0),
        *[(n, 1, None) for n in range(3, 30)],
    ]
    labels = create_local_dataframe(
        spark, rows, "doc_id bigint, quality int, toxic int"
    )
    assert sample_trusted_documents(corpus, labels).count() == 27
    assert 0 < sample_trusted_documents(corpus, labels, at_most=5).count() <= 5
    assert set(fit_likelihood_ratio(documents(spark, []), corpus).weights) == {0}


def test_handles_empty_corpus_and_plan_has_no_python_udfs(spark):
    empty_df = documents(spark, [])
    assert not score_quality(
        empty_df, fit_likelihood_ratio(empty_df, empty_df)
    ).collect()
    scored_df = score_quality(documents(spark, [(1, "a")]), NEUTRAL_MODEL)
    assert not re.search(
        "Python|Arrow", scored_df._jdf.queryExecution().executedPlan().toString()
    )
