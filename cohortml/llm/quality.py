"""Score document quality with repetition rules and a hashed n-gram likelihood ratio in Spark SQL.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted
documents and one on the whole raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). The mean log-ratio per n-gram is near 0 for text that resembles the
trusted documents, and strongly negative for text made of n-grams they lack. Filtering uses a fixed
threshold rather than random resampling.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from cohortml.llm.documents import sample_by_hash
from cohortml.llm.expressions import bind_once, run_starts, split_on_whitespace
from cohortml.llm.words import NON_SPACE

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# In nats per n-gram: at this threshold, n-grams are on average 82% as likely in trusted text.
MIN_SCORE = -0.2

SYMBOL_PATTERN = "[#*$%&|<>]"

# Tokenize punctuation separately, so its counts are not fragmented across adjacent words.
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|\p{Punct}+"

# Weights are fixed-point integers (millionths of a nat), so their sum is exact in any order.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log-likelihood ratio of each hash bucket, in millionths of a nat."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log-ratio of the text's n-grams, or 0 if it has none."""
        weights = from_json(lit(json.dumps(self.weights)), "array<bigint>")

        def mean_log_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0).cast("long"), lambda acc, idx: acc + weights[idx]
            )
            return total / greatest(size(buckets), lit(1)) / _WEIGHT_SCALE

        return bind_once(_buckets(text, len(self.weights)), mean_log_ratio)


def sample_trusted_documents(
    documents: DataFrame, labels: DataFrame, at_most: int = 20_000
) -> DataFrame:
    """Return the documents for up to ``at_most`` ids labeled ``quality`` 1 and not ``toxic``."""
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    sampled_ids = sample_by_hash(trusted_ids, col("doc_id"), at_most)
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_likelihood_ratio(
    trusted: DataFrame, corpus: DataFrame, num_buckets: int = 1 << 13
) -> LikelihoodRatio:
    """Fit the model from the n-gram counts of the ``text`` column in both DataFrames.

    The trusted counts are smoothed with ``num_buckets`` pseudo-counts that follow the corpus
    distribution. A small trusted set therefore gives weights near 0, and an empty one gives a model
    that rejects nothing. The trusted set should be representative of the good documents: anything
    found only in the corpus scores low, including a language or a heavily duplicated text.
    """
    target_counts, raw_counts = (
        _count_ngrams_by_bucket(df, num_buckets) for df in (trusted, corpus)
    )
    target_total = sum(target_counts.values()) + num_buckets
    raw_total = sum(raw_counts.values()) + num_buckets
    weights = []
    for bucket in range(num_buckets):
        raw_prob = (raw_counts.get(bucket, 0) + 1) / raw_total
        target_prob = (
            target_counts.get(bucket, 0) + num_buckets * raw_prob
        ) / target_total
        weights.append(round(math.log(target_prob / raw_prob) * _WEIGHT_SCALE))
    return LikelihoodRatio(tuple(weights))


def score_quality(
    documents: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and filter flags, replacing existing columns with the same names.

    ``n_words``, ``word_chars``  number of words, and total code points in them
    ``n_symbols``                number of characters matching ``SYMBOL_PATTERN``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by trigrams that occur at least twice
    ``base_failed``              whether there are too few words or too many repeated words
    ``quality_score``, ``kept``  mean log-ratio; whether both the score and the base rules pass

    Each row is scored on its ``text`` alone, so null and duplicate ids have no effect. A null or
    empty text has zero counts and fails the length rule. A score equal to ``min_score`` passes.
    """
    metrics = array(
        _compute_quality_metrics(col("text").cast("string"), model, min_score)
    )
    metric_columns = documents.select(inline(metrics)).columns
    return documents.drop(*metric_columns).select("*", inline(metrics))


def drop_low_quality(
    documents: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, without adding columns."""
    return documents.filter(
        _compute_quality_metrics(col("text").cast("string"), model, min_score)["kept"]
    )


def _compute_quality_metrics(
    text: Column, model: LikelihoodRatio, min_score: float
) -> Column:
    text = coalesce(text, lit(""))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_columns = [
            value.cast("long").alias(name) for name, value in counts.items()
        ]
        return struct(*count_columns, model.score(text).alias("quality_score"))

    def add_filter_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        score = metrics["quality_score"]
        is_repetitive = 100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        is_kept = ~base_failed & (score >= min_score)
        return metrics.withField("base_failed", base_failed).withField("kept", is_kept)

    return bind_once(
        bind_once(split_on_whitespace(text), build_metrics), add_filter_flags
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return bind_once(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, found by sorting the trigrams by hash."""

    def build_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(trigram_hash.alias("hash"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            return trigram["hash"].isin(
                get(trigrams, idx - 1)["hash"], get(trigrams, idx + 1)["hash"]
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = transform(starts, lambda start: sequence(start, start + 2))
        return size(array_distinct(flatten(positions)))

    return bind_once(
        sort_array(transform(run_starts(words, 3), build_trigram)), count_covered_words
    )


def _buckets(text: Column, num_buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram in the text."""

    def to_bucket(*tokens: Column) -> Column:
        return pmod(F.hash(*tokens), lit(num_buckets))

    def hash_ngrams(tokens: Column) -> Column:
        bigram_buckets = transform(
            run_starts(tokens, 2), lambda idx: to_bucket(tokens[idx], tokens[idx + 1])
        )
        return concat(transform(tokens, lambda token: to_bucket(token)), bigram_buckets)

    return bind_once(
        regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0), hash_ngrams
    )


def _count_ngrams_by_bucket(documents: DataFrame, num_buckets: int) -> dict[int, int]:
    ngrams = documents.select(
        explode(_buckets(col("text").cast("string"), num_buckets))
    )
    return dict(ngrams.groupBy("col").count().collect())
