from itertools import product

from cohortml.operators.metrics import majority_vote, mean_over_splits, measure
from cohortml.runtime import create_local_dataframe
from tests.support.compare import assert_same_rows

SCHEMA = "fold int, target int, guess int"
MIXED_PREDICTIONS = [(0, 0, 0)] * 5 + [(0, 0, 1)] + [(0, 1, 0)] * 2 + [(0, 1, 1)] * 2
ALL_NEGATIVE_PREDICTIONS = [(1, 0, 0)] * 30


def test_f1_uses_positive_class_and_is_zero_when_undefined(spark):
    metrics = measure(
        create_local_dataframe(
            spark, MIXED_PREDICTIONS + ALL_NEGATIVE_PREDICTIONS, SCHEMA
        ),
        ["guess"],
        by=["fold"],
    )
    expected = [
        (0, "guess", 5, 1, 2, 2, 0.7, 4 / 7),
        (1, "guess", 30, 0, 0, 0, 1.0, 0.0),
    ]
    assert_same_rows(metrics, expected)


def test_empty_input_returns_zero_counts_and_null_accuracy(spark):
    metrics = measure(create_local_dataframe(spark, [], SCHEMA), ["guess"])
    assert_same_rows(metrics, [("guess", 0, 0, 0, 0, None, 0.0)])


def test_splits_are_weighted_equally_regardless_of_size(spark):
    metrics = measure(
        create_local_dataframe(
            spark, MIXED_PREDICTIONS + ALL_NEGATIVE_PREDICTIONS, SCHEMA
        ),
        ["guess"],
        by=["fold"],
    )
    expected = [("guess", 2, 40, 4, 0.85, 2 / 7, 35.0, 1.0, 2.0, 2.0)]
    assert_same_rows(mean_over_splits(metrics, ["model"], repeats=1), expected)


def test_majority_vote_requires_two_of_three(spark):
    predictions = list(product((0, 1), repeat=3))
    votes_df = create_local_dataframe(
        spark, predictions, "a int, b int, c int"
    ).withColumn("vote", majority_vote("abc"))
    assert_same_rows(votes_df, [(*row, int(sum(row) >= 2)) for row in predictions])
