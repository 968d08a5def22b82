import math
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from cohortml.operators import joins, neighbours
from cohortml.operators.folds import ALL_ROWS, FoldPlan
from cohortml.operators.selection import (
    top_features_by_split,
    rank_features,
    select_top_features,
)
from cohortml.plans.selection import select_k_best_wide
from cohortml.runtime import arrow_schema
from tests.support import brute_force
from tests.support.builders import make_feature_table, write_tables
from tests.support.compare import assert_same_rows
from tests.support.memory import collect_with_peak_memory


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the block size so that most neighbourhoods span several blocks."""
    monkeypatch.setattr(neighbours, "POINTS_PER_BLOCK", 12)


def test_separated_classes_match_hand_computed_score(spark):
    x = np.array([[0, 1, 3, 7, 100, 101, 103, 107]], float).T
    (row,) = rank_features(*make_feature_table(spark, x, x[:, 0] > 50)).collect()
    assert row.score == pytest.approx(1 / 4 + 1 / 5 + 1 / 6 + 1 / 7)


@pytest.mark.parametrize(("block", "stride"), [(12, 100), (1000, 7)])
def test_every_split_matches_brute_force(spark, monkeypatch, block, stride):
    monkeypatch.setattr(neighbours, "POINTS_PER_BLOCK", block)
    monkeypatch.setattr(neighbours, "_STRIDE", stride)
    rng = np.random.default_rng(1)
    y = np.array([0] * 80 + [1] * 30 + [2] * 6 + [3] * 3 + [4])
    noise = rng.integers(2**20, size=(len(y), 3)) / 2**20
    x = np.column_stack(
        [noise[:, 0] + y / 2, noise[:, 1] + 10 * (y == 1), noise[:, 2] + 5 * y]
    )
    folds = rng.integers(3, size=(len(y), 2))
    splits = FoldPlan(3, 2).splits

    ranking = rank_features(*make_feature_table(spark, x, y, folds), splits).collect()
    assert len(ranking) == 3 * len(splits)
    for row in ranking:
        train_mask = folds[:, row.repeat_no] != row.fold
        labels = y[train_mask].tolist()
        expected = brute_force.mutual_information(
            x[train_mask, row.position - 1].tolist(), labels
        )
        assert row.patients == sum(labels.count(label) > 1 for label in labels)
        assert expected > 0
        assert row.score == pytest.approx(expected, abs=1e-10)


def test_packing_and_counting_peak_memory_is_bounded_by_block_size(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    rng = np.random.default_rng(8)
    size = 300_000
    splits = FoldPlan().splits[::20]
    labels = rng.integers(2, size=size)
    folds = rng.integers(5, size=(size, 10))
    points = np.column_stack(
        [rng.integers(2**30, size=(size, 2)), np.ones(size), labels, folds]
    )
    arrays = pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1])
    batches = pa.table({"point": arrays}).to_batches(10_000)
    block_bytes = size * (16 + 2 * 10)

    schema = arrow_schema(neighbours._BLOCK_SCHEMA)
    (block,), packing_peak = collect_with_peak_memory(
        neighbours._pack_block(splits, schema, batches)
    )
    block = block.append_column("halo", pa.nulls(1))
    schema = arrow_schema(neighbours._COUNT_SCHEMA)
    (counts,), counting_peak = collect_with_peak_memory(
        neighbours._count_neighbours_in_blocks(splits, schema, [block])
    )

    assert max(packing_peak, counting_peak) < 2.25 * block_bytes
    total_count = sum(
        row["tally"] if row["settled"] else 1 for row in counts.to_pylist()
    )
    assert total_count == sum(
        (folds[:, repeat_no] != fold).sum() for repeat_no, fold in splits
    )


def test_scores_unchanged_when_halos_exceed_broadcast_threshold(
    spark, tiny_blocks, monkeypatch
):
    rng = np.random.default_rng(9)
    y = rng.integers(2, size=90)
    df, feature_names = make_feature_table(
        spark, rng.normal(size=(90, 2)) + y[:, None], y
    )
    expected = rank_features(df, feature_names).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(rank_features(df, feature_names), expected)


def test_tied_values_match_brute_force_with_same_jitter(spark, tiny_blocks):
    rng = np.random.default_rng(2)
    y = rng.integers(2, size=130)
    x = np.column_stack(
        [y ^ (rng.random(130) < 0.15), rng.integers(4, size=130) + 2 * y]
    )
    df, feature_names = make_feature_table(spark, x.astype(float), y)

    for row in rank_features(df, feature_names).collect():
        jitter_expr = f"shiftright(xxhash64(0L, {row.position}, patient_no), 14)"
        points = df.orderBy("patient_no").selectExpr(row.feature, jitter_expr).collect()
        values = [int(value) * 2**60 + jitter for value, jitter in points]
        assert row.score == pytest.approx(
            brute_force.mutual_information(values, y.tolist())
        )


@pytest.mark.parametrize("outlier", [1e9, 1e12, 1e13])
def test_extreme_outlier_does_not_reduce_score_precision(spark, outlier):
    rng = np.random.default_rng(5)
    y = rng.integers(2, size=400)
    values = 37 + rng.normal(size=400) / 2 + y
    values[0] = outlier
    x = np.column_stack([values, (values - values.mean()) / values.std()])
    raw, scaled = (
        rank_features(*make_feature_table(spark, x, y)).orderBy("position").collect()
    )
    exact_score = brute_force.mutual_information(
        list(map(Fraction, values)), y.tolist()
    )
    assert exact_score > 0.2 and raw.score == pytest.approx(exact_score, abs=1e-10)
    assert scaled.score == pytest.approx(exact_score, abs=0.005)


def test_binary_feature_score_approximates_true_mutual_information(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(2, size=6000)
    flag = y ^ (rng.random(len(y)) < 0.2)
    x = np.column_stack([flag, np.ones(len(y))]).astype(float)
    scores = {
        row.feature: row.score
        for row in rank_features(*make_feature_table(spark, x, y)).collect()
    }
    true_mi = math.log(2) + 0.2 * math.log(0.2) + 0.8 * math.log(0.8)
    assert scores == pytest.approx({"x0": true_mi, "x1": 0}, abs=2 / math.sqrt(len(y)))


def test_tied_scores_prefer_later_feature(spark):
    rng = np.random.default_rng(4)
    y = np.arange(40) % 2
    x = rng.random((40, 4)) + np.outer(y, [9, 9, 0, 9])
    ranking = rank_features(*make_feature_table(spark, x, y))
    selected = top_features_by_split(ranking, [1, 2, 3])[ALL_ROWS]
    assert selected == [("x3",), ("x1", "x3"), ("x0", "x1", "x3")]


def test_ranking_is_independent_of_held_out_labels_and_row_order(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(2, size=200)
    folds = rng.integers(2, size=(200, 1))
    x = (rng.integers(3, size=(200, 2)) + y[:, None]).astype(float)
    df, feature_names = make_feature_table(spark, x, y, folds)
    relabeled_df, _ = make_feature_table(
        spark, x, np.where(folds[:, 0] == 0, 1 - y, y), folds
    )
    splits = FoldPlan(2, 1).splits[:1]
    assert_same_rows(
        rank_features(relabeled_df.repartition(7), feature_names, splits),
        rank_features(df, feature_names, splits),
        0,
    )


def test_wide_selection_skips_missing_and_non_finite_values(spark, tmp_path):
    rng = np.random.default_rng(6)
    labels = rng.integers(3, size=90).tolist()
    vectors = (
        (rng.normal(size=(90, 5)) + np.outer(labels, range(5))).astype("f4").tolist()
    )
    vectors[:4] = [None, [], [0.5, None, math.nan, math.inf], [*vectors[3], 1.0]]
    labels[4:6] = [None, 77]
    data_dir = write_tables(tmp_path, embeddings=list(zip(range(90), vectors, labels)))

    scores = []
    for dim in range(5):
        rows = [
            (Fraction(vector[dim]), label)
            for vector, label in zip(vectors, labels)
            if label is not None and dim < len(vector or []) and vector[dim] is not None
            if math.isfinite(vector[dim])
        ]
        scores.append((brute_force.mutual_information(*map(list, zip(*rows))), dim + 1))
    ranked = enumerate(sorted(scores, reverse=True), start=1)
    expected = [(rank, position, score) for rank, (score, position) in ranked]
    assert_same_rows(select_k_best_wide(spark, data_dir), expected)


def test_wide_selection_returns_no_rows_for_empty_input(spark, tmp_path):
    assert (
        select_k_best_wide(spark, write_tables(tmp_path, embeddings=[])).collect() == []
    )


@pytest.mark.parametrize("k", [0, 3])
def test_rejects_out_of_range_k(spark, k):
    df, feature_names = make_feature_table(spark, np.eye(2), np.arange(2))
    with pytest.raises(ValueError, match="k must be"):
        select_top_features(df, k, feature_names)
