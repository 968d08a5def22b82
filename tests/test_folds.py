from itertools import combinations

import numpy as np
import pytest

from cohortml.operators.folds import FoldPlan, with_stable_folds, with_stratified_folds


def cohort(spark, size, positives, partitions=3):
    df = spark.range(size, numPartitions=partitions)
    return df.selectExpr(
        "id * 7919 - 500 as patient_no", f"int(id < {positives}) as target"
    )


def folds_and_labels(folds_df):
    rows = sorted(folds_df.collect())
    return np.array([row.folds for row in rows]).T, np.array(
        [row.target for row in rows]
    )


@pytest.mark.parametrize(
    ("size", "positives", "count"), [(25, 10, 5), (1003, 189, 5), (9, 2, 4)]
)
def test_fold_sizes_differ_by_at_most_one(spark, size, positives, count):
    folds_df = with_stratified_folds(
        cohort(spark, size, positives), FoldPlan(folds=count)
    )
    folds, labels = folds_and_labels(folds_df)
    assert folds.shape == (10, size)
    for repeat in folds:
        for group in (repeat, repeat[labels == 0], repeat[labels == 1]):
            assert np.ptp(np.bincount(group, minlength=count)) <= 1


@pytest.mark.parametrize("assign", [with_stratified_folds, with_stable_folds])
def test_repeats_are_independent(spark, assign):
    size = 5000
    folds, _ = folds_and_labels(assign(cohort(spark, size, 900), FoldPlan()))
    for first, second in combinations(folds, 2):
        pair_counts = np.bincount(5 * first + second, minlength=25)
        assert np.abs(pair_counts - size / 25).max() < 5 * np.sqrt(size / 25)


def test_folds_depend_on_seed_but_not_partitioning(spark):
    def assign_folds(partitions, **settings):
        folds_df = with_stratified_folds(
            cohort(spark, 500, 90, partitions), FoldPlan(**settings)
        )
        return folds_and_labels(folds_df)[0].tolist()

    assert assign_folds(1) == assign_folds(13)
    assert assign_folds(1, repeats=2) == assign_folds(1)[:2]
    assert assign_folds(1, seed=1) != assign_folds(1)


def test_stable_folds_are_unchanged_by_new_rows_and_label_updates(spark):
    before, _ = folds_and_labels(with_stable_folds(cohort(spark, 100, 20), FoldPlan()))
    after, _ = folds_and_labels(with_stable_folds(cohort(spark, 300, 70), FoldPlan()))
    assert (after[:, :100] == before).all()


@pytest.mark.parametrize("settings", [{"folds": 1}, {"repeats": 0}])
def test_invalid_fold_plans_are_rejected(settings):
    with pytest.raises(ValueError, match="folds"):
        FoldPlan(**settings)
