"""Check that results are unchanged when executor state is lost in the middle of a job."""

import pytest

from cohortml.models.training import TrainingSet
from cohortml.plans import classifiers, preparation, selection
from tests.support.compare import assert_same_rows
from tests.support.faults import simulate_executor_loss


def test_training_recovers_from_executor_loss_before_every_pass(
    spark, odd_tables, monkeypatch
):
    expected_df = classifiers.decision_tree_fit(spark, odd_tables)
    original_summarize = TrainingSet.summarize

    def summarize_after_loss(*args):
        simulate_executor_loss(spark)
        return original_summarize(*args)

    monkeypatch.setattr(TrainingSet, "summarize", summarize_after_loss)
    assert_same_rows(classifiers.decision_tree_fit(spark, odd_tables), expected_df)


@pytest.mark.parametrize(
    "job", [preparation.prepare_attributes, selection.mutual_information]
)
def test_range_partitioned_results_recompute_deterministically(
    spark, odd_tables, large_table_plans, job
):
    result_df = job(spark, odd_tables)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
