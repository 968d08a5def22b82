"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cohortml.operators import features, joins
from cohortml.operators.folds import FoldPlan, fold_assignment, with_stratified_folds
from cohortml.operators.selection import rank_features
from cohortml.plans import classifiers, preparation, quality
from cohortml.plans.validation import CrossValidation
from cohortml.sources.output import Output
from tests.support.faults import record_calls

UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture
def plan_of(capsys, large_table_plans):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_means_use_partial_aggregation_and_single_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(preparation.patient_means(spark, odd_tables))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")
    assert "PushedFilters: [IsNotNull(patient_no)]" in plan and "taken_at" not in plan


def test_repeats_share_one_window_that_subpartitions_classes(spark, plan_of):
    df = spark.range(1000).selectExpr("id as patient_no", "int(id % 2) as target")
    plan = plan_of(with_stratified_folds(df, FoldPlan()))
    assert (
        len(re.findall(r"\bWindow \[", plan))
        == len(re.findall(r"\bExchange", plan))
        == 1
    )
    assert "windowspecdefinition(_part" in plan


def test_fold_assignment_prunes_feature_columns(spark, plan_of):
    df = spark.range(50).selectExpr(
        "id as patient_no", "int(id % 2) as target", "sin(id) as age"
    )
    with Output(spark, None, "folds") as out, CrossValidation(
        df, FoldPlan(), out
    ) as validation:
        plan = plan_of(fold_assignment(validation.folded))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "folds" in read_schema and "age" not in read_schema


def test_sorted_points_are_not_reshuffled(spark, plan_of):
    df = spark.range(200).selectExpr(
        "id as patient_no", "int(id % 2) as target", "sin(id) as x"
    )
    plan = plan_of(rank_features(df)).splitlines()
    join_idx = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line)
    scan_idx = next(i for i, line in enumerate(plan) if "Scan ExistingRDD" in line)
    assert "Exchange" not in "".join(plan[join_idx:scan_idx])
    assert "partial_sum" in plan[join_idx - 3] and "MapInArrow" in plan[join_idx - 2]


def test_roster_key_counts_are_computed_once(spark, odd_tables, monkeypatch):
    calls_per_module = [
        record_calls(monkeypatch, module, "key_counts") for module in (features, joins)
    ]
    classifiers.naive_bayes_predict(spark, odd_tables).collect()
    assert sum(map(len, calls_per_module)) == 1


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_attributes,
        preparation.prepare_readings_joint,
        quality.roster_coverage,
        classifiers.majority_vote,
        classifiers.metrics_by_comorbidity,
    ],
)
def test_job_plans_avoid_unscalable_operators(spark, odd_tables, plan_of, job):
    plan = plan_of(job(spark, odd_tables))
    assert not [operator for operator in UNSCALABLE_PLAN_NODES if operator in plan]
