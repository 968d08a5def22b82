"""Fault injection helpers to spy on calls, crash a job mid-run and simulate executor loss."""

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application failure."""


def record_calls(
    monkeypatch: pytest.MonkeyPatch, target, name: str, stop_after: int | None = None
) -> list[tuple]:
    """Record each call's positional arguments. Raise ``SimulatedCrash`` after ``stop_after`` calls."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        if len(calls) == stop_after:
            raise SimulatedCrash("stopped on purpose")
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
