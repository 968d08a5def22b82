"""Steps shared by all cross-validation jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortml.models.scoring import Model, Sweep
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.operators.features import feature_names
from cohortml.operators.folds import FoldPlan, fold_assignment, with_stratified_folds
from cohortml.operators.metrics import mean_over_splits, measure
from cohortml.operators.selection import (
    top_features_by_split,
    rank_features,
    with_feature_names,
)
from cohortml.runtime import run_concurrently, materialize_as_parquet
from cohortml.sources.output import Output


class CrossValidation:
    """A cross-validation run over a DataFrame with key, feature and label columns.

    Each step writes its table to ``out``. Use as a context manager to release the cache on exit.
    """

    def __init__(self, features_df: DataFrame, plan: FoldPlan, out: Output):
        self.plan = plan
        self.out = out
        self.folded = materialize_as_parquet(
            with_stratified_folds(features_df, plan), "folded"
        )
        self.training = TrainingSet(self.folded, feature_names(features_df))
        out.write_in_background("folds", fold_assignment(self.folded))

    def __enter__(self) -> "CrossValidation":
        return self

    def __exit__(self, *exc_info) -> None:
        self.training.__exit__(*exc_info)

    def rank_features(self) -> DataFrame:
        """Rank the features within each split, using only that split's training rows."""
        ranking_df = self.out.write("rankings", rank_in_splits(self.folded, self.plan))
        # The written table may use display names that differ from the feature column names.
        return with_feature_names(ranking_df, self.training.features)

    def sweep_feature_counts(self) -> Sweep:
        """Build a sweep with one fit per split and feature count, on that split's top features."""
        ranking_df, _ = run_concurrently(
            self.out.spark, self.rank_features, self.training.prepare
        )
        sweep = Sweep.over_feature_counts(fits_by_feature_count(ranking_df))
        self.out.write_in_background(
            "selections", sweep.selection_table(self.out.spark)
        )
        return sweep

    def label_held_out(
        self, sweep: Sweep, models: Mapping[str, Sequence[Model]]
    ) -> DataFrame:
        """Write the models and return each model's predictions for its split's held-out rows."""
        for name, fitted_models in models.items():
            models_df = sweep.model_table(self.out.spark, fitted_models)
            self.out.write_in_background(f"models/{name}", models_df)
        return sweep.label_held_out(self.folded, models)

    def curves(
        self, sweep: Sweep, predictions_df: DataFrame, model_names: Sequence[str]
    ) -> DataFrame:
        """Write per-split metrics and return their means by model and hyperparameter value."""
        split_metrics_df = self.out.write(
            "split_metrics", measure(predictions_df, model_names, sweep.keys)
        )
        return mean_over_splits(
            split_metrics_df, ("model", sweep.setting), self.plan.repeats
        )


def rank_in_splits(folds_df: DataFrame, plan: FoldPlan) -> DataFrame:
    return rank_features(folds_df, splits=plan.splits, seed=plan.seed)


def fits_by_feature_count(ranking_df: DataFrame) -> list[FitSpec]:
    subsets_by_split = top_features_by_split(ranking_df)
    return [
        FitSpec(features, split)
        for split, subsets in subsets_by_split.items()
        for features in subsets
    ]
