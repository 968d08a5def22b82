"""Train the naive Bayes, SVM and decision tree classifiers and combine them by majority vote."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cohortml.models.naive_bayes import fit_naive_bayes
from cohortml.models.scoring import Model
from cohortml.models.svm import fit_svms
from cohortml.models.training import FitSpec, TrainingSet
from cohortml.models.tree import fit_trees
from cohortml.operators.metrics import majority_vote
from cohortml.runtime import run_concurrently
from cohortml.schema import FEATURES

NAIVE_BAYES = "naive_bayes"
SVM = "svm"
TREE = "tree"
VOTE = "vote"
TRAINERS = {NAIVE_BAYES: fit_naive_bayes, SVM: fit_svms, TREE: fit_trees}
VOTERS = tuple(TRAINERS)


def fit_classifiers(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    model_names: Collection[str] = VOTERS,
) -> dict[str, list[Model]]:
    """Fit each named classifier for every spec in ``fits``, running the trainers concurrently."""
    trainers = [partial(TRAINERS[name], training, fits) for name in model_names]
    return dict(
        zip(model_names, run_concurrently(training.rows.sparkSession, *trainers))
    )


def fit_on_all_rows(
    features_df: DataFrame,
    model_names: Collection[str] = VOTERS,
    features: Sequence[str] = FEATURES,
) -> dict[str, Model]:
    """Fit each named classifier once on the full feature table."""
    with TrainingSet(features_df, features) as training:
        models = fit_classifiers(training, [FitSpec(training.features)], model_names)
    return {name: model for name, (model,) in models.items()}


def with_majority_vote(predictions_df: DataFrame) -> DataFrame:
    """Add a majority vote column. Three binary classifiers cannot tie."""
    return predictions_df.withColumn(VOTE, majority_vote(VOTERS))
