"""Confusion matrix counts, accuracy and F1, with class 1 as the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from cohortml.schema import LABEL

# The (actual, predicted) class pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def majority_vote(prediction_cols: Sequence[str]) -> Column:
    """Return 1 where more than half of the binary prediction columns are 1, otherwise 0."""
    vote_sum = " + ".join(f"`{name}`" for name in prediction_cols)
    return expr(f"int(2 * ({vote_sum}) > {len(prediction_cols)})")


def measure(
    predictions_df: DataFrame, model_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 for each group and model.

    ``model_cols`` names the prediction columns, which are all evaluated in a single aggregation.
    Accuracy is null if there are no rows; F1 is 0 if there are no actual or predicted positives.
    """
    matrix_exprs = [
        f"named_struct('model', '{model}', "
        + ", ".join(
            f"'{cell}', count_if({LABEL} = {actual} and `{model}` = {predicted})"
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        )
        + ")"
        for model in model_cols
    ]
    counts_df = predictions_df.groupBy(*by).agg(
        expr(f"array({', '.join(matrix_exprs)}) as matrices")
    )
    return counts_df.select(*by, inline("matrices")).selectExpr(
        "*",
        "try_divide(tn + tp, tn + fp + fn + tp) as accuracy",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) as f1",
    )


def mean_over_splits(
    split_metrics: DataFrame, by: Sequence[str], repeats: int
) -> DataFrame:
    """Average accuracy and F1 across splits (unweighted), and confusion counts across repeats.

    Each repeat holds out every patient once, so the mean counts sum to the cohort size. Scores
    are summed as decimals so that models with equal results tie exactly, regardless of row order.
    """
    mean_exprs = [
        f"double(sum(cast({name} as decimal(20, 18)))) / count(*) as {name}"
        for name in ("accuracy", "f1")
    ]
    agg_exprs = [
        "int(count(*)) as splits",
        f"sum(tn + fp + fn + tp) div {repeats} as patients",
        f"sum(fn + tp) div {repeats} as positives",
        *mean_exprs,
        *[f"sum({cell}) / {repeats} as {cell}" for cell in CONFUSION_CELLS],
    ]
    return split_metrics.groupBy(*by).agg(*map(expr, agg_exprs))
