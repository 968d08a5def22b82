"""Rank and select features by their mutual information with the label."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    element_at,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
)

from cohortml.functions.cleaning import finite_or_null
from cohortml.functions.special import digamma
from cohortml.operators.features import feature_names
from cohortml.operators.folds import ALL_ROWS, Split, with_single_fold
from cohortml.operators.neighbours import NUM_NEIGHBOURS, count_neighbours
from cohortml.operators.scaling import Scaler
from cohortml.schema import FEATURES, KEY, LABEL

# Bins are a quarter of a standard deviation wide. Z-scores beyond +/-4 are clipped to the end bins.
BINS_PER_STDDEV = 4
LOWEST_BIN, HIGHEST_BIN = -16, 15

# Round scores so that floating-point summation order cannot affect tie-breaking.
_SCORE_DECIMALS = 12


def rank_vector_features(
    df: DataFrame,
    vector: Column,
    key: str,
    label: str,
    splits: Sequence[Split] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Rank the elements of an array column by mutual information with an integer label.

    The score is the nearest-neighbour estimate of Ross, "Mutual Information between Discrete
    and Continuous Data Sets" (2014), in nats. It treats every feature as continuous and breaks
    ties with noise derived from ``seed`` and the unique ``key``. For equal scores, the higher
    position ranks first. If ``splits`` is given, ``df`` must have a ``folds`` column and each
    split is ranked on its training rows only.

    Returns ``repeat_no, fold, position, patients, score, score_rank``; positions are 1-based.
    """
    if splits is None:
        df, splits = with_single_fold(df), [ALL_ROWS]
    points_df = (
        df.filter(col(label).isNotNull())
        .select(key, label, "folds", posexplode(vector.cast("array<double>")))
        .toDF("key", "label", "folds", "position", "value")
        .filter(finite_or_null("value").isNotNull())
        .withColumns({"position": expr("position + 1"), "label": expr("int(label)")})
    )
    class_stats_df = (
        count_neighbours(points_df, splits, seed)
        .groupBy("position", "split", "label")
        .agg(
            expr("sum(points) as size"),
            expr(f"greatest(1, least({NUM_NEIGHBOURS}, sum(points) - 1)) as k"),
            F.sum(col("points") * digamma("neighbours")).alias("crowding"),
        )
    )
    class_terms = col("size") * (digamma("k") - digamma("size")) - col("crowding")
    totals_df = class_stats_df.groupBy("position", "split").agg(
        F.sum("size").alias("patients"), F.sum(class_terms).alias("terms")
    )
    mutual_info = digamma("patients") + expr("terms / patients")
    repeat_literals, fold_literals = (
        ", ".join(map(str, values)) for values in zip(*splits)
    )
    scores_df = totals_df.select(
        expr(f"array({repeat_literals})[split] as repeat_no"),
        expr(f"array({fold_literals})[split] as fold"),
        "position",
        "patients",
        greatest(F.round(mutual_info, _SCORE_DECIMALS), lit(0.0)).alias("score"),
    )
    rank_window = Window.partitionBy("repeat_no", "fold").orderBy(
        desc("score"), desc("position")
    )
    return scores_df.withColumn("score_rank", row_number().over(rank_window))


def rank_features(
    df: DataFrame,
    features: Sequence[str] | None = None,
    splits: Sequence[Split] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Rank ``features`` (default: all) with ``rank_vector_features`` and add ``feature`` names."""
    features = features or feature_names(df)
    ranking_df = rank_vector_features(df, array(*features), KEY, LABEL, splits, seed)
    return with_feature_names(ranking_df, features)


def with_feature_names(ranking_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return ranking_df.withColumn(
        "feature", element_at(lit(list(features)), col("position"))
    )


def candidate_feature_counts(num_features: int) -> range:
    """Return the values of k to evaluate when validating top-k feature selection."""
    return range(2, num_features + 1)


def top_features_by_split(
    ranking_df: DataFrame, feature_counts: Sequence[int] | None = None
) -> dict[Split, list[tuple[str, ...]]]:
    """Return the top k features, in feature order, for each split and k in ``feature_counts``.

    ``feature_counts`` defaults to ``candidate_feature_counts``. The ranking has one row per split
    and feature, so it is small enough to collect to the driver.
    """
    ranks_by_split = defaultdict(dict)
    for row in sorted(
        ranking_df.collect(), key=lambda row: (row.repeat_no, row.fold, row.position)
    ):
        ranks_by_split[Split(row.repeat_no, row.fold)][row.feature] = row.score_rank
    if not ranks_by_split:
        raise ValueError(
            "No class has the two training rows that feature selection needs"
        )
    return {
        split: [
            tuple(name for name, rank in feature_ranks.items() if rank <= k)
            for k in feature_counts or candidate_feature_counts(len(feature_ranks))
        ]
        for split, feature_ranks in ranks_by_split.items()
    }


def select_top_features(
    df: DataFrame, k: int, features: Sequence[str] | None = None
) -> tuple[str, ...]:
    """Return the top ``k`` features ranked over all rows, in feature order."""
    features = features or feature_names(df)
    check_feature_count(k, len(features))
    return top_features_by_split(rank_features(df, features), [k])[ALL_ROWS][0]


def check_feature_count(k: int, num_features: int) -> None:
    if not 1 <= k <= num_features:
        raise ValueError(
            f"k must be between 1 and the {num_features} features, not {k}"
        )


def compute_binned_mutual_information(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute mutual information between the label and binned z-scores in two scans, no sort."""
    scaled_df = Scaler.fit(df, features).apply(df)
    bin_sql = (
        f"floor(least(greatest({BINS_PER_STDDEV} * z, {LOWEST_BIN}), {HIGHEST_BIN}))"
    )
    joint_counts_df = (
        scaled_df.unpivot(LABEL, list(features), "feature", "z")
        .groupBy("feature", LABEL, expr(bin_sql).alias("bin"))
        .agg(expr("double(count(*)) as in_pair"))
    )
    marginals_df = joint_counts_df.repartition("feature").selectExpr(
        "*",
        "sum(in_pair) over (partition by feature) as total",
        "sum(in_pair) over (partition by feature, bin) as in_bin",
        f"sum(in_pair) over (partition by feature, {LABEL}) as in_class",
    )
    mutual_info_sql = "sum(in_pair / total * ln(in_pair * total / (in_bin * in_class)))"
    return marginals_df.groupBy("feature").agg(
        expr("int(count(distinct bin)) as bins"),
        expr(f"greatest({mutual_info_sql}, 0D) as score"),
    )
