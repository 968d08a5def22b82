"""DuckDB reference query that independently verifies the binned mutual information job."""

from cohortml.plans.classifiers_sql import unpivot_features_sql
from cohortml.plans.preparation_sql import FEATURE_TABLE

BINNED_MUTUAL_INFORMATION = f"""
WITH z_scores AS (
    SELECT feature, target,
        (value - avg(value) OVER same) / coalesce(nullif(stddev_pop(value) OVER same, 0), 1) AS z
    FROM ({unpivot_features_sql(FEATURE_TABLE)}) WINDOW same AS (PARTITION BY feature)
), pairs AS (
    SELECT feature, target, least(greatest(floor(4 * z), -16), 15)::INT AS bin,
        count(*) / sum(count(*)) OVER (PARTITION BY feature) AS pair_share
    FROM z_scores GROUP BY feature, target, bin
), shares AS (
    SELECT *, sum(pair_share) OVER (PARTITION BY feature, bin) AS bin_share,
        sum(pair_share) OVER (PARTITION BY feature, target) AS class_share
    FROM pairs
)
SELECT feature, count(DISTINCT bin)::INT AS bins,
    greatest(sum(pair_share * ln(pair_share / (bin_share * class_share))), 0) AS score
FROM shares GROUP BY feature"""
