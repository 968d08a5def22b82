import pytest
from pyspark.sql.functions import spark_partition_id

from cohortml.operators import joins
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark, large_table_plans, monkeypatch):
    """Return a skewed DataFrame (one third key 7, one third null keys) and its lookup table."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    key_expr = "case id % 3 when 0 then 7 when 1 then id % 200 end as key"
    lookup_df = spark.range(150).selectExpr("id as key", "id * 2 as value")
    return spark.range(3000, numPartitions=24).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(skewed, how):
    df, lookup_df = skewed
    assert_same_rows(
        joins.lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions(skewed, hot_key):
    joined_df = joins.lookup(*skewed, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    partition_ids = [row.task for row in joined_df.collect() if row.key == hot_key]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.7 * len(partition_ids)
