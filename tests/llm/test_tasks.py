import pytest
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.tasks import aggregate_by_key, working_tables

# Simulate billions of rows with thousands: disable broadcast joins and lower the thresholds for splitting skewed partitions.
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def large(spark):
    session = spark.newSession()
    for setting, value in SKEW_JOIN_CONFIG.items():
        session.conf.set(setting, value)
    return session


def uses_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_aggregate_by_key_enables_skew_join_on_hot_key(large):
    df = large.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    baseline_df = df.join(df.groupBy("key").agg(F.max("id").alias("last")), "key")
    joined_df = df.join(aggregate_by_key(df, "key", last=F.max("id")), "key")
    assert uses_skew_join(joined_df) and not uses_skew_join(baseline_df)
    assert sorted(joined_df.collect()) == sorted(baseline_df.collect())


def test_connected_components_uses_skew_join_for_giant_component(large):
    edges_df = large.range(1, 20_000, numPartitions=8).selectExpr(
        "id AS node", "if(id = 1, 0L, 1L) AS parent"
    )
    steps = []
    with working_tables(large) as materialize:
        components_df = connected_components(
            edges_df, lambda df: steps.append(df) or materialize(df)
        )
        assert components_df.groupBy("parent").count().collect() == [(0, 19_999)]
    assert uses_skew_join(steps[0])


def test_working_tables_restores_spark_config(large):
    large.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    original_value = large.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
    with working_tables(large):
        assert large.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert large.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
    assert (
        large.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == original_value
    )
