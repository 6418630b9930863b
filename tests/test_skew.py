"""Tests that skew-handling operators match their standard equivalents and split hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from holdfast import Models
from holdfast.operators import chains
from holdfast.operators.lifecycle import CUSTOMER_ATTRIBUTES
from holdfast.operators.skew import (
    SLICE,
    RunningAggregate,
    salted_join,
    repeat_rows,
    range_partition_into_slices,
    with_preceding_aggregates,
)
from holdfast.sources.exports import CUSTOMERS, EVENTS
from tests.exports import HOT_CUSTOMER_ID, PLANS, write_exports
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    run_sql_definition,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def at_scale(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows share a hot key and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, (row_id % 200).cast("string")
    )
    return spark.range(8000).select(
        key.alias("key"), row_id, xxhash64(row_id).alias("value")
    )


def max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_sliced_running_aggregates_match_standard_window(lopsided):
    aggregates = {
        "n": RunningAggregate(F.sum, lit(1)),
        "least": RunningAggregate(F.min, when(col("id") % 7 == 0, col("value"))),
    }
    sliced_df = range_partition_into_slices(lopsided, "key", [desc("id")])
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = lopsided.withColumns(
        {
            name: spec.aggregate(spec.value).over(preceding_window)
            for name, spec in aggregates.items()
        }
    )

    assert_same_rows(
        with_preceding_aggregates(sliced_df, "key", **aggregates).select(
            *expected_df.columns
        ),
        expected_df,
    )
    assert sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 1600


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, lopsided, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("1", 3), ("absent", 4), (None, 5)],
        "key string, x int",
    )
    joined_df = salted_join(lopsided, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 0.2


def test_repeat_rows_distributes_output_across_partitions(spark):
    counts = [("a", 20_001), ("b", 100), ("c", 1), ("d", 0)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "key string, n long"), "n", block_size=100
    )
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == counts[:3]
    assert max_partition_share(repeated_df) < 0.25


@pytest.fixture(scope="module")
def one_busy_day(tmp_path_factory):
    """Write exports where nearly all events share one customer and date, with a cancellation near the end."""
    rng = random.Random(1)
    events = [
        (
            f"E{i}",
            HOT_CUSTOMER_ID,
            "2024-05-05",
            "upgrade",
            *rng.choices(PLANS, k=2),
            None,
        )
        for i in range(400)
    ]
    events += [
        ("E85x", HOT_CUSTOMER_ID, "2024-05-05", "cancellation", "Pro", None, None),
        ("E1", HOT_CUSTOMER_ID, "2024-05-06", "upgrade", "Starter", "Pro", None),
        ("E0", HOT_CUSTOMER_ID, None, "upgrade", "Starter", "Pro", None),
    ]
    customers = [(HOT_CUSTOMER_ID, "2024-01-01", "Starter", None, None, None)]
    return write_exports(
        tmp_path_factory.mktemp("busy"), **{CUSTOMERS: customers, EVENTS: events}
    )


@pytest.mark.parametrize("exports", ["messy_source", "one_busy_day"])
def test_ordered_event_models_match_sql_definitions_when_customer_spans_slices(
    spark, request, exports
):
    source = request.getfixturevalue(exports)
    models = Models(spark, source)
    timeline_df = models.event_timeline
    assert (
        timeline_df.filter(col("customer_id") == HOT_CUSTOMER_ID)
        .select(SLICE)
        .distinct()
        .count()
        > 2
    )

    assert_same_rows(
        models.fact_subscription_event,
        run_sql_definition(source, "fact_subscription_event"),
    )
    assert_same_rows(
        chains.find_plan_chain_breaks(timeline_df),
        run_sql_definition(source, "event_chain_breaks"),
    )
    assert_same_rows(
        chains.replay_ledger(timeline_df, block_size=4),
        run_sql_definition(source, "plan_ledger_replay"),
    )
