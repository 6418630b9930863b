"""Tests that compare sketches, samples and confidence intervals with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, col, floor, lit, when

from holdfast.operators import estimates
from holdfast.queries import quality
from holdfast.queries.definitions import build_sql_definition
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "messy"])
def source(request, sample_data, messy_source):
    return str(sample_data / "sf0.01") if request.param == "sample" else messy_source


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    n_months = 24
    n_active = 100_000
    monthly_churn = 10_000
    month_index = floor(col("id") / n_active).cast("int")
    usage_df = spark.range(n_months * n_active).select(
        (col("id") % n_active + month_index * monthly_churn).alias("customer_id"),
        add_months(lit("2022-01-01"), month_index).alias("usage_month"),
        lit(1).alias("monthly_logins"),
    )
    customers_df = spark.range(n_active + n_months * monthly_churn).selectExpr(
        "id AS customer_id", "'Web' AS acquisition_channel"
    )
    rolling_counts = collect_sorted_rows(
        estimates.estimate_rolling_active_customers(
            estimates.active_customer_sketches(usage_df, customers_df)
        )
    )
    assert len(rolling_counts) == n_months
    for months_elapsed, (_, _, *counts) in enumerate(rolling_counts):
        assert counts == pytest.approx(
            [
                n_active + monthly_churn * min(months_elapsed, window_size - 1)
                for window_size in (1, 3, 12)
            ],
            rel=0.025,
        )


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, *_ in heavy_hitters
    }
    for key, estimate, total_rows in heavy_hitters:
        assert exact_counts[key] >= 0.004 * total
        assert (estimate, total_rows) == (
            pytest.approx(exact_counts[key], abs=0.001 * total),
            total,
        )


def test_heavy_hitters_approximate_exact_counts(spark, source):
    exact_counts = run_sql(
        source,
        "SELECT customer_id, count(*) FROM usage_events WHERE customer_id NOTNULL GROUP BY ALL",
    )
    assert_heavy_hitters(
        collect_sorted_rows(quality.approx_heavy_usage_senders(spark, source)),
        dict(collect_sorted_rows(exact_counts)),
    )


def test_finds_heavy_hitter_at_threshold_among_many_rare_keys(spark):
    row_id = col("id")
    customer_id = (
        when(row_id % 200 == 0, "at")
        .when(row_id % 258 == 1, "just under")
        .otherwise(row_id.cast("string"))
    )
    usage_df = spark.range(400_000).select(customer_id.alias("customer_id"))
    assert_heavy_hitters(
        collect_sorted_rows(estimates.find_heavy_hitters(usage_df)),
        dict(collect_sorted_rows(usage_df.groupBy("customer_id").count())),
    )


def assert_matches_reference_bootstrap(intervals, ratios):
    assert [distance for distance, *_ in intervals] == sorted(set(ratios["distance"]))
    rng = np.random.default_rng(5)
    for distance, sample_size, mean, lower, upper in intervals:
        values = 100 * ratios["ratio"][ratios["distance"] == distance].to_numpy()
        assert (sample_size, mean) == (
            len(values),
            pytest.approx(values.mean(), rel=1e-12),
        )
        if sample_size < 30:
            assert (lower, upper) == (None, None)
            continue
        bootstrap_means = [
            rng.choice(values, sample_size).mean() for _ in range(10_000)
        ]
        bounds = np.percentile(bootstrap_means, [0.5, 6, 94, 99.5])
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_pooled_intervals_match_reference_on_heavy_tailed_data_regardless_of_partitioning(
    spark,
):
    ratios = pd.DataFrame(
        {"distance": 0, "ratio": np.random.default_rng(1).lognormal(0, 1.5, 20_000)}
    )
    ratios_df = spark.createDataFrame(
        ratios.reset_index(), "customer_id long, months_before_churn long, ratio double"
    )
    intervals = collect_sorted_rows(estimates.bootstrap_curve_intervals(ratios_df))
    assert_matches_reference_bootstrap(intervals, ratios)
    assert (
        collect_sorted_rows(
            estimates.bootstrap_curve_intervals(ratios_df.repartition(5))
        )
        == intervals
    )
