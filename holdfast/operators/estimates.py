"""Approximate metrics from bounded-size summaries, for cases where exact computation is expensive."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.functions.dates import add_months
from holdfast.operators.usage import has_logins

PERCENTILES = (10, 25, 50, 75, 90)


def active_customer_sketches(
    usage: DataFrame,
    customers: DataFrame,
    by: str = "acquisition_channel",
    precision: int = 14,
) -> DataFrame:
    """Build a HyperLogLog sketch of active customers per ``by`` and month of staged usage.

    At the default precision a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    active_months = (
        usage.where(has_logins() & isnotnull("usage_month"))
        .select("customer_id", "usage_month")
        .distinct()
    )
    return (
        active_months.join(customers, "customer_id")
        .groupBy(by, "usage_month")
        .agg(hll_sketch_agg(xxhash64("customer_id"), precision).alias("sketch"))
    )


def estimate_rolling_active_customers(
    sketches: DataFrame,
    by: str = "acquisition_channel",
    window_sizes: tuple[int, ...] = (1, 3, 12),
) -> DataFrame:
    """Estimate distinct active customers over trailing windows of ``window_sizes`` months by merging sketches."""
    lag = col("months_later")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(lag < size, col("sketch")), True)).alias(
            f"active_{size}m"
        )
        for size in window_sizes
    ]
    # Repartition first so each union is computed in one partition: an empty partial union has Spark's default
    # precision, and merging it would reduce the precision of the result.
    return (
        sketches.withColumn(
            "months_later", explode(lit(list(range(max(window_sizes)))))
        )
        .withColumn("usage_month", add_months("usage_month", lag))
        .repartition(by, "usage_month")
        .groupBy(by, "usage_month")
        .agg(F.min(lag).alias("months_later"), *estimates)
        .where(lag == 0)
        .drop("months_later")
    )


def estimate_health_quantiles(
    spine: DataFrame, by: str = "initial_plan", accuracy: int = 1000
) -> DataFrame:
    """Estimate ``month_spine`` health score quantiles per month and ``by``, with rank error up to 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "health_score", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        spine.where(isnotnull("health_score"))
        .groupBy("calendar_month", by)
        .agg(
            count("*").alias("n_scores"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    raw_usage: DataFrame,
    min_share: float = 0.005,
    error: float = 0.001,
    n_groups: int = 512,
) -> DataFrame:
    """Find customers with at least ``min_share`` of the usage rows, in one pass and without shuffling the rows.

    A frequent-items sketch has an error of at most 3.5 / size of the total. It is sized for half of ``error``,
    so no customer at ``min_share`` is missed and none below ``min_share - error`` is reported. Per-partition
    sketches are first merged into ``n_groups`` groups, which caps the number sent to the final task.
    """
    share_threshold = min_share - error / 2
    top_k = lit(int(1 / (min_share - error)) + 1)
    max_items_tracked = lit(int(7 / error) + 1)
    sketch = call_function(
        "approx_top_k_accumulate", col("customer_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        raw_usage.where(isnotnull("customer_id"))
        .select("customer_id", (spark_partition_id() % n_groups).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        # Combining zero sketches fails. Group by a constant key so that empty input produces no groups.
        .groupBy(lit("all"))
        .agg(top_items.alias("top"), F.sum("n_rows").alias("total_rows"))
        .select(inline("top").alias("customer_id", "approx_rows"), "total_rows")
        .where(col("approx_rows") >= share_threshold * col("total_rows"))
    )


def bootstrap_curve_intervals(
    ratios: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    n_buckets: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap confidence intervals for the mean of ``pre_churn_ratios`` by months before churn.

    Customers are hashed into ``n_buckets`` buckets, which are resampled with replacement. Buckets are as
    independent as customers, so the variance of the mean is preserved while the resampling cost stays bounded.
    Bounds are null for groups with fewer than 30 customers.
    """
    ci_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pool")
        months_before = int(pdf["months_before_churn"].iloc[0])
        totals = 100 * pdf["total"].to_numpy()
        sizes = pdf["size"].to_numpy()
        bounds = [None, None]
        if sizes.sum() >= 30:
            indices = np.random.default_rng([seed, months_before]).integers(
                len(pdf), size=(n_resamples, len(pdf))
            )
            bounds = np.quantile(
                totals[indices].sum(axis=1) / sizes[indices].sum(axis=1),
                ci_quantiles,
                method="nearest",
            )
        return pd.DataFrame(
            [(months_before, sizes.sum(), totals.sum() / sizes.sum(), *bounds)]
        )

    # Decimal sums are order-independent, so the bounds are deterministic for a given seed.
    total = F.sum(col("ratio").cast("decimal(28, 16)")).cast("double")
    bucket = pmod(xxhash64(lit(seed), "customer_id"), lit(n_buckets))
    return (
        ratios.groupBy("months_before_churn", bucket.alias("pool"))
        .agg(total.alias("total"), count("*").alias("size"))
        .groupBy("months_before_churn")
        .applyInPandas(
            bootstrap_group,
            "months_before_churn long, n_customers long, mean_index double, ci_low double, ci_high double",
        )
    )
