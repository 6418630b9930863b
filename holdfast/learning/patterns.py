"""Customer clustering by first-year usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, lit, when

from holdfast.functions.dates import truncate_to_month
from holdfast.functions.numbers import clamp
from holdfast.operators.frames import aggregate_by_customer
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.scratch import materialize
from holdfast.threads import parallel_map

# Quarters after the baseline period, as inclusive ranges of months since signup.
QUARTERS = {"q2": (4, 6), "q3": (7, 9), "q4": (10, 12)}


def build_first_year_profiles(
    history_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute quarterly mean logins relative to baseline, capped at 2, for customers who signed up at least a year ago."""
    tenure = col("months_since_signup")
    baseline = col("baseline_logins")
    quarterly_ratios = [
        clamp(
            avg(when(tenure.between(*month_range), col("monthly_logins")))
            / F.max(baseline),
            0.0,
            2.0,
        ).alias(name)
        for name, month_range in QUARTERS.items()
    ]
    has_full_year = truncate_to_month("signup_date") <= settings.months_before_end(12)
    return aggregate_by_customer(
        history_df.filter(has_full_year & (baseline > 0)),
        *quarterly_ratios,
        by=["is_churned"]
    )


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int = 5, n_init: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster`` to the output of ``build_first_year_profiles``, numbered from 1 in ascending order of usage.

    K-means is sensitive to initialisation, so the lowest-cost model of ``n_init`` runs is used.
    """
    features_df = VectorAssembler(
        inputCols=list(QUARTERS), outputCol="features"
    ).transform(materialize(profiles_df))
    if features_df.isEmpty():
        return features_df.select(*profiles_df.columns, lit(1).alias("cluster"))

    models = parallel_map(
        lambda run: KMeans(k=n_clusters, seed=seed + run, maxIter=100, tol=2e-3).fit(
            features_df
        ),
        range(n_init),
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    usage_df = clustered_df.groupBy("prediction").agg(
        avg(sum(col(name) for name in QUARTERS)).alias("usage")
    )
    clusters_by_usage = [
        row.prediction for row in sorted(usage_df.collect(), key=lambda row: row.usage)
    ]
    cluster_rank = array_position(lit(clusters_by_usage), col("prediction")).cast("int")
    return clustered_df.select(*profiles_df.columns, cluster_rank.alias("cluster"))
