"""Ridge-penalised Poisson regression of churn rates on customer attributes.

Customers with the same attributes are interchangeable in this model, so they are first aggregated into cells.
Free-text attributes can have high cardinality, so the fit is distributed and no node holds all the coefficients.
"""

from collections.abc import Sequence
from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, stack

from holdfast.functions.numbers import sum_columns, clamp, null_to_zero
from holdfast.functions.text import empty_to_null
from holdfast.learning.regression import ConvergenceError
from holdfast.sources.scratch import materialize, temporary_store
from holdfast.sources.store import Store

FACTORS = ("acquisition_channel", "initial_plan", "industry")
BASELINE = ("baseline", "all")
# Stop once every coefficient update in a pass is below this threshold; the remaining error is much smaller.
TOLERANCE = 1e-7
MAX_ITERATIONS = 500


def fit_churn_rate_ratios(
    tenure_df: DataFrame, factors: Sequence[str] = FACTORS, penalty: float = 5.0
) -> DataFrame:
    """Estimate the baseline monthly churn rate and a rate ratio for each level of each factor.

    ``penalty`` times the squared log ratios is subtracted from the log likelihood, which shrinks the ratios
    of rare levels towards 1. The ratios are null if no customers have churned.
    """
    level_cols = [
        coalesce(empty_to_null(lower(name)), lit("(none)")).alias(name)
        for name in factors
    ]
    cells_df = (
        tenure_df.filter(col("lifetime_months") >= 0)
        .groupBy(*level_cols)
        .agg(
            count("*").alias("n_customers"),
            count_if("is_churned").alias("n_churned"),
            F.sum(col("lifetime_months") + 1).alias("exposure"),
            *(lit(0.0).alias(f"{factor}_effect") for factor in factors),
        )
    )
    with temporary_store(tenure_df.sparkSession) as temp_store:
        cells_df = temp_store.write("cells", cells_df)
        n_churned, exposure = cells_df.agg(
            F.sum("n_churned"), F.sum("exposure")
        ).first()
        if not n_churned:
            return materialize(
                _build_rate_ratio_table(cells_df, factors, 0.0).withColumn(
                    "rate_ratio", lit(None).cast("double")
                )
            )
        intercept = log(n_churned / exposure)
        for _ in range(MAX_ITERATIONS):
            cells_df, intercept, max_step = _run_backfitting_pass(
                cells_df, factors, 2 * penalty, intercept, temp_store
            )
            if max_step < TOLERANCE:
                return materialize(
                    _build_rate_ratio_table(cells_df, factors, intercept)
                )
    raise ConvergenceError(
        f"The churn rates did not settle in {MAX_ITERATIONS} sweeps."
    )


def _run_backfitting_pass(
    cells_df: DataFrame,
    factors: Sequence[str],
    ridge: float,
    intercept: float,
    temp_store: Store,
) -> tuple[DataFrame, float, float]:
    """Run one backfitting pass: for each factor, take a joint Newton step on its levels and the intercept.

    A factor's levels are coupled only through the intercept, so each step needs one aggregation and two sums. Effects
    are columns of the cells, which are written once per pass. Return the cells, the intercept and the largest step.
    """
    observed = col("observed")
    expected = col("expected")
    max_step = 0.0
    cached_dfs = []
    try:
        for factor in factors:
            effect_col, rate = f"{factor}_effect", F.exp(
                intercept + sum_columns(col(f"{name}_effect") for name in factors)
            )
            aggregates = F.sum("n_churned").alias("observed"), F.sum(
                col("exposure") * rate
            ).alias("expected")
            cached_dfs.append(
                levels_df := cells_df.groupBy(factor, effect_col)
                .agg(*aggregates)
                .persist()
            )

            level_step = (observed - expected - ridge * col(effect_col)) / (
                expected + ridge
            )
            coupling = expected / (expected + ridge)
            intercept_step, max_level_step = levels_df.agg(
                clamp(
                    F.sum(observed - expected - expected * level_step)
                    / F.sum(ridge * coupling),
                    -1.0,
                    1.0,
                ),
                F.max(F.abs(level_step)),
            ).first()
            updated_effect = (
                col(effect_col)
                + clamp(level_step - coupling * intercept_step, -1.0, 1.0)
            ).alias(effect_col)
            cells_df = cells_df.drop(effect_col).join(
                levels_df.select(factor, updated_effect), factor
            )
            intercept, max_step = intercept + intercept_step, max(
                max_step, abs(intercept_step), max_level_step
            )
        return temp_store.write("cells", cells_df), intercept, max_step
    finally:
        for levels_df in reversed(cached_dfs):
            levels_df.unpersist()


def _build_rate_ratio_table(
    cells_df: DataFrame, factors: Sequence[str], intercept: float
) -> DataFrame:
    terms = [
        (lit(factor), col(factor), F.exp(f"{factor}_effect")) for factor in factors
    ]
    terms.append(tuple(map(lit, (*BASELINE, exp(intercept)))))
    stacked = stack(lit(len(terms)), *(column for term in terms for column in term))
    totals = [
        null_to_zero(F.sum(name)).alias(name) for name in ("n_customers", "n_churned")
    ]
    # A global aggregate over no rows still returns one row, so the baseline appears even with no customers.
    placeholder_df = cells_df.limit(0).agg(
        lit(BASELINE[0]).alias("factor"), lit(BASELINE[1]).alias("level"), *totals
    )
    return (
        cells_df.select(
            stacked.alias("factor", "level", "rate_ratio"), "n_customers", "n_churned"
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("factor", "level")
        .agg(*totals, F.max("rate_ratio").alias("rate_ratio"))
    )
