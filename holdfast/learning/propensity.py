"""Churn propensity models, trained on scored months to predict cancellation within three months."""

from datetime import date
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log1p,
)

from holdfast.functions.numbers import sum_columns, null_to_zero
from holdfast.functions.pricing import plan_rank
from holdfast.learning.regression import fit_logistic
from holdfast.operators.backtest import OUTCOME_MONTHS, select_scored_months
from holdfast.operators.frames import create_literal_df
from holdfast.operators.usage import HEALTH_TERMS, customer_month_window
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.scratch import materialize, temporary_store
from holdfast.sources.store import Store

MODEL_NAME = "churn_model"


def fit_health_weights(labelled_df: DataFrame, penalty: float = 0.00005) -> DataFrame:
    """Estimate the churn odds ratio of each health score term from the labelled rows of ``decided_months``.

    The fit minimises the mean log loss plus ``penalty`` times the squared coefficients. The ratios are
    null unless there are both positive and negative examples.
    """
    terms = ("intercept", *HEALTH_TERMS)
    odds_ratios = [None] * len(terms)
    counts_df = labelled_df.groupBy(*HEALTH_TERMS).agg(
        count("*").alias("n_examples"), count_if("is_hit").alias("n_hits")
    )
    with temporary_store(labelled_df.sparkSession) as temp_store:
        cells_df = temp_store.write("cells", counts_df)
        n_examples, n_positive = cells_df.agg(
            null_to_zero(F.sum("n_examples")), null_to_zero(F.sum("n_hits"))
        ).first()
        if 0 < n_positive < n_examples:
            coefficients = fit_logistic(
                cells_df,
                HEALTH_TERMS,
                penalty * n_examples,
                intercept=log(n_positive / (n_examples - n_positive)),
            )
            odds_ratios = [exp(coefficient) for coefficient in coefficients]
    return create_literal_df(
        labelled_df.sparkSession, zip(terms, odds_ratios), "term", "odds_ratio"
    ).select(
        "term",
        col("odds_ratio").cast("double"),
        lit(n_examples).cast("long").alias("n_examples"),
        lit(n_positive).cast("long").alias("n_hits"),
    )


def _build_features(settings: Settings) -> dict[str, Column]:
    """Build point-in-time features for each customer-month in ``usage_history``, with no lookahead."""
    logins = col("login_term")
    logins_lag1, logins_lag2 = (
        coalesce(lag(logins, offset).over(customer_month_window()), logins)
        for offset in (1, 2)
    )
    return {
        **{term: col(term) for term in HEALTH_TERMS},
        "deep_shortfall": greatest(0.7 - logins, lit(0.0)),
        "is_idle": logins == 0,
        "was_idle": logins_lag1 == 0,
        "drop_in_one_month": greatest(logins_lag1 - logins, lit(0.0)),
        "drop_in_two_months": greatest(logins_lag2 - logins, lit(0.0)),
        "log_age": log1p("months_since_signup"),
        "initial_plan_rank": null_to_zero(plan_rank("initial_plan", settings)),
    }


def build_propensity_examples(
    history_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return labels and features for the ``usage_history`` rows selected by ``select_scored_months``."""
    features = {
        name: value.cast("double") for name, value in _build_features(settings).items()
    }
    scored_df = select_scored_months(history_df.withColumns(features), settings)
    return scored_df.select("customer_id", "calendar_month", "is_hit", *features)


def train_propensity(examples_df: DataFrame, train_end: date, store: Store) -> None:
    """Fit a logistic model on ``build_propensity_examples`` rows through ``train_end`` and overwrite the stored weights.

    If either class is missing, the model is intercept-only and predicts the Laplace-smoothed positive rate.
    """
    feature_cols = examples_df.drop("customer_id", "calendar_month", "is_hit").columns
    train_df = examples_df.filter(col("calendar_month") <= train_end).withColumn(
        "label", col("is_hit").cast("double")
    )
    n_positive, n_negative = train_df.agg(
        count_if("is_hit"), count_if(~col("is_hit"))
    ).first()
    weights = {"intercept": log((n_positive + 1) / (n_negative + 1))}
    if n_positive and n_negative:
        features_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(features_df)
        weights = {
            "intercept": model.intercept,
            **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        }
    store.write(
        MODEL_NAME,
        create_literal_df(examples_df.sparkSession, weights.items(), "term", "weight"),
    )


def score_propensity(examples_df: DataFrame, store: Store) -> DataFrame:
    """Predict the churn probability for each ``build_propensity_examples`` row using the stored model."""
    weights = dict(store.read(MODEL_NAME).collect())
    log_odds = sum_columns(
        [
            lit(weights.pop("intercept")),
            *(weight * col(term) for term, weight in weights.items()),
        ]
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("churn_probability")
    return examples_df.select("customer_id", "calendar_month", "is_hit", probability)


def churn_propensity(
    history_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    test_months: int = 3,
) -> DataFrame:
    """Train and store a model, then score the last ``test_months`` with known outcomes and the latest month.

    The training period ends early enough that all of its outcomes precede the test period.
    """
    test_end = settings.months_before_end(OUTCOME_MONTHS)
    test_start = settings.months_before_end(OUTCOME_MONTHS + test_months - 1)
    examples_df = materialize(build_propensity_examples(history_df, settings))
    train_propensity(
        examples_df, settings.months_before_end(2 * OUTCOME_MONTHS + test_months), store
    )
    month = col("calendar_month")
    is_reported = month.between(test_start, test_end) | (month == settings.calendar_end)
    return score_propensity(examples_df.filter(is_reported), store)
