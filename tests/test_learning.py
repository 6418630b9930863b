"""Tests for model convergence, performance on held-out data and absence of data leakage."""

import hashlib
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat_ws, md5, when

from holdfast import Models, Store
from holdfast.learning import churn_rates, logins, propensity, themes
from holdfast.learning.regression import fit_logistic
from holdfast.operators.usage import HEALTH_TERMS, build_usage_timeline
from holdfast.queries import predictions
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_models,
    collect_sorted_rows,
)

MARCH, JUNE = date(2025, 3, 1), date(2025, 6, 1)


@pytest.fixture(scope="module")
def source(sample_data):
    return str(sample_data / "sf0.01")


def load_reference_pandas_df(source, name):
    return (
        run_sql_definition(source, name)
        .to_pandas()
        .rename(columns={"usage_month": "calendar_month"})
    )


def result(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_logistic_fit_converges_under_perfect_separation(spark):
    counts_df = spark.createDataFrame(
        [(0.0, 10, 10), (1.0, 10_000, 0)], "x double, n_examples long, n_hits long"
    ).cache()
    intercept, slope = fit_logistic(counts_df, ["x"], penalty=0.5, intercept=-6.9)
    false_negatives = 10 / (1 + np.exp(intercept))
    false_positives = 10_000 / (1 + np.exp(-intercept - slope))
    assert (false_positives, -slope) == pytest.approx(
        (false_negatives, false_negatives)
    )


def assert_churn_rate_fit_is_optimal(fit, customers, factors=churn_rates.FACTORS):
    fit = result(fit).set_index(["factor", "level"])
    customers = customers[customers["lifetime_months"] >= 0]
    levels = {
        factor: customers[factor].fillna("").str.lower().replace("", "(none)")
        for factor in factors
    }
    expected = (customers["lifetime_months"] + 1) * fit["rate_ratio"]["baseline", "all"]
    for factor, level in levels.items():
        expected *= level.map(fit["rate_ratio"][factor])
    residuals = customers["is_churned"] - expected

    assert residuals.sum() == pytest.approx(0, abs=1e-5)
    for factor, level in levels.items():
        assert dict(fit["n_customers"][factor]) == dict(level.value_counts())
        assert dict(fit["n_churned"][factor]) == dict(
            customers["is_churned"].groupby(level).sum()
        )
        penalty_gradient = 10 * np.log(fit["rate_ratio"][factor])
        assert dict(penalty_gradient) == pytest.approx(
            dict(residuals.groupby(level).sum()), abs=1e-5
        )


@pytest.mark.parametrize("exports", ["source", "messy_source"])
def test_churn_rate_fit_converges_to_optimum(spark, request, exports):
    source = request.getfixturevalue(exports)
    fit = predictions.churn_rate_ratios(spark, source)
    assert_churn_rate_fit_is_optimal(
        fit, load_reference_pandas_df(source, "int_customer_lifecycle")
    )


def test_backtest_forecast_does_not_leak_future_usage(spark, messy_source):
    models = Models(spark, messy_source)

    def forecast(readings_df):
        return logins.forecast_logins(
            build_usage_timeline(readings_df, models.tenure), [MARCH]
        ).drop("actual_logins")

    assert_same_rows(
        forecast(models.readings.where(col("usage_month") <= MARCH)),
        forecast(models.readings),
    )


def test_propensity_features_do_not_leak_future_usage(spark, messy_source):
    def build_examples(models):
        return propensity.build_propensity_examples(models.usage_history).where(
            col("calendar_month") < "2024-01-01"
        )

    models = Models(spark, messy_source)
    truncated_models = Models(
        spark,
        messy_source,
        readings=models.readings.where(col("usage_month") < "2024-01-01"),
    )
    assert_same_rows(build_examples(truncated_models), build_examples(models))


def test_retraining_replaces_model_and_ignores_outcomes_after_cutoff(
    spark, messy_source, tmp_path
):
    history_df = Models(spark, messy_source).keep("usage_history").usage_history

    def fit_weights(all_positive_from: str) -> dict[str, float]:
        months_to_churn = when(col("usage_month") >= all_positive_from, 1).otherwise(
            col("months_to_churn")
        )
        propensity.churn_propensity(
            history_df.withColumn("months_to_churn", months_to_churn),
            Store(spark, tmp_path),
        )
        return dict(
            collect_sorted_rows(Store(spark, tmp_path).read(propensity.MODEL_NAME))
        )

    assert (
        fit_weights("2024-10-01")
        == pytest.approx(fit_weights("2099-01-01"))
        != fit_weights("2024-09-01")
    )


def test_propensity_is_constant_without_churn(spark, tmp_path):
    usage = [
        ("A", month, 9, 1, 0) for month in ("2024-02", "2024-04", "2024-05", "2025-06")
    ]
    history_df = make_models(
        spark, [("A", "2024-01-05", "Pro", None, None, None)], usage=usage
    ).usage_history
    scored_df = propensity.churn_propensity(history_df, Store(spark, tmp_path))
    assert collect_sorted_rows(scored_df) == [("A", JUNE, None, pytest.approx(1 / 4))]


def test_held_out_logins_do_not_affect_imputation(spark, messy_source):
    models = Models(spark, messy_source)
    monthly_logins = col("monthly_logins")
    is_held_out = (monthly_logins >= 0) & md5(
        concat_ws("|", "customer_id", "usage_month")
    ).startswith("0")
    perturbed_df = models.readings.withColumn(
        "monthly_logins", when(is_held_out, 5000).otherwise(monthly_logins)
    )

    def impute(readings_df):
        return logins.impute_login_gaps(
            build_usage_timeline(readings_df, models.stg_customers)
        ).drop("actual_logins")

    assert_same_rows(impute(perturbed_df), impute(models.readings))


def test_themes_propagate_from_keywords_to_cooccurring_words(spark):
    # Synthetic reasons. The last one has its only keyword at the very end of a long text.
    expected = {
        "too costly": ("price", False),
        "too costly. das ist zu teuer": ("price", False),
        "zu teuer": ("price", True),
        "slow support, nobody answers": ("support", False),
        "nobody answers": ("support", True),
        "qwerty 😞": ("other", False),
        "not important to us any more": ("other", False),
        "we hardly used it": ("other", False),
        "new hardware": ("other", False),
        "unknown": ("not_given", False),
        "well " * 5000 + "outages": ("reliability", False),
    }
    reasons = [*expected, "TOO COSTLY", None]
    events = [
        (f"E{i}", "A", None, "cancellation", "pro", None, reason)
        for i, reason in enumerate(reasons)
    ]
    events.append(("U", "A", None, "upgrade", None, None, "price"))
    classified_df = themes.classify_cancellation_reasons(
        make_models(spark, events=events).stg_subscription_events
    )

    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(classified_df, "wording", "theme", "is_inferred")
    } == expected
    assert ("price", 4, 4 / 13, 4 * 249, 3, 1, "too costly") in collect_sorted_rows(
        themes.summarize_themes(classified_df)
    )


def get_reason_themes(spark, reasons) -> dict[str, str]:
    events = [
        (f"E{i}", "A", None, "cancellation", None, None, reason)
        for i, reason in enumerate(reasons)
    ]
    classified_df = themes.classify_cancellation_reasons(
        make_models(spark, events=events).stg_subscription_events
    )
    return dict(collect_sorted_rows(classified_df, "wording", "theme"))


def test_theme_inference_uses_rarest_word_in_large_vocabulary(spark):
    # 59,049 synthetic words, each more common than the word that determines the theme.
    filler = " ".join(map("".join, product("jqxzkvwyu", repeat=5)))
    assert (
        get_reason_themes(
            spark, [f"costly teuer {filler}", f"outages ausfall {filler}", "teuer"]
        )["teuer"]
        == "price"
    )


def test_themes_agree_with_manual_labels(spark, source):
    labels = pd.read_parquet(f"{source}/reason_labels.parquet").dropna()
    theme_by_reason = get_reason_themes(
        spark, [*labels["reason_text"], *labels["theme"]]
    )
    predicted, expected = (
        labels[column].str.lower().str.strip().map(theme_by_reason)
        for column in ("reason_text", "theme")
    )
    assert (predicted == expected)[predicted.notna() & expected.notna()].mean() > 0.8


def test_all_cancellations_have_a_theme_and_few_fall_back_to_other(spark, source):
    theme_counts = dict(
        collect_sorted_rows(
            predictions.cancellation_reason_themes(spark, source),
            "theme",
            "n_cancellations",
        )
    )
    n_cancellations = (
        load_reference_pandas_df(source, "stg_subscription_events")["event_type"]
        == "cancellation"
    ).sum()
    assert sum(theme_counts.values()) == n_cancellations
    assert set(themes.THEME_KEYWORDS) <= set(theme_counts)
    assert theme_counts.get("other", 0) < 0.03 * n_cancellations
