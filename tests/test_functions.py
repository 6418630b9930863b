"""Edge-case tests for column expressions and settings."""

import hashlib
import math
import sys
import unicodedata
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct

from holdfast import Models, Plan, Settings
from holdfast.functions.alerts import alert_level
from holdfast.functions.dates import (
    date_form,
    is_month_text,
    month_diff,
    parse_flexible_date,
    quarter_label,
)
from holdfast.functions.numbers import round_half_up
from holdfast.functions.pricing import list_price, plan_rank, plan_revenue
from holdfast.functions.text import SPACE_CHARS, strip_spaces, surrogate_key


def evaluate(spark, expression, rows, schema="x string"):
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(tuples, schema)
        .select(expression)
        .collect()
    ]


def test_space_chars_match_unicode_space_separators():
    assert set(SPACE_CHARS) == {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if unicodedata.category(chr(codepoint)) == "Zs"
    }


def test_strip_spaces_preserves_tabs_and_inner_spaces(spark):
    texts = [f"{SPACE_CHARS}a b{SPACE_CHARS}", "\ta\n", " ", None]
    assert evaluate(spark, strip_spaces("x"), texts) == ["a b", "\ta\n", "", None]


def test_supported_date_formats_parse_to_same_date(spark):
    texts = [
        "2024-03-09",
        " 2024-3-9 ",
        "03/09/2024",
        "3/9/2024",
        "09-Mar-2024",
        "9-mAR-2024",
    ]
    assert set(evaluate(spark, parse_flexible_date("x"), texts)) == {date(2024, 3, 9)}
    assert evaluate(spark, date_form("x"), texts[::2]) == ["iso", "slash", "month_name"]


def test_invalid_dates_parse_to_null(spark):
    texts = [
        "2023-02-29",
        "27/11/2024",
        "04/15/23",
        "9-March-2024",
        "9-Mrz-2024",
        "2024-03-09\n",
        "2024-03",
        "",
        None,
    ]
    assert set(
        evaluate(spark, struct(parse_flexible_date("x"), date_form("x")), texts)
    ) == {(None, None)}


def test_is_month_text_rejects_malformed_months(spark):
    malformed = [
        "2024-13",
        "2024-00",
        "2024-1",
        "2024-01 ",
        "2024-01\n",
        "2024-01-01",
        "２０２４-01",
    ]
    assert evaluate(spark, is_month_text(col("x")), ["2024-12", *malformed]) == [
        True
    ] + [False] * len(malformed)


def test_month_diff_counts_boundaries(spark):
    date_pairs = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 1, 1), date(2024, 1, 31)),
        (date(2024, 1, 1), date(2022, 12, 31)),
        (None, date(2024, 1, 1)),
    ]
    assert evaluate(spark, month_diff("a", "b"), date_pairs, "a date, b date") == [
        1,
        0,
        -13,
        None,
    ]


def test_quarter_label(spark):
    assert evaluate(spark, quarter_label("x"), [date(2024, 3, 31), None], "x date") == [
        "2024-Q1",
        None,
    ]


def test_round_half_up_matches_exact_arithmetic(spark):
    values = [i / 400 for i in range(401)] + [math.nextafter(0.5, 0) / 1000]
    expected = [
        math.floor(Fraction(value * 1000) + Fraction(1, 2)) / 1000 for value in values
    ]
    assert evaluate(spark, round_half_up(col("x"), 3), values, "x double") == expected
    assert expected[201] == 0.502


def test_plan_rank_ignores_case_but_list_price_does_not(spark):
    pricing = struct(plan_rank("x"), list_price("x"), plan_revenue("x"))
    assert evaluate(spark, pricing, ["Pro", "PRO", "Pilot", None]) == [
        (3, 249, 249),
        (3, None, 249),
        (None, None, 0),
        (None, None, 0),
    ]


def test_alert_thresholds_are_exclusive_and_ignore_nulls(spark):
    cases = {
        (59.9, 5.0): "high_risk",
        (60.0, 5.0): "watch",
        (80.0, -1.0): "healthy",
        (None, -1.1): "watch",
        (None, None): "healthy",
    }
    level = alert_level(col("health"), col("slope"))
    assert evaluate(spark, level, cases, "health double, slope double") == list(
        cases.values()
    )


def test_surrogate_key_is_null_if_any_input_is_null(spark):
    keys = evaluate(
        spark,
        surrogate_key("a", "b"),
        [("é", date(2024, 1, 1)), ("é", None)],
        "a string, b date",
    )
    assert keys == [hashlib.md5("é|2024-01-01".encode()).hexdigest(), None]


@pytest.mark.parametrize(
    "wrong",
    [
        {"calendar_end": date(2025, 6, 30)},
        {"calendar_start": date(2026, 1, 1)},
        {"plans": (Plan("Pro", 1), Plan("PRO", 2))},
        {"trend_readings": 1},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_models_reject_unknown_names_and_missing_inputs(spark):
    with pytest.raises(KeyError):
        Models(spark, raw_custmers=spark.range(1))
    with pytest.raises(ValueError, match="crm_customers"):
        Models(spark)["stg_customers"]
