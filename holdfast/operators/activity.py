"""Monthly metered, measured and active flags per customer, without the underlying usage counters.

Each flag is true for a month's final reading if and only if it is true for any of that month's readings. So each
reduces to one bitmap per customer in a single hash aggregation, however often a meter resends. Retention and
coverage need only these flags, so they avoid the two sorts required to build the monthly fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
)

from holdfast.functions.dates import add_months, month_diff
from holdfast.functions.numbers import WORD_BITS, bit_mask, ascending_sequence
from holdfast.operators.usage import has_logins
from holdfast.settings import DEFAULT_SETTINGS, Settings


def calendar_index(date: Column | str, settings: Settings) -> Column:
    """Return the zero-based calendar index of the date's month. Dates outside the calendar are not clamped."""
    return month_diff(lit(settings.calendar_start), date).cast("int")


def with_calendar_months(
    df: DataFrame, first: Column, last: Column, settings: Settings
) -> DataFrame:
    """Explode each row into one per calendar month from index ``first`` through ``last``; null means unbounded.

    Adds ``month_index`` and ``calendar_month``.
    """
    month_indices = ascending_sequence(
        greatest(first, lit(0)), least(last, lit(settings.calendar_length - 1))
    )
    return df.withColumn("month_index", explode(month_indices)).withColumn(
        "calendar_month", add_months(lit(settings.calendar_start), col("month_index"))
    )


def activity_bitmaps(
    usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate staged usage per customer into the last month with a reading and three calendar month bitmaps.

    ``metered`` flags months with any reading, ``measured`` those with a non-null login count, and ``active``
    those with at least one login.
    """
    index = col("month_index")
    word_starts = range(0, settings.calendar_length, WORD_BITS)

    def build_bitmap(condition: Column) -> Column:
        word_conditions = (
            condition & index.between(start, start + WORD_BITS - 1)
            for start in word_starts
        )
        return array(
            *(
                bit_or(when(in_word, bit_mask(index)).otherwise(0))
                for in_word in word_conditions
            )
        )

    return (
        usage.filter(isnotnull("customer_id"))
        .withColumn("month_index", calendar_index("usage_month", settings))
        .groupBy("customer_id")
        .agg(
            F.max("usage_month").alias("last_usage_month"),
            build_bitmap(isnotnull("is_login_gap")).alias("metered"),
            build_bitmap(isnotnull("monthly_logins")).alias("measured"),
            build_bitmap(has_logins()).alias("active"),
        )
    )


def is_month_active(bitmap: str, month_index: Column) -> Column:
    """Return whether the month's bit is set in a bitmap from ``activity_bitmaps``; false if the bitmap is null."""
    word = get(bitmap, floor(month_index / WORD_BITS).cast("int"))
    return coalesce(bit_get(word, pmod(month_index, lit(WORD_BITS))) == 1, lit(False))


def count_active_months(bitmap: str) -> Column:
    """Count the months set in a bitmap."""
    return aggregate(bitmap, lit(0), lambda count, word: count + bit_count(word))


def with_tenure_months(
    tenure: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply ``with_calendar_months`` from each customer's signup through churn, and add ``months_since_signup``."""
    signup_index = col("signup_index")
    valid = tenure.filter(isnotnull("signup_date")).withColumn(
        "signup_index", calendar_index("signup_date", settings)
    )
    months = with_calendar_months(
        valid, signup_index, calendar_index("churn_date", settings), settings
    )
    return months.withColumn(
        "months_since_signup", (col("month_index") - signup_index).cast("long")
    )


def subscribed_months(
    tenure: DataFrame, bitmaps: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per customer and calendar month from signup through churn, with the customer's columns.

    ``is_active`` and ``months_since_signup`` match the monthly fact table, so ``months_since_signup`` is null in a
    month without a reading. Unlike in the fact table, rows continue past ``last_usage_month``.
    """
    index = col("month_index")
    return with_tenure_months(
        tenure.join(bitmaps, "customer_id", "left"), settings
    ).select(
        *tenure.columns,
        "last_usage_month",
        "calendar_month",
        when(is_month_active("metered", index), col("months_since_signup")).alias(
            "months_since_signup"
        ),
        *(
            is_month_active(bitmap, index).alias(f"is_{bitmap}")
            for bitmap in ("metered", "measured", "active")
        ),
    )
