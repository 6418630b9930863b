"""Date parsing and calendar month arithmetic. A month is represented by the date of its first day."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    quarter,
    rlike,
    trunc,
    try_to_date,
    when,
    year,
)

from holdfast.functions.text import strip_spaces


class DateFormat(NamedTuple):
    name: str
    shape: str
    pattern: str


# Date formats used in the exports: 2024-03-09, 03/09/2024 and 09-Mar-2024.
DATE_FORMATS = (
    DateFormat("iso", r"\d{4}-\d\d?-\d\d?", "yyyy-M-d"),
    DateFormat("slash", r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    DateFormat("month_name", r"\d\d?-[A-Za-z]{3}-\d{4}", "d-MMM-yyyy"),
)
MONTH_REGEX = r"^\d{4}-(?:0[1-9]|1[0-2])\z"


def _parse_with_format(fmt: DateFormat, text: Column | str) -> Column:
    # Spark's parser throws an exception on each mismatch, which is slow, so check the format with a regex first.
    matches_format = rlike(text, lit(rf"^\p{{Zs}}*{fmt.shape}\p{{Zs}}*\z"))
    return when(matches_format, try_to_date(strip_spaces(text), fmt.pattern))


def parse_flexible_date(
    text: Column | str, formats: tuple[DateFormat, ...] = DATE_FORMATS
) -> Column:
    """Parse a date in any of ``formats``, ignoring surrounding spaces. Return null if unrecognised or invalid."""
    return coalesce(*(_parse_with_format(fmt, text) for fmt in formats))


def date_form(
    text: Column | str, formats: tuple[DateFormat, ...] = DATE_FORMATS
) -> Column:
    """Return the name of the format ``parse_flexible_date`` uses for the text, or null if parsing fails."""
    return coalesce(
        *(when(_parse_with_format(fmt, text).isNotNull(), fmt.name) for fmt in formats)
    )


def is_month_text(text: Column) -> Column:
    """Check whether the text matches ``yyyy-MM`` exactly."""
    return text.rlike(MONTH_REGEX)


def truncate_to_month(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries between two dates, ignoring the day: 31 January to 1 February is one month."""
    return ((year(end) - year(start)) * 12 + F.month(end) - F.month(start)).cast("long")


def add_months(month: Column | str, months: Column) -> Column:
    """Add months like ``F.add_months``, accepting an offset of any integer type."""
    return F.add_months(month, months.cast("int"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, e.g. ``2024-03``."""
    return date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label, e.g. ``2024-Q1``. Return null for a null date."""
    return concat(
        year(date_col).cast("string"), lit("-Q"), quarter(date_col).cast("string")
    )
