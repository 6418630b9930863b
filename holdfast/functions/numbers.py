"""Small numeric helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

WORD_BITS = 64


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(when(condition, value)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, treating null as ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def round_half_up(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimal places by scaling it, rounding ties upwards, and scaling it back.

    The built-in ``round`` uses the double's decimal string representation instead. That is slower, and it
    returns 0.503 for 201 / 400, whose floating-point value is just below 0.5025.
    """
    scale = 10.0**digits
    half_units = floor(value * scale * 2)
    return shiftright(half_units + 1, 1) / scale


def ascending_sequence(start: Column, stop: Column) -> Column:
    """Return the inclusive array ``start..stop``, or null if ``start`` is greater than ``stop``."""
    return when(start <= stop, sequence(start, stop))


def bit_mask(bit_index: Column) -> Column:
    """Return the single-bit mask for ``bit_index`` within its 64-bit word of a bitmap."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(bit_index, lit(WORD_BITS)).cast("int")
    )
