"""Strict number parsing and exact decimal arithmetic.

Index levels are decimals. Results are rounded once, half away from zero, by casting between Spark's
decimal types. Doubles introduce rounding errors: they report the change from 128 to 128.04 as
0.0312 percent instead of 0.0313.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketline.schemas import LEVEL_TYPE, WIDE_PERCENT_TYPE

# Validate with a regex first, because Spark's casts also accept NaN, Infinity, 1.5d and hex.
_DECIMAL_TEXT = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_TEXT = r"\A[+-]?+[0-9]++\z"


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, with optional sign, fraction and exponent."""
    return text.rlike(_DECIMAL_TEXT)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, returning null if it is invalid or overflows."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def round_text(text: Column, decimal_type: str = LEVEL_TYPE) -> Column:
    """Parse ``text`` and round it to ``decimal_type``, returning null on overflow.

    The magnitude is checked as a double first, because the decimal cast would try to expand
    every digit of a number such as 1e-999999999.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(magnitude < 1e-30, "0")
        .when(magnitude < 1e30, text)
        .try_cast(decimal_type)
    )


def percent_change(value: Column, base: Column) -> Column:
    """Return ``(value / base - 1) * 100`` to four decimal places; null if ``base`` is null or zero.

    Dividing last preserves enough precision to avoid false rounding ties.
    """
    return F.try_divide((value - base) * 100, base).cast(WIDE_PERCENT_TYPE)


def exact_mean(value: Column | str, decimal_type: str = LEVEL_TYPE) -> Column:
    """Aggregate a decimal column to its mean, rounding once. ``avg`` would round twice."""
    return F.try_divide(F.sum(value), F.count(value)).cast(decimal_type)
