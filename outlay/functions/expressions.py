"""Scalar and aggregate expressions with spreadsheet-style semantics.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and measures are accumulated as decimals so that sums and means do not
# depend on the order in which partitions are merged.  Six places keep prices
# in cents, fractional years and unit counts exact.
EXACT = DecimalType(38, 6)

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent.  Thousands separators and trailing text are rejected.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-null values, accumulated exactly, as a double."""
    return F.sum(_col(c).cast(EXACT)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, free of summation-order error; NULL if none.

    The sum is exact; dividing a 28-digit decimal by the count keeps sixteen
    decimal places, beyond double precision, so equal means compare equal and
    the double result is correctly rounded.
    """
    c = _col(c)
    total = F.sum(c.cast(EXACT)).cast(DecimalType(28, 6))
    n = F.count(c).cast(DecimalType(20, 0))
    return F.when(n > 0, total / n).cast("double")


def exact_ratio(total: Column, parts: Column) -> Column:
    """An exact sum divided by another, as a double.

    The operands are narrowed first: with the widest decimals the quotient would
    keep six places only.
    """
    return (total.cast(DecimalType(28, 6)) / parts.cast(DecimalType(22, 4))).cast("double")


def sum_or_zero(c: Column | str) -> Column:
    """Sum that skips missing values and is 0 when every value is missing."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), exact_sum(c))


def half_even(c: Column | str, places: int = 2) -> Column:
    """Round half-to-even on the value as written in decimal, clearing negative zero."""
    return F.bround(_col(c).cast(DecimalType(38, 10)), places).cast("double") + F.lit(0.0)


def verdict(a_value: Column, b_value: Column, a: str, b: str) -> Column:
    """``a`` if its value is strictly lower, ``b`` otherwise, NULL if either is NULL."""
    return F.when(a_value < b_value, F.lit(a)).when(a_value >= b_value, F.lit(b))


def money_text(c: Column | str, prefix: str = "S$ ", places: int = 2) -> Column:
    """Text such as ``S$ 1,234.50``; the sign goes before the prefix; NULL stays NULL."""
    rounded = half_even(c, places)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        rounded.isNotNull(),
        F.concat(sign, F.lit(prefix), F.format_number(F.abs(rounded), places)),
    )


def whole_money_text(c: Column | str, prefix: str = "S$ ") -> Column:
    """Money text rounded half-to-even to a whole amount, e.g. ``S$ 12,345``."""
    return money_text(c, prefix, places=0)


def percent_text(c: Column | str, places: int = 1) -> Column:
    """A fraction as percent text, e.g. 0.3532 -> ``35.3%``; NULL stays NULL."""
    pct = half_even(_col(c) * 100.0, places)
    return F.when(pct.isNotNull(), F.concat(F.format_number(pct, places), F.lit("%")))


def plain_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def flag_is(c: Column | str, value: str = "Y") -> Column:
    """True when the text equals ``value`` exactly, False otherwise (NULL included)."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))
