"""Exact arithmetic for reported figures.

Money stays ``decimal``; durations stay integer microseconds. Means and shares
are formed as one decimal division of exact sums and counts, rounded half away
from zero, and only then turned into doubles. Spark's ``avg`` on a decimal keeps
only a few places, so rounding it would round twice; these helpers avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MICROS_PER_DAY = 86_400_000_000


def dec(col: Column, precision: int = 30, scale: int = 0) -> Column:
    return col.cast(DecimalType(precision, scale))


def quotient(num: Column, den: Column, scale: int = 0) -> Column:
    """num / den as a decimal with at least 8 exact places; NULL when den is 0 or NULL.

    ``scale`` is the number of decimal places of ``num``. Narrow operand types
    leave Spark room for more result places.
    """
    return F.try_divide(dec(num, 30, scale), dec(den, 22, 0))


def rounded(value: Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(value, places).cast("double")


def ratio(num: Column, den: Column, places: int, scale: int = 0) -> Column:
    """round(num / den, places) as a double, NULL for a zero or NULL denominator."""
    return rounded(quotient(num, den, scale), places)


def mean(total: Column, count: Column, places: int, scale: int = 0) -> Column:
    """Exact mean from a sum and a count; NULL when the count is 0."""
    return ratio(total, count, places, scale)


def pct(part: Column, whole: Column, places: int, scale: int = 0) -> Column:
    """100 * part / whole, rounded half away from zero; NULL when whole is 0."""
    return rounded(F.try_divide(dec(part, 22, scale) * 100, dec(whole, 22, scale)), places)


def days(micros: Column) -> Column:
    """Unrounded fractional days from integer microseconds, as a double."""
    return micros.cast("double") / float(MICROS_PER_DAY)


def mean_days(total_micros: Column, count: Column, places: int) -> Column:
    """Mean duration in days, rounded, from summed microseconds and a count."""
    return rounded(F.try_divide(dec(total_micros, 30, 0), dec(count, 22, 0) * MICROS_PER_DAY),
                   places)


def max_days(max_micros: Column, places: int) -> Column:
    """A duration in days rounded half away from zero."""
    return rounded(F.try_divide(dec(max_micros, 30, 0), F.lit(MICROS_PER_DAY).cast(DecimalType(22, 0))),
                   places)


def count_where(cond: Column) -> Column:
    """Rows where cond is true, 0 for an empty group (``count_if``)."""
    return F.count(F.when(cond, 1))


def sum_where(cond: Column) -> Column:
    """Rows where cond is true, NULL for an empty input (a conditional SUM)."""
    return F.sum(F.when(cond, 1).otherwise(0))


def dquotient(num: Column, den: Column, num_scale: int, den_scale: int) -> Column:
    """Decimal num / decimal den with 10 + num_scale - den_scale exact places; NULL on 0."""
    return F.try_divide(dec(num, 28, num_scale), dec(den, 24, den_scale))
