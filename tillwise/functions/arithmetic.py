"""Exact arithmetic for monetary amounts and ratios.

Amounts stay decimal until the last step, so results never depend on the order in which
partitions are aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide, when

from tillwise.functions.columns import ColumnOrName, as_column

_HUNDREDTH = Decimal("0.01")


def round_money(amount: ColumnOrName) -> Column:
    """Round a decimal amount to two places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts or integers and round to two places. Return null if the divisor is 0.

    Decimal division rounds to its result scale, so 0.00499... can become 0.005 and then round up
    again. Multiplying back by the denominator detects this double rounding so it can be corrected.
    """
    numerator = as_column(numerator).cast("decimal(38,2)")
    denominator = as_column(denominator)
    rounded = F.round(try_divide(numerator, denominator), 2)
    is_double_rounded = (F.abs(rounded) - _HUNDREDTH / 2) * F.abs(denominator) > F.abs(
        numerator
    )
    correction = (
        when(~is_double_rounded, 0).when(rounded > 0, _HUNDREDTH).otherwise(-_HUNDREDTH)
    )
    return (rounded - correction).cast("double")


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of non-null amounts or integers, to two places."""
    return rounded_ratio(F.sum(value), F.count(value))


def rounded_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, to two places, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def to_wide_decimal(count: ColumnOrName) -> Column:
    """Cast an integer to decimal so that sums and products stay exact beyond 64 bits."""
    return as_column(count).cast("decimal(19,0)")


def weighted_sum(amount: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of ``amount`` times the integer ``weight``."""
    return F.sum(as_column(amount) * as_column(weight).cast("decimal(38,0)"))


def clip_lower(value: ColumnOrName, lower_bound: float) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower_bound, lower_bound).otherwise(value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(as_column(value), lit(None))
