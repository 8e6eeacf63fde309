"""Decimal arithmetic that rounds once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide
from pyspark.sql.types import DataType, DecimalType, IntegralType

# Output type for all reported totals and means.
AMOUNT_TYPE = DecimalType(18, 2)


def assignment_cast(value: Column, data_type: DataType) -> Column:
    """Cast with SQL assignment semantics: casts to integer types round instead of truncating."""
    if isinstance(data_type, IntegralType):
        value = value.cast(DecimalType(38, 0))
    return value.cast(data_type)


def sum_amount(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning null if there are none."""
    return F.sum(value).cast(AMOUNT_TYPE)


def mean_from_sum(value_sum: Column, value_count: Column) -> Column:
    """Divide a sum by a count to two decimal places, returning null if the count is 0.

    ``round(avg(x), 2)`` would round to six places first and turn 0.0049995 into 0.01.
    """
    return try_divide(value_sum.cast(AMOUNT_TYPE), value_count).cast(AMOUNT_TYPE)


def exact_mean(value: Column | str) -> Column:
    """Average a group's non-null values to two decimal places, returning null if there are none."""
    return mean_from_sum(F.sum(value), count(value))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if either operand is null or the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to an exact integer number of hundredths."""
    return (value * 100).cast("long")
