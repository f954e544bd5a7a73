"""Column expressions for monetary amounts, numeric range checks and number formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cabstand.schemas import MONEY, MONEY_TOTAL

# The smallest amount that rounds up to 100,000,000.00 and therefore overflows decimal(10,2).
MONEY_OVERFLOW = 99_999_999.995


def to_money(amount: Column, money: DecimalType = MONEY) -> Column:
    """Round to cents, half away from zero, from the shortest decimal form (1.005 gives 1.01).

    NaN and overflowing amounts become null; use `overflows_money` to distinguish them.
    """
    return amount.try_cast(money)


def overflows_money(amount: Column) -> Column:
    """Check whether an amount is infinite or too large to store. NaN counts as missing instead."""
    return (F.abs(amount) >= MONEY_OVERFLOW) & ~F.isnan(amount)


def fits_int32(value: Column) -> Column:
    """Check whether an integer is within the signed 32-bit range."""
    return value.between(-(2**31), 2**31 - 1)


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Cast a value to double, returning null if the cast fails or the result is not finite."""
    number = value.try_cast("double")
    return F.when(is_finite(number), number)


def money_sum(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def exact_mean(value: Column | str) -> Column:
    """Average a decimal column using an exact sum, so the result is independent of row order."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part, total) * 100


def two_decimals(value: Column) -> Column:
    """Format a number with two decimal places, e.g. '1234.50', rounding half to even."""
    return F.replace(F.format_number(value, 2), F.lit(","), F.lit(""))


def dollars_text(amount: Column) -> Column:
    """Format an amount as whole dollars, e.g. '1,234,568$', rounding half to even."""
    return F.concat(F.format_number(F.bround(amount), 0), F.lit("$"))


def format_percent(rate: Column) -> Column:
    """Format a percentage with two decimal places, e.g. '1.20%'."""
    return F.concat(two_decimals(rate), F.lit("%"))
