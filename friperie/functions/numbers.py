"""Column expressions for numeric parsing, integer arithmetic and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, isnan, lit, pmod, when

from friperie.functions.expressions import ColumnOrName, column

# Accepted numeric formats. A plain cast would also accept 'NaN' and Java's '1d' and '5f'.
_DECIMAL_TEXT = (
    r"(?i)\A\s*[+-]?(inf|infinity|([0-9]++\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*\z"
)


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; return null for invalid input such as '1,000' or ''."""
    text = column(text)
    return when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a double is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(value) < math.inf


def is_valid_price(amount: ColumnOrName) -> Column:
    """Return whether an amount is finite and positive."""
    amount = column(amount)
    return (amount > 0) & is_finite(amount)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that it is treated as a missing value."""
    return when(~isnan(value), column(value))


def to_euros(cents: ColumnOrName) -> Column:
    """Convert cents to euros, preserving nulls."""
    return column(cents) / 100.0


def to_cents(euros: ColumnOrName) -> Column:
    """Convert euros to cents, rounded to the nearest integer; return null on bigint overflow."""
    return F.round(column(euros) * 100).try_cast("bigint")


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide by a positive integer and round down; exact over the full 64-bit range."""
    dividend = column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "bigint"
    )


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide by a positive integer and round up, e.g. to get a page count from an item count."""
    dividend = column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "bigint"
    )


def mean_euros(total_cents: Column, count: Column) -> Column:
    """Return the mean in euros, rounded half-even to the nearest cent, or null if `count` is 0.

    Integer arithmetic makes the result independent of summation order.
    """
    quotient = floor_div(total_cents, count)
    twice_remainder = pmod(total_cents, count) * 2
    round_up = (twice_remainder > count) | (
        (twice_remainder == count) & (quotient % 2 != 0)
    )
    return when(count > 0, to_euros(quotient + round_up.cast("bigint")))
