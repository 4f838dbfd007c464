"""Money arithmetic.

Amounts are stored as doubles, but floating-point sums depend on row order and representation error
affects how ties round. Arithmetic therefore uses decimals, and only the result is cast to double.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

VAT_RATE = Decimal("0.15")

# Precision is high enough for any total, but low enough that Spark division keeps a scale of 14.
DECIMAL_TYPE = "decimal(24,6)"


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount to decimal; null if it is not finite or its magnitude is 1e18 or more."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return column.try_cast(DECIMAL_TYPE)


def to_decimal_sql(amount: str) -> str:
    """Return the SQL equivalent of :func:`to_decimal`."""
    return f"try_cast({amount} AS {DECIMAL_TYPE})"


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round ``value`` half away from zero and cast it to double."""
    return F.round(value, places).cast("double")


def total(amount: Column | str) -> Column:
    """Return the unrounded sum of all finite amounts as a double, or null if there are none.

    Amounts that overflow the decimal type have no cent precision to lose and are summed as doubles.
    """
    decimal_sum = F.sum(to_decimal(amount)).cast("double")
    overflow_sum = F.sum(F.when(to_decimal(amount).isNull(), _finite_or_null(amount)))
    return F.coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)


def sum_or_null(amount: Column | str) -> Column:
    """Return the sum rounded to two decimal places, or null if the group has no values."""
    return round_half_up(total(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the sum rounded to two decimal places, treating nulls as 0."""
    return F.zeroifnull(sum_or_null(amount))


def rounded_ratio(
    dividend: Column | str, divisor: Column | str, places: int = 2
) -> Column:
    """Return the decimal quotient rounded half away from zero, or null if the divisor is 0."""
    decimal_ratio = round_half_up(
        F.try_divide(to_decimal(dividend), to_decimal(divisor)), places
    )
    double_ratio = round_half_up(
        F.try_divide(_finite_or_null(dividend), _finite_or_null(divisor)), places
    )
    return F.coalesce(decimal_ratio, double_ratio)


def rounded_percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(to_decimal(part) * 100, whole, places)


def rounded_difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Return the difference of two finite amounts, rounded to two decimal places."""
    decimal_diff = round_half_up(to_decimal(minuend) - to_decimal(subtrahend))
    return F.coalesce(
        decimal_diff, _finite_or_null(minuend) - _finite_or_null(subtrahend)
    )


def _finite_or_null(amount: Column | str) -> Column:
    value = (F.col(amount) if isinstance(amount, str) else amount).cast("double")
    return F.when(F.abs(value) < float("inf"), value)
