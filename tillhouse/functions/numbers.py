"""Exact arithmetic for money, and the few numeric functions that Spark lacks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9
_MAX_DOUBLE = 1.7976931348623157e308


def as_column(value: Column | str | int | float) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def as_long(value: Column | str | int) -> Column:
    """Cast to long so that products and differences of 32-bit columns can't overflow."""
    return as_column(value).cast("long")


def exact(value: Column | str | int) -> Column:
    """Cast an integer to ``decimal(38,0)``, for sums of squares that must be compared without rounding."""
    return as_column(value).cast("decimal(38,0)")


def line_cents(qty: str = "qty", price: str = "unit_cents") -> Column:
    """Multiply quantity by price, treating a null price as 0."""
    return as_long(qty) * F.zeroifnull(price)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``condition``. Returns 0 if there are none."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, as_column(value))),
        F.lit(0),
    )


def divide_toward_zero(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Divide integers, truncating toward zero. Returns null for a zero divisor, as do the division functions below."""
    return F.call_function("div", as_long(dividend), F.nullifzero(as_long(divisor)))


def divide_down(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Perform integer floor division by a positive divisor."""
    return divide_toward_zero(
        as_long(dividend) - F.pmod(as_long(dividend), F.nullifzero(as_long(divisor))),
        divisor,
    )


def divide_up(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Perform integer ceiling division by a positive divisor."""
    return -divide_down(-as_long(dividend), divisor)


def divide_half_up(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Divide integers, rounding to the nearest integer with ties away from zero."""
    numerator = as_long(dividend)
    denominator = as_long(divisor)
    half = F.shiftright(F.abs(denominator), 1)
    return divide_toward_zero(
        F.when(numerator < 0, numerator - half).otherwise(numerator + half), denominator
    )


def to_scaled_decimal(unscaled: Column | str, precision: int, scale: int = 2) -> Column:
    """Convert an unscaled integer to a decimal with the given scale, e.g. 129 cents to 1.29."""
    return (as_column(unscaled).cast("decimal(20,0)") / 10**scale).cast(
        f"decimal({precision},{scale})"
    )


def rounded_ratio(
    dividend: Column | str, divisor: Column | str | int, precision: int, scale: int
) -> Column:
    """Return the quotient of two integers as a decimal, rounded only once, with ties away from zero."""
    return to_scaled_decimal(
        divide_half_up(as_long(dividend) * 10**scale, divisor), precision, scale
    )


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return as_column(value).between(-_MAX_DOUBLE, _MAX_DOUBLE)


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to suppress floating-point noise."""
    return F.when(F.abs(as_column(value)) < EPSILON, 0.0).otherwise(as_column(value))


def two_tailed_normal_p(z: Column) -> Column:
    """Return the two-tailed p-value of ``z`` under the standard normal distribution, accurate to about 1e-15.

    Sums the series Phi(x) = 1/2 + phi(x) (x + x^3/3 + x^5/15 + ...) (Marsaglia, Evaluating the Normal Distribution,
    2004) starting from its smallest term. Beyond nine standard deviations the result is 0 in double precision.
    """
    x = F.abs(z)
    odd_numbers = F.sequence(F.lit(301), F.lit(3), F.lit(-2))
    series = x * F.aggregate(
        odd_numbers, F.lit(1.0), lambda acc, n: 1 + acc * x * x / n
    )
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    return F.when(x > 9, 0.0).when(
        x <= 9, F.greatest(1 - 2 * density * series, F.lit(0.0))
    )
