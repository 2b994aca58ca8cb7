"""Decimal-exact rounding at the speed of double arithmetic.

Published metrics are rounded from exact decimal results: a mean of 1.00005 is an exact tie,
regardless of floating-point error or partitioning. Spark's high-precision decimals can do this,
but they allocate per row, round twice in division and overflow on extreme values. Instead, this
module relies on two properties of doubles:

* integers below 2**53 are exact, so decimals scaled to fixed-point units of 1e-9 sum without error;
* division is correctly rounded, so with a numerator below 2**50 a quotient of integers is a
  rounding tie only if the exact result is.

Values with more than nine decimal places, or beyond those bounds, fall back to floating-point
accuracy instead of raising. Sums over many rows exceed the bounds and are handled by `totals`.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_ONE = 10**9
UNIT = Fraction(1, UNITS_PER_ONE)

_NEXT_AFTER_ONE = 1 + 2**-52

# Doubles at or above this magnitude have no fractional part to round.
_INTEGRAL_THRESHOLD = 2.0**52


@dataclass(frozen=True, eq=False)
class Quotient:
    """The value `factor * numerator / denominator`, with division deferred until rounding.

    Results are null when the denominator is zero. `estimate` is a floating-point approximation,
    used as a fallback when the value is large enough that the numerator might overflow.
    """

    numerator: Column
    denominator: Column | None = None
    factor: Fraction = Fraction(1)
    estimate: Column | None = None

    def unrounded(self) -> Column:
        """Return the quotient as the nearest double."""
        return self._unless_huge(self._shifted(0))

    def half_even(self, scale: int) -> Column:
        """Round to `scale` decimal places, ties to even. Used for stored features."""
        return self._unless_huge(_unscale(F.rint(self._shifted(scale)), scale))

    def half_up(self, scale: int) -> Column:
        """Round to `scale` decimal places, ties away from zero. Used for views and reports."""
        return self._unless_huge(
            _unscale(F.rint(self._shifted(scale) * _NEXT_AFTER_ONE), scale)
        )

    def _unless_huge(self, result: Column) -> Column:
        if self.estimate is None:
            return result
        return F.when(F.abs(self.estimate) < _INTEGRAL_THRESHOLD, result).otherwise(
            self.estimate
        )

    def _shifted(self, scale: int) -> Column:
        # Reduce the constant factor first to keep the numerator as small as possible.
        factor = self.factor * 10**scale
        scaled_numerator = _multiply(self.numerator, factor.numerator)
        if self.denominator is None:
            return _divide(scaled_numerator, factor.denominator)
        return F.try_divide(
            scaled_numerator, _multiply(self.denominator, factor.denominator)
        )


def _multiply(value: Column, factor: int) -> Column:
    return value if factor == 1 else value * float(factor)


def _divide(value: Column, divisor: int) -> Column:
    return value if divisor == 1 else value / float(divisor)


def _unscale(scaled: Column, scale: int) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return _divide(scaled, 10**scale) + 0.0


def as_column(value: Column | str | float) -> Column:
    """Convert a value to a Column, treating strings as column names."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def to_units(value: Column | str | float) -> Column:
    """Scale to fixed-point units of 1e-9. The result is integral for up to nine decimal places."""
    if isinstance(value, int | float):
        return F.lit(float(Fraction(str(value)) * UNITS_PER_ONE))
    value = as_column(value)
    scaled = value * float(UNITS_PER_ONE)
    rounded = F.rint(scaled)
    return F.when(rounded / float(UNITS_PER_ONE) == value, rounded).otherwise(scaled)


def to_exact_decimal(value: Column | str) -> Quotient:
    """Recover the decimal value that a double was parsed from."""
    return Quotient(to_units(value), factor=UNIT, estimate=as_column(value))


def difference(left: Column | str, right: Column | str | float) -> Quotient:
    """Compute `left - right` without cancellation error."""
    estimate = as_column(left) - as_column(right)
    # Fall back to the estimate so that equal values give 0 even when their scaled values overflow.
    return Quotient(
        F.nanvl(to_units(left) - to_units(right), estimate),
        factor=UNIT,
        estimate=estimate,
    )


def percent(part: Column | str, total: Column | str) -> Quotient:
    """Return `part` as a percentage of `total`, both given in fixed-point units."""
    return Quotient(as_column(part), as_column(total), Fraction(100))


def to_whole_dollars(amount: Column | str) -> Column:
    """Round an amount to whole dollars, ties away from zero."""
    return Quotient(as_column(amount)).half_up(0)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with at most two decimal places to whole cents."""
    return F.rint(as_column(amount) * 100.0)


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of amounts with at most two decimal places, or 0 if there are none."""
    return F.coalesce(F.sum(to_cents(amount)), F.lit(0.0)) / 100.0
