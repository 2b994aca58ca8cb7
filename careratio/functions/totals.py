"""Means, percentages and rates that round exactly regardless of row count.

Sums of fixed-point units (1e-9) quickly exceed double precision, so each value is split into terms
that are summed separately: three 20-bit integers, which sum exactly over trillions of rows, and
residuals for values that have more than nine decimals or reach `LARGE_VALUE_THRESHOLD`. This keeps
per-row work cheap: wide decimal arithmetic runs once per group, where the quotient and remainder
determine the rounding.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from careratio.functions import exact

LARGE_VALUE_THRESHOLD = 1e9

# Names and types of the partial sum columns. They can be re-aggregated or subtracted column-wise.
PARTIAL_SUM_COLUMNS = {
    "units_high": "bigint",
    "units_middle": "bigint",
    "units_low": "bigint",
    "units_fraction": "double",
    "outsized": "double",
}

_PART_BITS = 20
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"

# Large values are scaled by this factor so that their sum cannot overflow.
_LARGE_VALUE_SCALE = 2.0**-64


def partial_sum_terms(
    value: Column | str, weight: Column | str | None = None
) -> dict[str, Column]:
    """Return a row's contribution to each of the `PARTIAL_SUM_COLUMNS`, optionally weighted."""
    value = exact.as_column(value)
    in_range_value = F.when(F.abs(value) < LARGE_VALUE_THRESHOLD, value).otherwise(0.0)
    units = in_range_value * float(exact.UNITS_PER_ONE)
    rounded = F.rint(units)
    int_units = rounded.cast("bigint")
    terms = (
        F.shiftright(int_units, 2 * _PART_BITS),
        F.shiftright(int_units, _PART_BITS).bitwiseAND(2**_PART_BITS - 1),
        int_units.bitwiseAND(2**_PART_BITS - 1),
        F.when(rounded / float(exact.UNITS_PER_ONE) == value, 0.0).otherwise(
            units - rounded
        ),
        (value - in_range_value) * _LARGE_VALUE_SCALE,
    )
    weighted = (
        terms if weight is None else (term * exact.as_column(weight) for term in terms)
    )
    return dict(zip(PARTIAL_SUM_COLUMNS, weighted))


def partial_sums(
    value: Column | str, weight: Column | str | None = None
) -> dict[str, Column]:
    """Return an aggregate expression for each of the `PARTIAL_SUM_COLUMNS`."""
    return {
        name: F.sum(term) for name, term in partial_sum_terms(value, weight).items()
    }


@dataclass(frozen=True, eq=False)
class Mean:
    """A mean represented as a sum and a `count`; null if the count is 0.

    `whole` and `fraction` hold the sum in fixed-point units. `outsized` holds the scaled sum of
    large values.
    """

    whole: Column
    fraction: Column
    outsized: Column
    count: Column

    @classmethod
    def of_parts(
        cls, count: Column, sums: Mapping[str, Column] | None = None
    ) -> "Mean":
        """Build a mean from partial sums, read from the `PARTIAL_SUM_COLUMNS` by default."""
        high, middle, low, *residuals = (
            sums[name] if sums else F.col(name) for name in PARTIAL_SUM_COLUMNS
        )
        int_units = (
            high.cast(_WIDE_DECIMAL_TYPE) * 2**_PART_BITS + middle
        ) * 2**_PART_BITS + low
        return cls(int_units, *residuals, F.when(count != 0, count))

    def unrounded(self) -> Column:
        """Return the unrounded mean as a double."""
        units = self.whole.cast("double") + self.fraction
        return units / (self.count * float(exact.UNITS_PER_ONE)) + self._outsized_mean

    def sort_key(self) -> Column:
        """Return a sort key that is equal for equal means and more precise than a double."""
        quotient, residual = self._divided
        approx = (quotient + residual) / float(
            exact.UNITS_PER_ONE
        ) + self._outsized_mean
        return F.struct(
            approx.alias("rough"), quotient.alias("units"), residual.alias("beyond")
        )

    def quotient(self) -> exact.Quotient:
        """Return a reduced-precision value that rounds the same as the mean, up to eight decimals.

        Rounding ties fall on integer units, so only the sign of any sub-unit residual matters.
        """
        quotient, residual = self._divided
        residual += self._outsized_mean * float(exact.UNITS_PER_ONE)
        units = quotient + F.rint(residual) + F.signum(residual - F.rint(residual)) / 2
        return exact.Quotient(units, factor=exact.UNIT, estimate=self.unrounded())

    def half_even(self, digits: int) -> Column:
        """Round to `digits` decimals, with ties to even."""
        return self.quotient().half_even(digits)

    def half_up(self, digits: int) -> Column:
        """Round to `digits` decimals, with ties away from zero."""
        return self.quotient().half_up(digits)

    def as_benchmark(self) -> Column:
        """Build the struct for `percent_of`. `total` is null if the sum has any residual."""
        total = F.when((self.fraction == 0) & (self.outsized == 0), F.abs(self.whole))
        return F.struct(
            self.unrounded().alias("mean"), total.alias("total"), self.count.alias("n")
        )

    @cached_property
    def _divided(self) -> tuple[Column, Column]:
        """The integer quotient and residual of sum / count, in fixed-point units."""
        remainder = (self.whole % self.count).cast("double") + self.fraction
        return F.call_function("div", self.whole, self.count), remainder / self.count

    @cached_property
    def _outsized_mean(self) -> Column:
        return self.outsized / self.count / _LARGE_VALUE_SCALE


def mean(value: Column | str, weight: Column | str | None = None) -> Mean:
    """Aggregate the non-null values into a mean. Null values must not have a positive weight."""
    return Mean.of_parts(
        F.count(value) if weight is None else F.sum(weight), partial_sums(value, weight)
    )


def count_percentage(count: Column | str, total: Column | str) -> Mean:
    """Return `count` as a percentage of `total`."""
    units = exact.as_column(count).cast(_WIDE_DECIMAL_TYPE) * 10**11
    total = exact.as_column(total)
    return Mean(units, F.lit(0.0), F.lit(0.0), F.when(total != 0, total))


def percent_of(value: Column, benchmark: Column, digits: int) -> Column:
    """Return `value` as a percentage of a `Mean.as_benchmark` result; null if the benchmark is 0.

    Ties round away from zero. Double precision is enough for nearly every row; only results close
    to a tie fall back to decimal arithmetic.
    """
    scale = 100 * 10**digits
    ratio = F.try_divide(value, benchmark["mean"])
    estimate = F.abs(ratio) * scale
    units = F.abs(exact.to_units(value))
    lower = F.rint(estimate - 0.5)
    is_near_tie = F.abs(estimate - lower - 0.5) <= estimate * 1e-14
    can_use_decimal = benchmark["total"].isNotNull() & (
        F.greatest(estimate, units) < 1e15
    )
    doubled_numerator = units.cast(_WIDE_DECIMAL_TYPE) * benchmark["n"] * (2 * scale)
    rounds_up = (
        doubled_numerator
        >= (2 * lower + 1).cast(_WIDE_DECIMAL_TYPE) * benchmark["total"]
    )
    exact_result = lower + rounds_up.cast("double")
    rounded = F.when(is_near_tie & can_use_decimal, exact_result).otherwise(
        F.rint(estimate)
    )
    return F.signum(ratio) * rounded / 10**digits + 0.0
