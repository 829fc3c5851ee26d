"""Deterministic arithmetic on energy values, independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIONTHS = 1e6


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, the library's missing value. Spark would sort NaN above every number."""
    return F.when(~F.isnan(value), value)


def to_millionths(kwh: Column) -> Column:
    """Scale ``kwh`` to millionths as an integer-valued double, rounding half away from zero.

    Sums of these doubles are exact and order-independent up to a total of nine billion kWh. Unlike decimals,
    doubles use native arithmetic, and larger totals lose precision instead of failing the job on overflow.
    """
    return F.signum(kwh) * F.floor(F.abs(kwh) * MILLIONTHS + 0.5)


def exact_sum(kwh: Column) -> Column:
    """Return the group's exact sum after rounding each value to six decimals, or 0 if all values are null."""
    return F.coalesce(F.sum(to_millionths(kwh)), F.lit(0.0)) / MILLIONTHS


def sole_value(value: Column) -> Column:
    """Return the group's value if it has exactly one distinct non-null value, else null."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def round_to_wh(kwh: Column) -> Column:
    """Round half to even at three decimals, using floating-point scaling.

    The mean of two readings is a rounding tie about half the time. ``round`` and ``bround`` break those ties on
    the decimal representation instead, which would not match the published series.
    """
    return F.rint(kwh * 1000) / 1000


def mean_ignoring_nulls(first: Column, second: Column) -> Column:
    """Return the mean of two values, ignoring nulls, or null if both are null."""
    return F.coalesce((first + second) / 2, first, second)
