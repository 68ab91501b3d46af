"""Salary arithmetic, and decimal rounding that avoids floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, try_divide


def midpoint() -> Column:
    """Return the midpoint of `salary_min` and `salary_max` as a double."""
    return (col("salary_min") + col("salary_max")).cast("double") / 2


def has_positive_bounds() -> Column:
    """Check whether both salary bounds are non-null and positive."""
    return (col("salary_min") > 0) & (col("salary_max") > 0)


def mean_to_cents(amount: Column) -> Column:
    """Aggregate `amount` to its mean, rounded half away from zero to two decimal places.

    Midpoints have at most four decimal places, so the decimal sum is exact regardless of summation order.
    """
    decimal_amount = amount.cast("decimal(16,4)")
    return F.round(try_divide(F.sum(decimal_amount), count(amount)), 2).cast("double")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a decimal rounded half to even, or null when `denominator` is zero."""
    return bround(
        try_divide(numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")),
        4,
    )
