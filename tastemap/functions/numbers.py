"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemap.kernels.arrays import FRACTION_SCALE


def is_finite(value: Column) -> Column:
    """Return true for finite values, and false for null, NaN and both infinities."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def squared(value: Column) -> Column:
    return value * value


def stable_divide(numerator: Column, denominator: Column) -> Column:
    """Divide so that equal fractions yield identical doubles. Return null on division by zero.

    Ties are common among distances and scores, and must not depend on floating-point summation
    order. Rounding the numerator to ten decimals reduces the calculation to one correctly rounded
    division of two integers.
    """
    return F.try_divide(
        F.rint(numerator * FRACTION_SCALE), denominator * FRACTION_SCALE
    )
