"""Floating-point helpers for non-finite values and tolerance-based comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Summation order affects the low-order bits of a mean, so values this close are treated as equal.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below the tolerance with 0."""
    return when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def clamp(value: Column, bound: float) -> Column:
    """Clamp the value to ``[-bound, bound]``."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def is_above(value: Column, threshold: Column | float) -> Column:
    """Return whether the value is above the threshold by more than the tolerance."""
    return value - threshold > TOLERANCE


def is_below(value: Column, threshold: Column | float) -> Column:
    """Return whether the value is below the threshold by more than the tolerance."""
    return value - threshold < -TOLERANCE
