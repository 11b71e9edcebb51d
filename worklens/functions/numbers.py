"""Sums, ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return zero_if_null(F.sum(value))


def round_float_noise(value: Column) -> Column:
    """Remove floating-point noise before further rounding or comparison with a threshold."""
    return F.round(value, 8)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to one decimal place, or null unless the denominator is positive."""
    return when(
        denominator > 0,
        F.round(round_float_noise(try_divide(numerator * 100, denominator)), 1),
    )


def at_least_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)
