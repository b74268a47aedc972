"""Numeric expressions: null-safe ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double; null when either is null or the denominator is 0.

    Division by zero gives NULL rather than infinity or NaN, so such rows neither pass a
    ``> threshold`` filter nor sort first.
    """
    return F.try_divide(as_double(numerator), as_double(denominator))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round a double the way NumPy does: scale, round half to even, unscale."""
    scale = float(10**places)
    return F.rint(as_double(c) * scale) / scale
