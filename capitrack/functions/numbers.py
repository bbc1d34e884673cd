"""Numeric expressions: row-wise extremes, safe ratios, rounding and tolerant equality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for "near" equality: the square root of the double machine epsilon.
NEAR_TOLERANCE = 1.5e-8


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_min(*columns) -> Column:
    """Smallest non-NULL value across columns of one row; NULL when all are NULL."""
    return F.least(*[_as_col(c) for c in columns])


def row_max(*columns) -> Column:
    """Greatest non-NULL value across columns of one row; NULL when all are NULL."""
    return F.greatest(*[_as_col(c) for c in columns])


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_as_col(numerator).cast("double"), _as_col(denominator).cast("double"))


def round_even(c, digits: int = 0) -> Column:
    """Round half to even (banker's rounding), as spreadsheets' statistical tools do."""
    return F.bround(_as_col(c), digits)


def near(a, b, tolerance: float = NEAR_TOLERANCE) -> Column:
    """TRUE when two numbers differ by less than ``tolerance``; NULL when either is NULL."""
    return F.abs(_as_col(a).cast("double") - _as_col(b).cast("double")) < tolerance
