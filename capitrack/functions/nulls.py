"""NULL rules: strict sums, NULL-safe comparisons across columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c, where: Column | None = None) -> Column:
    """Sum that is NULL when any summed value is NULL or nothing is summed.

    With ``where``, only rows meeting it take part (a bucket of a pivot).
    """
    x = _as_col(c)
    if where is None:
        return F.when(F.count(F.when(x.isNull(), 1)) == 0, F.sum(x))
    return F.when(F.count(F.when(where & x.isNull(), 1)) == 0, F.sum(F.when(where, x)))




def any_differs(pairs) -> Column:
    """TRUE when any (a, b) pair differs, NULL equal only to NULL."""
    terms = [~_as_col(a).eqNullSafe(_as_col(b)) for a, b in pairs]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def floor_zero(c) -> Column:
    """Negative values become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    x = _as_col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)
