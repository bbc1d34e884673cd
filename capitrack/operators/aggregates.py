"""Aggregates: ordered first and last per key, strict string joins, and an exact median that scales.

Per-key aggregates run as one ``groupBy`` with partial aggregation, so a hot
key is reduced in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SPLITS = 200  # split points of one counting pass


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_by(value, order_struct: Column) -> Column:
    """The value of the row with the smallest ordering struct (``min_by``)."""
    return F.min_by(_as_col(value), order_struct)


def last_by(value, order_struct: Column) -> Column:
    """The value of the row with the greatest ordering struct (``max_by``)."""
    return F.max_by(_as_col(value), order_struct)


def strict_string_agg(value, order, sep: str = ", ") -> Column:
    """Values joined with ``sep`` in ``order`` (a Column, ascending); NULL when any value is NULL.

    Meant for groups of bounded size (the rows of one workbook, the meetings
    of one project): the group's values are gathered into one array.
    """
    v = _as_col(value)
    ordered = F.sort_array(F.collect_list(F.struct(_as_col(order).alias("o"), v.alias("v"))))
    joined = F.array_join(F.transform(ordered, lambda e: e["v"]), sep)
    return F.when(F.count(F.when(v.isNull(), 1)) == 0, joined)


def _counted_at(values: DataFrame, rank: int, accuracy: int) -> tuple[float, int]:
    """The value ``x`` at ``rank`` (from 0) and how many values are not above it, by counting around split points.

    A turn takes about SPLITS values that divide the remaining range evenly, counts what lies between them and
    goes on where the rank falls, until it falls on a split point.  Each turn leaves about a SPLITS-th of the rows.
    """
    low, high, below = float("-inf"), float("inf"), 0
    while True:
        inside = values if (low, high) == (float("-inf"), float("inf")) else values.where((F.col("x") > low) & (F.col("x") < high))
        splits = sorted(set(inside.agg(F.percentile_approx("x", [i / SPLITS for i in range(SPLITS + 1)], accuracy)).first()[0]))
        points = F.array(*map(F.lit, splits))
        counts = {tuple(r)[:2]: r["count"] for r in inside.groupBy(
            F.size(F.filter(points, lambda p: p < F.col("x"))).alias("above"), F.array_contains(points, F.col("x")).alias("on")).count().collect()}
        for i in range(len(splits) + 1):  # between the points before and at i, then on point i
            between, on = counts.get((i, False), 0), counts.get((i, True), 0)
            if rank < below + between:
                low, high = splits[i - 1] if i else low, splits[i] if i < len(splits) else high
                break
            below += between + on
            if rank < below:
                return splits[i], below


def exact_median_value(df: DataFrame, column: str, accuracy: int = 10_000) -> float | None:
    """The exact median of ``column`` (mean of the two middle values when the count is even), or None.

    Values are never brought together or sorted: the middle ranks are found by repeated counting, a few
    passes whatever the table's size.
    """
    x = F.col(column).cast("double")
    values = df.select((x + 0.0).alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    n = values.count()
    if n == 0:
        return None
    lower, upto = _counted_at(values, (n - 1) // 2, accuracy)
    upper = lower if n // 2 < upto else values.where(F.col("x") > lower).agg(F.min("x")).first()[0]
    return (lower + upper) / 2


def exact_median(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """One row: ``n`` (non-NULL values) and the exact ``median`` of ``column`` (see ``exact_median_value``)."""
    med = exact_median_value(df, column, accuracy)
    x = F.col(column).cast("double")
    return df.agg(F.count(F.when(~F.isnan(x), x)).alias("n")).select(
        "n", F.lit(med).cast("double").alias("median"))
