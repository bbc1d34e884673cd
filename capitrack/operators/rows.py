"""Row operators: predicate filters, NULL filters, whole-group filters, sorts and per-key slices.

All are DataFrame expressions, so Catalyst pushes the simple predicates into
the Parquet scan and keeps the rest inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is TRUE (a NULL predicate drops the row)."""
    if not predicates:
        return df
    return df.where(reduce(lambda a, b: a & b, predicates))


def filter_regex(df: DataFrame, column: str, pattern: str, keep: bool = True, keep_null: bool = True) -> DataFrame:
    """Keep (or with ``keep=False`` drop) rows whose ``column`` holds an unanchored match of ``pattern``.

    Matching ignores case, Unicode-aware.  Rows where ``column`` is NULL stay
    unless ``keep_null`` is False.
    """
    c = F.col(column)
    hit = c.rlike("(?iu)" + pattern)
    test = hit if keep else ~hit
    return df.where(test | c.isNull()) if keep_null else df.where(c.isNotNull() & test)


def any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [_as_col(c).isNull() for c in columns])


def all_null(columns) -> Column:
    return reduce(lambda a, b: a & b, [_as_col(c).isNull() for c in columns])


def drop_nulls(df: DataFrame, columns, how: str = "any") -> DataFrame:
    """Drop rows with NULL in any (``how='any'``) or all (``how='all'``) of ``columns``."""
    return df.dropna(how=how, subset=list(columns))


def keep_nulls(df: DataFrame, columns, how: str = "any") -> DataFrame:
    """Keep only rows with NULL in any or all of ``columns``."""
    return df.where(any_null(columns) if how == "any" else all_null(columns))


def if_any(columns, predicate) -> Column:
    """``predicate(column)`` OR-ed across columns, three-valued: NULL when none is TRUE and one is NULL."""
    return reduce(lambda a, b: a | b, [predicate(_as_col(c)) for c in columns])


def if_all(columns, predicate) -> Column:
    """``predicate(column)`` AND-ed across columns, three-valued: NULL when none is FALSE and one is NULL."""
    return reduce(lambda a, b: a & b, [predicate(_as_col(c)) for c in columns])


def keep_groups(df: DataFrame, keys, min_rows: int | None = None, any_of: Column | None = None) -> DataFrame:
    """Keep whole groups: those with more than ``min_rows`` rows and, with ``any_of``, a row meeting it.

    The group facts are one partial aggregate joined back with a semi join,
    so a hot group is counted map-side and never gathered into one task.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if any_of is not None:
        aggs.append(F.coalesce(F.bool_or(any_of), F.lit(False)).alias("_any"))
    g = df.groupBy(*keys).agg(*aggs)
    cond = F.lit(True)
    if min_rows is not None:
        cond = cond & (F.col("_n") > min_rows)
    if any_of is not None:
        cond = cond & F.col("_any")
    return df.join(g.where(cond).select(*keys), on=keys, how="left_semi")


def sort_rows(df: DataFrame, *keys) -> DataFrame:
    """Stable multi-key sort: ``keys`` are sort Columns; a boolean Column sorts FALSE before TRUE.

    The sort is a range-partitioned global sort, so it spreads over the
    cluster; a NULL sorts last unless the key says otherwise.
    """
    return df.orderBy(*[_as_col(k) for k in keys])


def pin_last(condition: Column) -> Column:
    """A sort key that moves rows meeting ``condition`` after the others (NULL counts as not meeting)."""
    return F.coalesce(condition, F.lit(False)).asc()


def slice_per_key(df: DataFrame, keys, order, offset: int = 0, limit: int | None = None,
                  name: str = "position") -> DataFrame:
    """Per key, skip the first ``offset`` rows under ``order`` and keep up to ``limit`` rows.

    ``name`` numbers the kept rows from 1.  With a ``limit`` Spark plans the
    row numbering as a WindowGroupLimit before the shuffle.
    """
    w = Window.partitionBy(*[_as_col(k) for k in keys]).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w))
    cond = F.col("_rn") > offset
    if limit is not None:
        cond = cond & (F.col("_rn") <= offset + limit)
    return out.where(cond).withColumn(name, F.col("_rn") - offset).drop("_rn")


def top_with_ties(df: DataFrame, keys, order, n: int = 1, name: str = "rank") -> DataFrame:
    """Per key, the rows ranked ``n`` or better under ``order`` (``rank``), ties included."""
    w = Window.partitionBy(*[_as_col(k) for k in keys]).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)
