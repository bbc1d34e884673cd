"""Joins and set operations with the NULL and priority rules the jobs need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coalesce_join(target: DataFrame, fallback: DataFrame, keys, columns) -> DataFrame:
    """Fill NULLs of ``columns`` in ``target`` from ``fallback``, column by column.

    Non-NULL target values are never replaced; a key missing from the
    fallback changes nothing.  ``fallback`` must hold at most one row per key.
    """
    keys = list(keys)
    fb = fallback.select(*keys, *[F.col(c).alias(f"_fb_{c}") for c in columns])
    out = target.join(fb, on=keys, how="left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fb_{c}")) for c in columns}).drop(
        *[f"_fb_{c}" for c in columns])


def priority_union(first: DataFrame, second: DataFrame, keys) -> DataFrame:
    """Rows of ``first`` plus rows of ``second`` whose key ``first`` lacks."""
    return first.unionByName(second.join(first.select(*keys).distinct(), on=list(keys), how="left_anti"),
                             allowMissingColumns=True)


def union_all(frames) -> DataFrame:
    """UNION ALL by name; columns missing from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def key_violations(df: DataFrame, keys) -> DataFrame:
    """Key values that occur more than once (NULL parts included), with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def require_unique(df: DataFrame, keys) -> None:
    """Raise when ``keys`` repeat or hold NULL in ``df`` (checked before a table is stored)."""
    keys = list(keys)
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # One pass: the largest group and whether any key holds NULL (partial aggregation per task).
    facts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.max("_n").alias("most"), F.max(F.when(null_part, 1)).alias("nulls")).first()
    if facts.most is not None and facts.most > 1:
        bad = key_violations(df, keys).limit(5).collect()
        raise ValueError(f"key {tuple(keys)} repeats: {[tuple(r) for r in bad]}")
    if facts.nulls:
        raise ValueError(f"key {tuple(keys)} holds NULL")


def sync_actions(target: DataFrame, source: DataFrame, keys, columns, seq: str = "seq") -> DataFrame:
    """Tag each key as insert, delete, update or unchanged, as a sync with deletion applies it.

    Columns compare NULL-safely.  ``target_<seq>`` and ``source_<seq>`` carry
    the rows' sequence numbers.
    """
    keys = list(keys)
    t = target.select(*keys, F.struct(*columns).alias("_t"), F.col(seq).alias("_tseq"), F.lit(True).alias("_in_t"))
    s = source.select(*keys, F.struct(*columns).alias("_s"), F.col(seq).alias("_sseq"), F.lit(True).alias("_in_s"))
    j = t.join(s, on=keys, how="full")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"_t.{c}").eqNullSafe(F.col(f"_s.{c}")) for c in columns], F.lit(True))
    action = (F.when(F.col("_in_t").isNull(), "insert")
              .when(F.col("_in_s").isNull(), "delete")
              .when(same, "unchanged")
              .otherwise("update"))
    return j.select(*keys, action.alias("action"), F.col("_tseq").alias(f"target_{seq}"),
                    F.col("_sseq").alias(f"source_{seq}"))



def upsert(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Insert new keys, replace matched rows and keep the rest of ``target``."""
    return target.join(source.select(*keys), on=list(keys), how="left_anti").unionByName(
        source, allowMissingColumns=True)
