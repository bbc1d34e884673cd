"""Per-key row choice, numbering and carrying values forward.

Choosing one row per key uses ``row_number() == 1``; Spark plans this as a
WindowGroupLimit on both sides of the shuffle, so a hot key is cut down to
one row per map task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capitrack.session import cut_lineage


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row of each key under ``order`` (a list of sort Columns)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_key(df: DataFrame, keys, order, k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each key under ``order``, numbered 1..k in ``name``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def number_rows(df: DataFrame, keys, order, name: str) -> DataFrame:
    """Number rows from 1 within each key under ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def forward_fill(df: DataFrame, keys, order, columns) -> DataFrame:
    """Replace NULLs by the latest earlier non-NULL value of the same key."""
    w = (Window.partitionBy(*_cols(keys)).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})


def flag_group_max(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    """Flag rows whose ``value`` equals the key's greatest value, ties included.

    The maximum is an aggregate joined back rather than a window, so partial
    aggregation shrinks a hot key before the shuffle and the join can be split
    by adaptive skew handling.
    """
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(value).alias("_max"))
    out = df.join(top, on=keys, how="left")
    return out.withColumn(name, F.coalesce(F.col(value) == F.col("_max"), F.lit(False))).drop("_max")


def row_digest(df: DataFrame, exclude=()) -> Column:
    """MD5 of a row's canonical text: the last tie-break when rows tie on every ordering key.

    Columns are joined as text (doubles through a fixed-scale decimal so
    every engine prints them alike); choosing by it makes the pick among
    otherwise tied, differing rows deterministic.
    """
    parts = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            c = c.cast("decimal(38,6)")
        parts.append(c.cast("string"))
    return F.md5(F.concat_ws("\u0001", *parts))


def desc_nulls_last(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def asc_nulls_last(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def blank_repeats(df: DataFrame, keys, order, columns, compare: str) -> DataFrame:
    """Blank ``columns`` on a row whose ``compare`` value repeats the row above within its key.

    The window is partitioned by ``keys`` (the board), so rows are compared
    only with neighbours of the same key and no single task sees the table.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    repeat = F.coalesce(F.lag(F.col(compare)).over(w) == F.col(compare), F.lit(False))
    return df.withColumns({c: F.when(~repeat, F.col(c)) for c in columns})


def ratio_to_first(df: DataFrame, keys, order_struct: Column, value: str, name: str) -> DataFrame:
    """On every row: the key's total of ``value`` over the value of its first row under ``order_struct``.

    NULL when the first value is 0 or NULL.  One partial aggregate joined
    back, so a hot key is summed map-side.
    """
    keys = list(keys)
    per = df.groupBy(*keys).agg(F.min_by(F.col(value), order_struct).alias("_first"),
                                F.sum(value).alias("_sum"))
    ratio = F.try_divide(F.col("_sum").cast("double"), F.col("_first").cast("double"))
    return df.join(per, keys, "left").withColumn(name, F.when(F.col("_first") != 0, ratio)).drop("_first", "_sum")


def number_rows_spread(df: DataFrame, keys, order, name: str) -> DataFrame:
    """Number rows from 1 within each key under ``order`` without sending a key to one task.

    ``row_number`` over a key window sorts the whole key in one task, which
    stalls on a key holding a large share of the rows.  Here the rows are
    range-partitioned on (key, order), so a large key spans many tasks; each
    task numbers its rows in sorted order, and the offset of every (task,
    key) piece is the count of the key's rows in earlier tasks, taken from a
    small table of per-task counts.  The tagged rows are checkpointed in the
    shared folder so the task positions stay fixed for both uses.  ``order``
    must be a total order (ties only between identical rows).
    """
    keys = list(keys)
    sort = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    tagged = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_key", F.struct(*[F.col(k) for k in keys])))
    tagged = cut_lineage(tagged)
    pieces = tagged.groupBy("_pid", "_key").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("_key").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    return (tagged.join(offsets, ["_pid", "_key"], "left")
            .withColumn(name, F.col("_off") + F.col("_rid") - F.col("_first") + 1)
            .drop("_pid", "_rid", "_first", "_off", "_key"))
