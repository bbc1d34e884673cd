"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capitrack.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the least node it can reach.

    Returns ``node`` and ``component``.  Alternates two steps until nothing changes: every node
    hands its larger neighbours, then its smaller ones, to the least node next to it, so each
    component shrinks to a star in about log(size) turns.  A turn is two aggregates joined back,
    which split a node with very many neighbours over tasks, and ends in the shared checkpoint
    folder.  Loops and NULL ends are ignored; no edges give no rows.
    """
    a, b = F.col("a"), F.col("b")
    pairs = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
                  .union(pairs.groupBy("a").agg(F.min("b").alias("b"))).where(a != b).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        pairs = cut_lineage(larger.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where(a != b)
                            .union(least).distinct())
        new = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return pairs.select(a.alias("node"), b.alias("component")).union(
        pairs.select(b, b).distinct())
