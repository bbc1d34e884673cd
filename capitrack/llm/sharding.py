"""Shards chosen by a hierarchical weighted hash tree of regions, racks and shards.

At every level a key draws an exponential number for each branch, at a rate equal to the weight below it,
and descends into the branch with the least draw: first a region, then a rack in it, then a shard.  A draw
depends on nothing but the key and the branch.  When a weight changes, rows move only into or out of the
region concerned and within it; all other regions, and racks whose weights stay, keep their order.
A tree grows by a region, so a new shard takes rows only into itself.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.operators.windows import number_rows_spread

RACKS_PER_REGION, SHARDS_PER_RACK = 2, 5


def shard_tree(shards: int) -> list[list[list[tuple[int, float]]]]:
    """Regions of racks of (shard, weight) for shards 0 to ``shards`` - 1 of equal weight, filled in order."""
    ids = [(i, 1.0) for i in range(shards)]
    racks = [ids[i:i + SHARDS_PER_RACK] for i in range(0, shards, SHARDS_PER_RACK)]
    return [racks[i:i + RACKS_PER_REGION] for i in range(0, len(racks), RACKS_PER_REGION)]


def grown(tree: list[list[list[tuple[int, float]]]], weight: float = 1.0) -> list[list[list[tuple[int, float]]]]:
    """``tree`` with one more shard, numbered after the others, in a region of its own."""
    return [*tree, [[(1 + max((i for racks in tree for rack in racks for i, _ in rack), default=-1), weight)]]]


def place(key: Column, tree: list[list[list[tuple[int, float]]]]) -> Column:
    """The struct (region, rack, shard) at which ``key`` ends in ``tree``; racks count within a region.

    A shard of weight 0 gets no rows.
    """
    def branch(number: int, weight: float, *below: Column) -> Column:
        return F.struct(F.lit(number).alias("number"), F.lit(float(weight)).alias("weight"),
                        *[b.alias("below") for b in below])

    def total(rack) -> float:
        return sum(weight for _, weight in rack)

    regions = F.array(*[
        branch(r, sum(map(total, racks)), F.array(*[
            branch(k, total(rack), F.array(*[branch(shard, weight) for shard, weight in rack]))
            for k, rack in enumerate(racks)]))
        for r, racks in enumerate(tree)])

    def drawn(branches: Column, *path: Column) -> Column:
        """The branch with the least draw, as an array of one, so that it is computed once."""
        def draw(b: Column) -> Column:
            uniform = (F.pmod(F.xxhash64(key, *path, b["number"]), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
            return F.struct((-F.log(uniform) / b["weight"]).alias("draw"), b.alias("branch"))

        return F.array(F.array_min(F.transform(F.filter(branches, lambda b: b["weight"] > 0), draw))["branch"])

    def into_rack(region: Column, rack: Column) -> Column:
        return F.transform(drawn(rack["below"], region["number"], rack["number"]), lambda shard: F.struct(
            region["number"].alias("region"), rack["number"].alias("rack"), shard["number"].alias("shard")))[0]

    return F.transform(drawn(regions), lambda region: F.transform(
        drawn(region["below"], region["number"]), lambda rack: into_rack(region, rack))[0])[0]


def document_key(docs: DataFrame) -> Column:
    """What a row is placed by: its ``doc_id``, or its text's checksum where it has none."""
    return F.coalesce(docs["doc_id"].cast("string"), F.concat(F.lit("text "), F.crc32(docs["text"].cast("binary"))))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` to every row; columns of these names are replaced.

    Missing texts are placed like any other; rows without ``doc_id`` go by their text.
    """
    added = ("region", "rack", "shard")
    placed = docs.select(F.struct("*").alias("row"), place(document_key(docs), shard_tree(shards)).alias("at"))
    return placed.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *[f"at.{c}" for c in added])


def shard_layout(docs: DataFrame, shards: int) -> DataFrame:
    """Per document its ``shard``, ``slot`` there, and ``grown_shard`` if there were one shard more.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32`` and these three.  Slots
    count from 0 without gaps, by ``doc_id``; a missing text has no bytes and checksum 0.
    """
    key = document_key(docs)
    rows = docs.select(
        F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        place(key, shard_tree(shards))["shard"].alias("shard"),
        place(key, grown(shard_tree(shards)))["shard"].alias("grown_shard"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("text_crc32"), F.col("size")]
    return number_rows_spread(rows, ["shard"], order, "_n").withColumn("slot", F.col("_n") - 1).drop("_n")
