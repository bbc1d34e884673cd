"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target share of all words.  A document is then due ``target / source size``
copies, a whole number plus a fraction.  The fractions of a source are rounded together: two
documents at a time pass mass between them at random until one of them is at 0 or 1, in such a way that
the words taken from the pair stay what was due.

A source's rows are dealt into blocks of bounded size.  Each block is rounded in a task of its own and
leaves at most one fraction, and these meet in further rounds, a thousand to a task, until a source
has one left.  Draws depend on the documents alone, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capitrack.operators.windows import number_rows_spread
from capitrack.session import cut_lineage

WEIGHTS = (1, 2, 3)  # of the sources in code-point order, repeating
MOST_COPIES = 3
BLOCK_ROWS = 50_000
FAN_IN = 1_000


def word_count(text: Column) -> Column:
    """Words of a text, split at white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame) -> DataFrame:
    """Per source its ``n_rows``, ``source_size`` and ``target``: words shared by weight.

    Sources weigh 1, 2, 3, repeating, by code point with NULL last.  No target exceeds
    MOST_COPIES times its source's size; what is above is shared again by weight among the
    others until no target is above.
    """
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("size").alias("source_size"))
    ranked = number_rows_spread(sizes.withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("_rank") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    weighed = cut_lineage(ranked.withColumn("_weight", weight).withColumn("_most", MOST_COPIES * F.col("source_size")))
    share, total = 0.0, weighed.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("_most") <= F.col("_weight") * F.lit(share)
        taken, open_ = weighed.agg(F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        new = (total - (taken or 0)) / open_ if open_ else share
        if new <= share:
            break
        share = new
    return weighed.select("source", "n_rows", "source_size", F.least(
        F.col("_most").cast("double"), F.col("_weight") * F.lit(share)).alias("target"))


def pivotal(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``chances`` in order, pair by pair; at most one entry stays strictly between 0 and 1.

    What one document of a pair gives up in words, the other takes on, up or down at random with the
    odds that keep each document's expected copies.  So the pair's words stay as due.
    """
    out = chances.tolist()
    held = -1
    for i, (size, draw) in enumerate(zip(sizes.tolist(), draws.tolist(), strict=True)):
        b = out[i]
        if not 0 < b < 1:
            continue
        if size == 0:
            out[i] = float(draw < b)
        elif held < 0:
            held = i
        else:
            a, ratio = out[held], size / sizes[held]
            up, down = min(1 - a, b * ratio), min(a, (1 - b) * ratio)
            step = up if draw * (up + down) < down else -down
            pair = {held: a + step, i: b - step / ratio}
            held = -1
            for k, chance in pair.items():
                near = round(chance)
                out[k] = float(near) if abs(chance - near) < 1e-9 else chance
                if out[k] != near:
                    held = k
    return np.array(out)


def settle(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round the one fraction left at random and repay its error by turning over smaller documents."""
    out = chances.copy()
    for last in np.flatnonzero((chances > 0) & (chances < 1)):
        out[last] = float(draws[last] < chances[last])
        missing = (chances[last] - out[last]) * sizes[last]
        for i in np.flatnonzero(sizes):
            if i != last and sizes[i] <= abs(missing) and out[i] == (missing < 0):
                missing += sizes[i] if missing < 0 else -sizes[i]
                out[i] = 1 - out[i]
    return out


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "_draw"], ascending=[False, True], kind="stable", ignore_index=True)
    sizes, draws = rows["size"].to_numpy(), rows["_draw"].to_numpy()
    chances = pivotal(rows["_chance"].to_numpy(), sizes, draws)
    if rows["_blocks"].iloc[0] == 1:  # nothing is left to pair with
        chances = settle(chances, sizes, draws)
    return rows.assign(_chance=chances)


def copy_counts(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to MOST_COPIES) to rows with ``source`` and ``size``.

    ``identity`` names the columns that tell rows apart; rows equal in all of them are
    interchangeable.  ``rows`` should be narrow: it is shuffled by source.  A source of size 0
    has target 0 and takes no copies.
    """
    rows = cut_lineage(rows)
    targets = source_targets(rows)
    due = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    dealt = (rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_whole", F.floor(due)).withColumn("_chance", due - F.col("_whole"))
             .withColumn("_blocks", F.ceil(F.col("n_rows") / BLOCK_ROWS))
             .withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), *identity), F.col("_blocks")))
             .withColumn("_draw", F.pmod(F.xxhash64(F.lit("draw"), *identity), F.lit(1 << 52)) / F.lit(float(1 << 52)))
             .drop("_source", "n_rows"))
    most = targets.agg(F.max(F.ceil(F.col("n_rows") / BLOCK_ROWS))).first()[0] or 1
    done = None
    while True:
        dealt = dealt.groupBy("source", "_block").applyInPandas(_round_block, dealt.schema)
        if most > 1:
            dealt = cut_lineage(dealt)
        whole = dealt.where("_blocks = 1 or _chance = 0 or _chance = 1")
        done = whole if done is None else done.union(whole)
        if most == 1:
            break
        most = -(-most // FAN_IN)
        dealt = (dealt.where("_blocks > 1 and _chance > 0 and _chance < 1")
                 .withColumn("_blocks", F.ceil(F.col("_blocks") / FAN_IN))
                 .withColumn("_block", F.floor(F.col("_block") / FAN_IN)))
    return (done.withColumn("copies", (F.col("_whole") + F.col("_chance")).cast("int"))
            .drop("_whole", "_chance", "_blocks", "_block", "_draw"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns unchanged.

    Missing and empty texts have no words; they are taken as often as their source's documents on average.
    """
    order = Window.partitionBy("doc_id", "hash").orderBy("source")
    narrow = docs.select("doc_id", F.xxhash64("text").alias("hash"), "source", word_count(F.col("text")).alias("size"))
    counts = copy_counts(narrow.withColumn("nth", F.row_number().over(order)), ["doc_id", "hash", "nth"]).where("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("hash").alias("own_hash"), F.col("nth").alias("own_nth"), "copies")
    # All columns travel in one struct, whatever their names.
    rows = (docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("hash"), "source")
            .withColumn("nth", F.row_number().over(order)))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("own_hash")) & (F.col("nth") == F.col("own_nth"))
    return (rows.join(counts, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row.*"))
