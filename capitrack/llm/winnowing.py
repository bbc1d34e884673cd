"""Document fingerprints by winnowing, with DataFrame functions only.

Every run of GRAM bytes of a text is hashed; of every WINDOW consecutive hashes the least is chosen, the
rightmost if several are, and kept with its position.  Two texts that share GRAM + WINDOW - 1 bytes
therefore share a hash, wherever the passage stands.  A shorter text is one run or one window.
Positions are exact for texts of up to 256 MB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capitrack.session import cut_lineage

GRAM, WINDOW = 8, 16  # the window is a power of four
# A chosen hash is one number: 35 bits of hash above 28 bits that fall as the position rises, so that the
# least number is the least hash and, among equals, the rightmost.
POSITION_BITS = 28
POSITIONS = (1 << POSITION_BITS) - 1
HASH_MASK = (1 << 63) - 1 - POSITIONS
RANGE_BYTES = 8 << 20  # hashing these takes seconds
MOST_RANGES = 1_000_000  # their first ids are sent to all executors; above 8 TB of text, ranges get longer


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` reads it for every element."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """The chosen hashes of a text in order of position, as numbers; a missing text counts as empty."""
    def grams(data: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.octet_length(data) - GRAM + 1, F.lit(1)))
        return F.transform(places, lambda i: F.xxhash64(F.substring(data, i, F.lit(GRAM))).bitwiseAND(F.lit(HASH_MASK))
                           .bitwiseOR(F.lit(POSITIONS) - i))

    def widened(span: int):
        """From the least of every ``span`` hashes in a row to that of every 4 * ``span``, or of all that follow."""
        return lambda least: F.transform(least, lambda own, i: F.least(
            own, *[F.get(least, i + k * span) for k in (1, 2, 3)]))

    least = _let(F.coalesce(text, F.lit("")).cast("binary"), grams)
    span = 1
    while span < WINDOW:
        least = _let(least, widened(span))
        span *= 4
    return F.array_distinct(_let(least, lambda all_: F.slice(
        all_, F.lit(1), F.greatest(F.size(all_) - WINDOW + 1, F.lit(1)))))


def positions(prints: Column) -> Column:
    """Where each chosen hash of a fingerprint stands: the byte its run begins at, from 0."""
    return F.transform(prints, lambda v: POSITIONS - v.bitwiseAND(F.lit(POSITIONS)) - 1)


def hashes(prints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(prints, lambda v: F.shiftright(v, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two hash sets, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def digest(prints: Column) -> Column:
    """A short text that is equal for equal fingerprints."""
    return F.lower(F.lpad(F.hex(F.xxhash64(prints)), 16, "0"))


def _range_firsts(docs: DataFrame) -> tuple[int, Column]:
    """Number of ranges of ids, and the least (``doc_id``, ``text_hash``) of each in order, as a constant array."""
    ids = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size")))
    size = ids.agg(F.sum("size")).first()[0] or 0
    dealt = ids.repartitionByRange(min(MOST_RANGES, 1 + size // RANGE_BYTES), "doc_id", "text_hash")
    firsts = (dealt.groupBy(F.spark_partition_id().alias("range")).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
              .orderBy("first").select(F.to_json("first")).collect())
    kind = ids.select(F.array(F.struct("doc_id", "text_hash"))).schema[0].dataType
    return len(firsts), F.from_json(F.lit(f"[{','.join(r[0] for r in firsts)}]"), kind)


def _last_up_to(firsts: Column, n: int, value: Column) -> Column:
    """Place of the last of ``n`` ascending ``firsts`` that is not above ``value``, by halving."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(firsts, at + step) <= value, at + step).otherwise(at))


def with_next_row(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its fingerprint ``prints``, and ``next_text`` and ``next_prints`` of the next id.

    The last row is followed by the first.  Ids may be of any type that can be ordered.  Rows without id
    come first, and rows of one id are ordered by a hash of their text; missing texts count as empty.
    Rows are dealt by ranges of ids, so texts are shuffled once; each range also gets a copy of the row
    that follows it.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, firsts = _range_firsts(texts)
    if n == 0:
        return texts.withColumns({"prints": fingerprint(F.col("text")), "next_text": F.col("text"),
                                  "next_prints": fingerprint(F.col("text"))})
    order = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    ranged = texts.withColumn("order", order).withColumn("range", _last_up_to(firsts, n, F.col("order")))
    after = docs.sparkSession.range(1).select(F.posexplode(firsts).alias("at", "first")).select(
        F.pmod(F.col("at") - 1, F.lit(n)).alias("before"), F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    same = F.col("order.doc_id").eqNullSafe(F.col("id")) & (F.col("order.text_hash") == F.col("hash"))
    copies = (ranged.join(F.broadcast(after), same).dropDuplicates(["before"])
              .select("doc_id", "text", "order", F.col("before").alias("range"), F.lit(True).alias("copy")))
    follow = Window.partitionBy("range").orderBy("copy", "order")
    # As many tasks as ranges, so that none grows with the table.
    return (ranged.withColumn("copy", F.lit(False)).union(copies).repartition(n, "range")
            .withColumn("prints", fingerprint(F.col("text")))
            .select("doc_id", "text", "prints", "copy", F.lead("text").over(follow).alias("next_text"),
                    F.lead("prints").over(follow).alias("next_prints"))
            .where(~F.col("copy")).drop("copy"))
