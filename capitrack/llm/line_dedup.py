"""Repeated passages of lines, with DataFrame functions only.

A passage is a run of lines; blank lines belong to the line before them and are not compared.  Removed are,
but for their first occurrence:

* Every passage of PASSAGE_WORDS words or more that occurs again, wherever it stands.  All its lines are
  covered by the shortest runs of that many words that start or end at one of them, so these are compared.
* Shorter chunks of several lines.  A chunk ends where the rolling hash over a line and the one before is less
  than its neighbours', three lines on average; a line of PASSAGE_WORDS or more is a chunk of its own.

Only lines that occur again take part.  Their bytes are compared once; runs are then compared by all their lines' hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.session import cut_lineage

PASSAGE_WORDS = 50


def _words(line: Column) -> Column:
    return F.size(F.split(F.trim(line), r"\s+"))


def _is_long(line: Column) -> Column:
    """Whether a line has PASSAGE_WORDS words; one with fewer bytes than these need is not split."""
    return (F.octet_length(line) >= 2 * PASSAGE_WORDS - 1) & (_words(line) >= PASSAGE_WORDS)


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; they join to the text by newlines."""
    return F.split(F.coalesce(text, F.lit("")), r"\n(?=[^\S\n]*\S)")


def chunked_lines(text: Column) -> Column:
    """The lines of a text in order, as an array of (line, chunk): the size of the chunk that starts there, or 0."""
    def marked(lines: Column) -> Column:
        """Each line's rolling hash over it and the line before, and whether it is long."""
        return F.transform(lines, lambda line, i: F.struct(
            F.xxhash64(line, F.get(lines, i - 1)).alias("rolling"),
            _is_long(line).alias("long")))

    def cut(both: Column) -> Column:
        lines, marks = both["lines"], both["marks"]

        def ends(i):
            own, before, after = marks[i], F.get(marks, i - 1), F.get(marks, i + 1)
            least = (own["rolling"] < before["rolling"]) & (own["rolling"] < after["rolling"])
            return F.coalesce(after.isNull() | own["long"] | after["long"] | least, F.lit(False))

        def chunk(at, end, n):
            start = F.when(n > 0, F.get(at, n - 1) + 1).otherwise(0)
            return F.transform(F.slice(lines, start + 1, end - start + 1), lambda line, i: F.struct(
                line.alias("line"), F.when(i == 0, end - start + 1).otherwise(0).alias("chunk")))

        last = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), ends)
        return F.flatten(F.transform(F.array(last), lambda at: F.transform(at, lambda end, n: chunk(at, end, n)))[0])

    # Blank lines are left out of what is compared.
    bare = F.transform(text_lines(text), lambda line: F.substring_index(line, "\n", 1))
    split = F.transform(F.array(bare), lambda lines: F.struct(lines.alias("lines"), marked(lines).alias("marks")))
    return F.transform(split, cut)[0]


def _runs(lines: Column) -> Column:
    """What is compared of a text's repeated ``lines``, (at, words, hash, chunk) in order: an array of (at, hashes)."""
    def run(i, n):
        return F.struct(lines[i]["at"].alias("at"), F.transform(F.slice(lines, i + 1, n), lambda x: x["hash"]).alias("hashes"))

    def reach(some, step):
        """Number of lines, one next to the other, that hold PASSAGE_WORDS words; NULL if they end before."""
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"))
        return F.aggregate(some, start, lambda s, x: F.when(
            (s["words"] < PASSAGE_WORDS) & (x["at"] == some[0]["at"] + step * s["n"]),
            F.struct((s["words"] + x["words"]).alias("words"), (s["n"] + 1).alias("n"))).otherwise(s),
            lambda s: F.when(s["words"] >= PASSAGE_WORDS, s["n"]))

    def of(line, i):
        # Every line has a word, so no run is longer than PASSAGE_WORDS lines.
        after = F.slice(lines, i + 1, PASSAGE_WORDS)
        first = F.greatest(i - PASSAGE_WORDS + 1, F.lit(0))
        before = F.reverse(F.slice(lines, first + 1, i - first + 1))
        whole = (line["chunk"] > 1) & (F.get(lines, i + line["chunk"] - 1)["at"] == line["at"] + line["chunk"] - 1)
        forward = F.transform(F.array(reach(after, 1)), lambda n: coded(i, n))
        backward = F.transform(F.array(reach(before, -1)), lambda n: coded(i - n + 1, n))
        return F.concat(forward, backward, F.array(F.when(whole, coded(i, line["chunk"]))))

    def coded(i, n):
        """A run as one number: repeats of numbers are found by hashing, those of structs by comparing each with each."""
        return F.shiftleft(i.cast("long"), 31) + n

    runs = F.array_distinct(F.array_compact(F.flatten(F.transform(lines, of))))
    return F.transform(runs, lambda c: run(F.shiftright(c, 31).cast("int"), c.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_lines`` and ``n_removed`` lines for every row of ``docs``.

    The first occurrence, by ``doc_id`` and place, stays; one that overlaps it does not count as another.
    So the first occurrence of every line stays.  Lines whose hash stands for different bytes stay too.
    Missing texts count as empty; repeated rows are treated alike.
    """
    each = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(chunked_lines(F.col("text"))).alias("at", "l"))
            .select("doc_id", "text_hash", "at", "l.line", "l.chunk", F.xxhash64("l.line").alias("hash"))
            .where(F.col("line").rlike(r"\S")))
    # Grouping by the line itself compares bytes; a hash that stands for two lines is left alone.
    exact = each.groupBy("hash", "line").agg(F.count(F.lit(1)).alias("n"))
    repeated = (exact.groupBy("hash").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"),
                                          F.max(F.when(F.col("n") > 1, _words(F.col("line")))).alias("words"))
                .where("texts = 1 and n > 1").select("hash", "words"))
    lines = (each.select("doc_id", "text_hash", "at", "chunk", "hash").join(repeated, "hash").groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_set(F.struct("at", "words", "hash", "chunk"))).alias("lines")))
    runs = cut_lineage(lines.select("doc_id", "text_hash", F.explode(_runs(F.col("lines"))).alias("run"))
                       .select("run.hashes", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash",
                                                      "run.at").alias("place")))
    firsts = (runs.groupBy("hashes").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
              .where("n > 1").select("hashes", "first"))
    end = F.col("place.at") + F.size("hashes") - 1
    apart = (~F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("place.text_hash") != F.col("first.text_hash"))
             | (F.col("place.at") >= F.col("first.at") + F.size("hashes")))
    later = runs.join(firsts, "hashes").where(apart).select(
        F.col("place.doc_id").alias("_id"), F.col("place.text_hash").alias("_hash"), F.explode(F.sequence("place.at", end)).alias("at"))
    removed = cut_lineage(later.groupBy("_id", "_hash").agg(F.sort_array(F.collect_set("at")).alias("removed")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text")).join(removed, same, "left")

    def count(text: Column) -> Column:
        return F.size(F.split(text, "\n"))

    def without(lines: Column) -> Column:
        """The lines between those removed, and the number of those removed with their blank lines."""
        stops = F.concat("removed", F.array(F.size(lines)))
        kept = F.transform(F.array(stops), lambda ends: F.flatten(F.transform(ends, lambda end, i: F.slice(
            lines, F.coalesce(F.get(ends, i - 1), F.lit(-1)) + 2, end - F.coalesce(F.get(ends, i - 1), F.lit(-1)) - 1))))[0]
        gone = F.array_join(F.transform("removed", lambda i: lines[i]), "\n")
        return F.struct(F.array_join(kept, "\n").alias("text"), count(gone).alias("n_removed"))

    whole = F.struct("text", F.lit(0).alias("n_removed"))
    cleaned = F.when(F.col("removed").isNull(), whole).otherwise(F.transform(F.array(text_lines(F.col("text"))), without)[0])
    return (texts.select("doc_id", count(F.col("text")).alias("n_lines"), cleaned.alias("c"))
            .select("doc_id", "c.text", "n_lines", "c.n_removed"))
