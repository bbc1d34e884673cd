"""Repeated passages: every word run of WINDOW words that an earlier document already has is cut out.

The corpus is read as a De Bruijn graph.  A window of WINDOW words is an edge from its first words to its
last ones, so the windows of a text are a path, and text that documents share is a path they share.

1. Tasks hash the windows of whole texts.  Neighbouring windows mostly hold the same least gram of
   GRAM words, which decides the bucket they are dealt to: a stretch of the path stays together, and equal
   windows meet wherever they stand.  What a task can settle among its own documents it settles first, so a
   passage that very many documents share reaches its bucket once per batch and not once per document.
2. A bucket finds the edges of several documents and the earliest document of each, and returns
   the stretches in which a later document follows an earlier one without a branch.
3. A join of stretches that begin where another ends gives whole paths across buckets.
4. Hashes only propose.  A digest of the words at a path's source coordinates is fetched and compared with that of
   the later document's words, and only equal words are cut.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegralType, LongType, StringType, StructType

from capitrack.llm.shingles import U64, mix, text_slices, word_hashes
from capitrack.operators.windows import number_rows_spread
from capitrack.session import cut_lineage

WINDOW = 13
GRAM = 5
BUCKET_BYTES = 24 << 20  # text whose windows meet in one bucket: about 4 million
PART_WINDOWS = 1_000_000  # unpacked at a time: about 100 MB
DEALT = {"doc": np.int64, "at": np.uint32, "windows": np.uint32, "gram": U64, "edges": np.uint32}
STRETCH = {"later": np.int64, "later_at": np.uint32, "length": np.uint32, "source": np.int64, "source_at": np.uint32}


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    weights = mix(np.arange(1, width + 1, dtype=U64)) | U64(1)
    total = np.zeros(max(0, len(hashes) - width + 1), U64)
    for i in range(width):
        total += hashes[i:i + len(total)] * weights[i]
    return mix(total)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _windows(ids: np.ndarray, texts: pa.Array):
    """Yield document, position, hash and least gram of windows, about PART_WINDOWS at a time."""
    parts, size = [], 0
    for first, data, offsets in text_slices(texts):
        hashes, bounds = word_hashes(data, offsets, fold_case=False)
        if len(hashes) < WINDOW:
            continue
        edges, grams = _rolled(hashes, WINDOW), _least_of(_rolled(hashes, GRAM), WINDOW - GRAM + 1)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = np.flatnonzero(owner[:len(edges)] == owner[WINDOW - 1:])
        owner = owner[whole]
        parts.append((ids[first + owner], (whole - bounds[owner]).astype(np.uint32), edges[whole], grams[whole]))
        size += len(whole)
        if size >= PART_WINDOWS:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))
            parts, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _earliest(doc: np.ndarray, at: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the least document with an equal one, and the first position there."""
    ids, rank = np.unique(doc, return_inverse=True)
    order = np.argsort(edges)
    ranked = edges[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    place = (rank.astype(np.int64) << 32 | at)[order]
    least = np.empty(len(doc), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(place, starts), np.diff(np.append(starts, len(doc))))
    return ids[least >> 32], (least & 0xFFFFFFFF).astype(np.uint32)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row does not continue the one before: all columns equal."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _stretches(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that follow the same source step by step; columns of STRETCH."""
    if not len(doc):
        return tuple(np.zeros(0, t) for t in STRETCH.values())
    step = np.arange(len(doc))
    starts = _starts(doc, source, at - step, source_at - step)
    return doc[starts], at[starts], np.diff(np.append(starts, len(doc))), source[starts], source_at[starts]


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` cut at ``bounds`` into one binary value each."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _packed(doc: np.ndarray, at: np.ndarray, edges: np.ndarray, grams: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with its share of the windows, and the stretches that these documents settle themselves."""
    source, source_at = _earliest(doc, at, edges)
    later = source < doc
    settled = _stretches(*(c[later] for c in (doc, at, source, source_at)))
    doc, at, edges, grams = (c[~later] for c in (doc, at, edges, grams))
    starts = _starts(doc, grams, at - np.arange(len(at)))
    windows = np.diff(np.append(starts, len(doc)))
    bucket = ((mix(grams[starts]) >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    held, firsts = np.unique(bucket[order], return_index=True)
    runs = np.append(firsts, len(order))
    picked, lengths = starts[order], windows[order]
    places = _spread(picked, lengths)
    columns = [pa.array(held)]
    for name, values in zip(DEALT, (doc[picked], at[picked], lengths, grams[picked], edges[places]), strict=True):
        bounds = np.concatenate(([0], np.cumsum(lengths)))[runs] if name == "edges" else runs
        columns.append(_binary(values.astype(DEALT[name]), bounds))
    first_only = np.where(np.arange(len(held) + 1) > 0, len(settled[0]), 0)
    columns += [_binary(v.astype(t), first_only) for v, t in zip(settled, STRETCH.values(), strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", *DEALT, *STRETCH])


def _deal(buckets: int):
    """Arrow function from (id, text) batches to packed windows by bucket."""
    def deal(batches):
        for batch in batches:
            for windows in _windows(batch.column(0).to_numpy(), batch.column(1)):
                yield _packed(*windows, buckets)
    return deal


def _meet(rows: pa.Table) -> pa.Table:
    """All stretches of one bucket in which a later document repeats an earlier one."""
    def unpacked(types):
        return [np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in types.items()]

    doc, at, windows, gram, edges = unpacked(DEALT)
    found = [unpacked(STRETCH)]
    begins = np.cumsum(windows, dtype=np.int64) - windows
    # Equal windows have equal grams, so a bucket can be unpacked one part of its grams after another.
    parts = 1 + len(edges) // PART_WINDOWS
    part = mix(gram) % U64(parts)
    for p in range(parts):
        runs = np.flatnonzero(part == U64(p))
        if not len(runs):
            continue
        lengths = windows[runs]
        own_doc, own_at = np.repeat(doc[runs], lengths), _spread(at[runs], lengths).astype(np.uint32)
        own_edges = mix(np.repeat(gram[runs], lengths) + edges[_spread(begins[runs], lengths)])
        source, source_at = _earliest(own_doc, own_at, own_edges)
        later = source < own_doc
        found.append(_stretches(*(c[later] for c in (own_doc, own_at, source, source_at))))
    return pa.table([np.concatenate(column).astype(np.int64) for column in zip(*found, strict=True)], list(STRETCH))


def _paths(stretches: DataFrame) -> DataFrame:
    """Stretches joined where one begins at the other's end, in the later document and in the source alike."""
    # With the distance as a column, the window and the grouping below are dealt out once.
    lines = stretches.select("later", "source", (F.col("later_at") - F.col("source_at")).alias("ahead"), "later_at", "length")
    line = Window.partitionBy("later", "source", "ahead").orderBy("later_at")
    ends = F.lag(F.col("later_at") + F.col("length")).over(line)
    begins = lines.withColumn("begins", F.coalesce(ends != F.col("later_at"), F.lit(True)).cast("int"))
    return (begins.withColumn("path", F.sum("begins").over(line)).groupBy("later", "source", "ahead", "path")
            .agg(F.min("later_at").alias("later_at"), (F.sum("length") + WINDOW - 1).alias("words"))
            .select("later", "later_at", "source", (F.col("later_at") - F.col("ahead")).alias("source_at"), "words"))


def _digest(words: list[bytes]) -> bytes:
    """Tells passages apart: words hold no spaces."""
    return sha256(b" ".join(words)).digest()


@F.pandas_udf(ArrayType(BinaryType()))
def _digests(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """A digest of every (source_at, words) span of a text."""
    def cut(text, wanted):
        words = (text or "").encode().split()  # rows may share an id, and only one of them have a text
        return [_digest(words[s["source_at"]:s["source_at"] + s["words"]]) for s in wanted]
    return pd.Series([cut(t, w) for t, w in zip(texts, spans, strict=True)])


@F.pandas_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType()))
def _without(texts: pd.Series, copies: pd.Series) -> pd.DataFrame:
    """A text without those passages of ``copies`` (later_at, words, digest) that do stand there."""
    out = []
    for text, spans in zip(texts, copies, strict=True):
        words = (text or "").encode().split()  # at ASCII white space alone
        total, gone = len(words), np.zeros(len(words), bool)
        for s in spans if spans is not None else ():
            a, b = s["later_at"], s["later_at"] + s["words"]
            if _digest(words[a:b]) == s["digest"]:
                gone[a:b] = True
        if gone.any():
            words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        out.append((total, total - len(words), b" ".join(words).decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])


def _numbers(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``row`` (all columns) and ``text``, and what numbers the rows in the order of ``doc_id``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return rows, F.col("row.doc_id").cast("long")
    ids = docs.where("doc_id is not null").select(F.lit(0).alias("all"), F.col("doc_id").alias("known")).distinct()
    ranked = cut_lineage(number_rows_spread(ids, ["all"], [F.col("known")], "rank"))
    return rows.join(ranked, F.col("row.doc_id") == F.col("known"), "left").select("row", "text", "rank"), F.col("rank")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs`` as a struct), ``n_words``, ``n_removed`` and ``kept``, the remaining words.

    A word goes if it lies in WINDOW words in a row that also stand in a document with a smaller
    ``doc_id``, whatever is cut there.  Words are separated by ASCII white space and joined by single spaces.  Texts
    of any length are read whole; missing, empty and short ones lose nothing.  Rows without ``doc_id`` lose and
    take nothing, and rows that share an id do not count as earlier than each other.
    """
    rows, number = _numbers(docs)
    texts = rows.where(number.isNotNull() & F.col("text").isNotNull()).select(number.alias("id"), "text")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    dealt = texts.mapInArrow(_deal(buckets), ", ".join(f"{c} {'long' if c == 'bucket' else 'binary'}" for c in ["bucket", *DEALT, *STRETCH]))
    stretches = dealt.groupBy("bucket").applyInArrow(_meet, ", ".join(f"{c} long" for c in STRETCH))
    paths = cut_lineage(_paths(stretches))
    # Sources and later documents are looked up among the same rows by the same number: Spark deals the texts out once for both.
    known = rows.where(number.isNotNull())
    # A passage that many documents repeat is digested once.
    spans = paths.select("source", "source_at", "words").distinct().groupBy("source").agg(
        F.collect_list(F.struct("source_at", "words")).alias("spans"))
    fetched = (known.join(spans, number == F.col("source"))
               .select("source", F.explode(F.arrays_zip("spans", _digests("text", "spans").alias("digest"))).alias("s"))
               .select("source", "s.spans.*", "s.digest").distinct())
    copies = (paths.join(fetched, ["source", "source_at", "words"]).groupBy("later")
              .agg(F.collect_list(F.struct("later_at", "words", "digest")).alias("copies")))
    found = known.join(copies, number == F.col("later"), "left").select("row", "text", "copies")
    unknown = rows.where(number.isNull()).select("row", "text", F.lit(None).cast(copies.schema["copies"].dataType).alias("copies"))
    return found.union(unknown).select("row", _without("text", "copies").alias("left")).select("row", "left.*")
