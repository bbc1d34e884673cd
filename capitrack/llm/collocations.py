"""Phrases of two and three words that occur together more often than their parts, per language.

Every task counts the word sequences of its texts and writes the counts as weighted acyclic automata: from the
root an arc per first word, from there one per second word, and then a state whose arcs carry the third words and
how often each followed.  Sequences come sorted, so states are built one after another, and equal states are
kept once.  The automata are cut by ranges of a hash of their first two words; a word that begins very many
phrases is so spread over all ranges.  One task unites the automata of a range and adds their weights.

A phrase's parts are at least as frequent as the phrase, so after the union only frequent paths matter.
Composing them with each other by their shared words gives the counts of all parts.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.llm.shingles import U64, mix, text_slices, word_hashes
from capitrack.session import cut_lineage

BREAKS = tuple(b".,;:!?\n\v\f\r")  # no phrase goes beyond these
SEPARATORS = (*BREAKS, *b" \t")
RANGE_BYTES = 4 << 20  # text whose phrases one range holds: about 600,000 words; Spark and Python each hold a range whole, several times over
SHARD_WORDS = 1_000_000  # of one automaton; fewer than 2**21, so that three word numbers fit one sort key
LAST = (1 << 21) - 1  # the last word number in a sort key
PART_PAIRS = 500_000  # united at a time
NO_LANGUAGE = "und"
ARCS = {"first": U64, "seconds": np.uint32, "second": U64, "state": np.uint32, "thirds": np.uint32, "third": U64, "weight": np.uint32}
WORDS = {"label": U64, "uses": np.uint32}
DEALT = ", ".join(["bucket long", *[f"{c} binary" for c in (*ARCS, *WORDS)], "words array<string>", "langs array<string>"])
# ``length`` words by their labels; 0: the number of all words of a language.
COUNTED = "length int, a long, b long, c long, n long, lang string, word string"


def _table(*codes: int) -> np.ndarray:
    """Which bytes are among ``codes``."""
    held = np.zeros(256, bool)
    held[list(codes)] = True
    return held


_BREAK, _SEPARATOR = _table(*BREAKS), _table(*SEPARATORS)


class Shard:
    """Words of some texts: labels (which tell languages apart), whether the next word continues the phrase, spellings."""

    def __init__(self):
        self.labels, self.joined, self.known, self.uses, self.words, self.langs = [], [], [], [], [], []
        self.size = 0

    def add(self, data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, langs: pa.Array) -> None:
        """Add consecutive texts, with a code and a name of each one's language."""
        hashes, bounds = word_hashes(data, offsets, SEPARATORS)
        if not len(hashes):
            return
        inside = np.append(~_SEPARATOR[data], False)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[:-1] & (np.concatenate(([True], ~inside[:-2])) | edge[:-1]))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:])) + 1
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        labels = mix(hashes + codes[owner]) | U64(1)  # 0 stands for no word
        piece = np.cumsum(_BREAK[data])[starts]
        joined = np.append((piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]), False)
        known, first, uses = np.unique(labels, return_index=True, return_counts=True)
        order = np.argsort(first)
        first = first[order]
        spans = np.append(np.column_stack([starts[first], ends[first]]).ravel(), ends[first[-1]])
        texts = pa.LargeStringArray.from_buffers(2 * len(first), pa.py_buffer(spans.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        self.words.append(pc.ascii_lower(texts.take(pa.array(np.arange(len(first)) * 2))))
        self.langs.append(langs.take(pa.array(owner[first])))
        self.known.append(known[order])
        self.uses.append(uses[order])
        self.labels.append(labels)
        self.joined.append(joined)
        self.size += len(labels)

    def dictionary(self) -> tuple:
        """Label, uses, word and language of every distinct word."""
        known, first, inverse = np.unique(np.concatenate(self.known), return_index=True, return_inverse=True)
        uses = np.bincount(inverse, np.concatenate(self.uses)).astype(np.uint32)
        pick = pa.array(first)
        return known, uses, pa.concat_arrays(self.words).take(pick), pa.concat_arrays(self.langs).take(pick)

    def sequences(self, buckets: int):
        """Yield the _sequences of up to SHARD_WORDS words at a time."""
        labels, joined = np.concatenate(self.labels), np.concatenate(self.joined)
        self.labels, self.joined = [], []
        for a in range(0, len(labels), SHARD_WORDS):
            yield _sequences(labels[a:a + SHARD_WORDS + 2], joined[a:a + SHARD_WORDS + 1], min(SHARD_WORDS, len(labels) - a), buckets)


def _sequences(labels: np.ndarray, joined: np.ndarray, n: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Distinct sequences that begin at the first ``n`` labels, as numbers of words in one key, with counts, known labels and ranges.

    They are sorted by range, then by first, second and third word.
    """
    known, number = np.unique(labels, return_inverse=True)
    known, number = np.concatenate((np.zeros(1, U64), known)), number + 1  # 0 stands for no word
    at = np.flatnonzero(joined[:n])
    keys = number[at] << 42 | number[at + 1] << 21
    longer = np.flatnonzero(np.append(joined, False)[at + 1])
    keys[longer] |= number[at[longer] + 2]
    del number, at, longer
    keys, counts = np.unique(keys, return_counts=True)
    counts = counts.astype(np.uint32)
    bucket = _bucket(known[keys >> 42] + mix(known[keys >> 21 & LAST]), buckets).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return keys[order], counts[order], known, bucket[order]


def _bucket(labels: np.ndarray, buckets: int) -> np.ndarray:
    """Number of the range, of ``buckets`` equal ones, that holds each label's hash."""
    return ((mix(labels) >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _merged(bucket: np.ndarray, starts: np.ndarray, lengths: np.ndarray, third: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For every state the first one of its bucket with the same arcs: states are told apart by a hash, then arc by arc."""
    hashes = np.add.reduceat(mix(third + mix(weight.astype(U64))), starts) + mix(bucket.astype(U64))
    _, first, state = np.unique(hashes, return_index=True, return_inverse=True)
    twin = first[state]
    same = (lengths == lengths[twin]).all() and (bucket == bucket[twin]).all()
    if same:
        place = _spread(starts[twin], lengths)
        same = (third == third[place]).all() and (weight == weight[place]).all()
    return twin if same else np.arange(len(starts))


def _automata(keys, weight, known, bucket) -> tuple[np.ndarray, dict]:
    """Automata of _sequences, one per range: the ranges held, and the ARCS as (values, range of each)."""
    pairs = _changes(keys >> 21)
    thirds = np.diff(np.append(pairs, len(keys)))
    third, of_pairs = known[keys & LAST], bucket[pairs]
    first, second = known[keys[pairs] >> 42], known[keys[pairs] >> 21 & LAST]
    twin = _merged(of_pairs, pairs, thirds, third, weight)
    kept = np.flatnonzero(twin == np.arange(len(twin)))
    of_kept = of_pairs[kept]
    number = np.searchsorted(kept, twin)
    number -= np.searchsorted(of_kept, of_pairs)  # states are numbered within their range
    arcs = _spread(pairs[kept], thirds[kept])
    firsts = _changes(of_pairs, first)
    seconds = np.diff(np.append(firsts, len(pairs)))
    return np.unique(of_pairs).astype(np.int64), {
        "first": (first[firsts], of_pairs[firsts]), "seconds": (seconds, of_pairs[firsts]),
        "second": (second, of_pairs), "state": (number, of_pairs), "thirds": (thirds[kept], of_kept),
        "third": (third[arcs], bucket[arcs]), "weight": (weight[arcs], bucket[arcs])}


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` cut at ``bounds`` into one binary value each."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _row_per_range(held: np.ndarray, columns: dict, words=None, langs=None) -> pa.RecordBatch:
    """One row per range in ``held`` with its share of all columns; absent ones are empty."""
    out = [pa.array(held)]
    for name, kind in (ARCS | WORDS).items():
        values, owner = columns.get(name, (np.zeros(0, kind), np.zeros(0, np.int64)))
        out.append(_binary(values.astype(kind), np.append(np.searchsorted(owner, held), len(values))))
    bounds = np.append(np.searchsorted(columns["label"][1], held), len(words)) if words is not None else np.zeros(len(held) + 1)
    none = pa.array([], pa.string())
    out += [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), none if texts is None else texts.cast(pa.string()))
            for texts in (words, langs)]
    return pa.RecordBatch.from_arrays(out, ["bucket", *ARCS, *WORDS, "words", "langs"])


def _write(shard: Shard, buckets: int):
    for sequences in shard.sequences(buckets):
        if len(sequences[0]):
            yield _row_per_range(*_automata(*sequences))
    label, uses, words, langs = shard.dictionary()
    bucket = _bucket(label, buckets)
    order = np.argsort(bucket, kind="stable")
    held = bucket[order]
    yield _row_per_range(np.unique(held), {"label": (label[order], held), "uses": (uses[order], held)},
                         words.take(pa.array(order)), langs.take(pa.array(order)))


def _count(buckets: int):
    """Arrow function from (text, lang) batches to packed automata and dictionaries, one row per range."""
    def count(batches):
        shard = Shard()
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1)
            names = langs.dictionary_encode()
            codes = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little")
                              for n in names.dictionary.to_pylist()], U64)[names.indices.to_numpy()]
            for first, data, offsets in text_slices(texts):
                last = first + len(offsets) - 1
                shard.add(data, offsets, codes[first:last], langs.slice(first, last - first))
                if shard.size >= SHARD_WORDS * 3 // 4:
                    yield from _write(shard, buckets)
                    shard = Shard()
        if shard.size:
            yield from _write(shard, buckets)
    return count


def _frequent(keys: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of ``weights`` by key: a row and the sum of each key that reaches ``least``, and which rows belong to one."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.zeros(len(first), np.int64)
    np.add.at(sums, inverse, weights.astype(np.int64))
    enough = sums >= least
    return first[enough], sums[enough], enough[inverse]


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The numbers of all binary values one after another, copied once."""
    parts = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
        if len(bounds) and bounds[-1] > bounds[0]:
            parts.append(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]])
    return np.concatenate(parts or [np.zeros(0, np.uint8)]).view(kind)


def _unite(least: int):
    """Arrow function that unites one range's automata and dictionaries; returns what occurs ``least`` times, as COUNTED."""
    def unite(rows: pa.Table) -> pa.Table:
        # What is as long as the range's phrases fills the memory, so each such array is made once and kept narrow.
        col = {name: _joined(rows[name], kind) for name, kind in WORDS.items()}
        out = []

        def found(length, labels, n, lang=None, word=None):
            size = len(n)
            labels = [*labels, *[np.zeros(size, U64)] * (3 - len(labels))]
            none = pa.nulls(size, pa.string())
            out.append(pa.table([pa.array(np.full(size, length, np.int32)), *[pa.array(c.view(np.int64)) for c in labels],
                                 pa.array(n.astype(np.int64)), lang if lang is not None else none, word if word is not None else none],
                                ["length", "a", "b", "c", "n", "lang", "word"]))

        words, langs = (pa.concat_arrays([a.flatten() for a in rows[c].chunks]) for c in ("words", "langs"))
        names = langs.dictionary_encode()
        totals = np.zeros(len(names.dictionary), np.int64)
        np.add.at(totals, names.indices.to_numpy(), col["uses"].astype(np.int64))
        found(0, [], totals, names.dictionary)
        at, n, _ = _frequent(col["label"], col["uses"], least)
        found(1, [col["label"][at]], n, langs.take(pa.array(at)), words.take(pa.array(at)))
        del words, langs, names

        col = {name: _joined(rows[name], kind) for name, kind in ARCS.items()}
        a, b, lengths = np.repeat(col["first"], col["seconds"]), col["second"], col["thirds"]
        # States are numbered within each automaton.
        sizes, pairs = (pc.binary_length(rows[c]).to_numpy() // np.dtype(ARCS[c]).itemsize for c in ("thirds", "second"))
        state = np.repeat((np.cumsum(sizes) - sizes).astype(np.uint32), pairs)
        state += col.pop("state")
        if len(b):
            starts = np.cumsum(lengths, dtype=np.int64) - lengths
            uses = np.add.reduceat(col["weight"], starts, dtype=np.int64)
            parts = 1 + len(b) // PART_PAIRS
            part = np.concatenate([(mix(mix(a[i:i + PART_PAIRS]) + b[i:i + PART_PAIRS]) % U64(parts)).astype(np.uint32)
                                   for i in range(0, len(b), PART_PAIRS)])
            for p in range(parts):
                own = np.flatnonzero(part == p)
                at, n, member = _frequent(mix(a[own]) + b[own], uses[state[own]], least)
                found(2, [a[own[at]], b[own[at]]], n)
                own = own[member]
                own_lengths = lengths[state[own]].astype(np.int64)
                arcs, pair = _spread(starts[state[own]], own_lengths), np.repeat(own, own_lengths)
                pair, arcs = (c[col["third"][arcs] != 0] for c in (pair, arcs))
                third = col["third"][arcs]
                at, n, _ = _frequent(mix(mix(a[pair]) + b[pair]) + third, col["weight"][arcs], least)
                found(3, [a[pair[at]], b[pair[at]], third[at]], n)
        return pa.concat_tables(out)
    return unite


def _score(l: Column, r: Column) -> Column:
    """Millionths of a * a / (l * r), rounded down; exact up to counts of 15 digits."""
    a, l, r = (c.cast("decimal(15,0)") for c in (F.col("n"), l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of phrases of two or three words.

    ``a`` counts the phrase (``least`` at least), ``l`` and ``r`` its two parts at the cut with the lowest score, the
    earlier cut if both score alike, and ``n`` all words of the language.  A phrase of which ``absorbed`` percent or more
    stand in one longer phrase is left out.  A-Z are read as a-z.  Missing and empty texts have no words, a missing
    language is ``und``, repeated rows count each time, and texts of any length are read whole.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    counted = cut_lineage(texts.mapInArrow(_count(buckets), DEALT).groupBy("bucket").applyInArrow(_unite(least), COUNTED))
    totals = counted.where("length = 0").groupBy(F.col("lang").alias("lang")).agg(F.sum("n").alias("total"))
    words, pairs, triples = (counted.where(F.col("length") == k) for k in (1, 2, 3))

    def word(label: str) -> DataFrame:
        return words.select(F.col("a").alias(label), F.col("n").alias(f"n_{label}"), F.col("word").alias(f"word_{label}"),
                            *(["lang"] if label == "a" else []))

    def part(x: str, y: str) -> DataFrame:
        return pairs.select(F.col("a").alias(x), F.col("b").alias(y), F.col("n").alias(f"n_{x}{y}"))

    longer = (triples.select("a", "b", "n").union(triples.select("b", "c", "n"))
              .groupBy("a", "b").agg(F.max("n").alias("longer")))
    two = (pairs.select("a", "b", "n").join(longer, ["a", "b"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("n")))
           .join(word("a"), "a").join(word("b"), "b")
           .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", F.col("n_a").alias("l"), F.col("n_b").alias("r"))
           .withColumn("score", _score(F.col("l"), F.col("r"))))
    cuts = [F.struct(_score(F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate([("n_a", "n_bc"), ("n_ab", "n_c")], 1)]
    three = (triples.select("a", "b", "c", "n").join(part("a", "b"), ["a", "b"]).join(part("b", "c"), ["b", "c"])
             .join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
             .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n", F.least(*cuts).alias("cut"))
             .select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score"))
    return (two.union(three).withColumnRenamed("n", "a").join(totals, "lang")
            .select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
