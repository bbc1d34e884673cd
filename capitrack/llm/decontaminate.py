"""Benchmark passages inside documents, found by one Aho-Corasick automaton.

Texts are read as words: longest runs of characters other than ASCII signs, with A-Z lowered.
Every ``window`` consecutive words of a benchmark item are a passage; an item with fewer words is
one passage.  The automaton runs over words, not characters: each word of the benchmark stands for
two symbols and all other words for a separator, so no match can begin inside a word.

Every passage of ``window`` words holds one whole block of half as many words, if each item is cut
into such blocks from its start.  So the blocks and the short items are the automaton's patterns,
about two states per word of the benchmark.  A document is scanned once; the passages around a block
found are compared word by word, and the words hit are mapped back to positions of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import repeat
from math import isqrt

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capitrack.session import cut_lineage

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# An automaton holds the items of at most this many bytes of text, which take about 400 MB; a
# larger benchmark is searched in several parts, one after the other.
PART_BYTES = 20_000_000
OTHER = "\0\0"
RESULT = ("struct<n_words: long, n_hit: long, words: array<struct<first: long, last: long>>, "
          "spans: array<struct<start: long, end: long>>, items: array<string>>")


def lowered(text: str) -> str:
    """A-Z in lower case and all else as it is, so that positions stay."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class Patterns:
    """The passages of some benchmark items: an automaton that finds candidates, and the words to compare."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window, self.block = window, (window + 1) // 2
        numbers: dict[str, str] = {}  # one string for all occurrences of a word
        split = [(item_id, [numbers.setdefault(w, w) for w in WORD.findall(lowered(text))]) for item_id, text in items]
        # A word's two symbols come from two alphabets of equal size, since a state's successors are searched in turn.
        base = isqrt(len(numbers)) + 1
        self.symbols = {w: chr(1 + n // base) + chr(1 + base + n % base) for n, w in enumerate(numbers)}
        self.short: dict[tuple[str, ...], set[str]] = {}
        self.words: list[str] = []  # of all longer items, one after the other
        self.item_ids, self.item_starts = [], []
        self.known: dict[tuple[str, ...], frozenset[str]] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        keys, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item_id, words in split:
            if 0 < len(words) < window:
                self.short.setdefault(tuple(words), set()).update([item_id] if item_id is not None else [])
                self.automaton.add_word(self.coded(words))
            elif words:
                n = len(words) - window + 1
                keys.append(np.fromiter((hash(tuple(words[i:i + window])) for i in range(n)), np.int64, n))
                places.append(np.arange(n) + len(self.words))
                self.item_ids.append(item_id)
                self.item_starts.append(len(self.words))
                self.words += words
                for i in range(0, len(words) - self.block + 1, self.block):
                    self.automaton.add_word(self.coded(words[i:i + self.block]))
        if len(self.automaton):
            self.automaton.make_automaton()
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places[order]

    def coded(self, words: list[str]) -> str:
        """Two symbols for each word."""
        return "".join(map(self.symbols.get, words, repeat(OTHER)))

    def owners(self, passage: tuple[str, ...]) -> frozenset[str] | None:
        """Ids of the items that hold a passage of ``window`` words; None if none does."""
        if passage not in self.known:
            key = np.int64(hash(passage))
            places = self.places[np.searchsorted(self.keys, key):np.searchsorted(self.keys, key, "right")].tolist()
            places = [i for i in places if tuple(self.words[i:i + self.window]) == passage]
            if not places:
                return None
            numbers = np.searchsorted(self.item_starts, places, "right") - 1
            self.known[passage] = frozenset(self.item_ids[i] for i in numbers if self.item_ids[i] is not None)
        return self.known[passage]

    def hits(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges (first, last) of words inside occurring passages, and the items they belong to."""
        if not len(self.automaton):
            return [], set()
        found, items, starts, seen = [], set(), set(), set()
        for end, size in self.automaton.iter(self.coded(words)):
            last, length = end // 2, size // 2
            own = self.short.get(tuple(words[last - length + 1:last + 1]))
            if own is not None:
                found.append((last - length + 1, last))
                items |= own
            if length == self.block:
                starts.update(range(max(0, last - self.window + 1), min(last - length + 1, len(words) - self.window) + 1))
        for start in starts:
            own = self.owners(tuple(words[start:start + self.window]))
            if own is not None:
                found.append((start, start + self.window - 1))
                if id(own) not in seen:
                    seen.add(id(own))
                    items |= own
        return found, items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


@lru_cache(maxsize=1)
def _patterns(items, window: int) -> Patterns:
    """The patterns of a broadcast list of items, built once in each Python process."""
    return Patterns(items.value, window)


def _scanner(items, window: int):
    """A column function (text, what earlier parts found) -> RESULT; ``items`` is a broadcast list."""
    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        patterns, rows = _patterns(items, window), []
        for text, words_before, items_before in zip(texts, before["words"], before["items"], strict=True):
            text = lowered(text or "")
            words = WORD.findall(text)
            found, own = patterns.hits(words)
            if words_before is not None:
                found += [(r["first"], r["last"]) for r in words_before]
                own = own.union(items_before)
            ranges, spans = merged(found), []
            if ranges:
                at = [m.span() for m in WORD.finditer(text)]
                spans = [{"start": at[a][0], "end": at[b][1]} for a, b in ranges]
            rows.append((len(words), sum(b - a + 1 for a, b in ranges), [{"first": a, "last": b} for a, b in ranges],
                         spans, sorted(own)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "words", "spans", "items"])

    return scan


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, name: str = "overlap") -> DataFrame:
    """Add a struct column ``name`` with what each text shares with ``benchmark`` (``item_id``, ``text``).

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``words`` and
    ``spans``, the ranges hit as word numbers (both ends included) and as character positions
    (end exclusive); ``items``, the sorted ids of the items hit.  Missing texts have no words, items
    without words match nothing, repeated items count once, and an item without id is searched
    for but not listed.
    """
    spark = docs.sparkSession
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    docs = docs.withColumn(name, F.lit(None).cast(RESULT))
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        scan = _scanner(spark.sparkContext.broadcast([tuple(r) for r in rows]), window)
        docs = docs.withColumn(name, scan(F.col("text"), F.col(name)))
        if parts > 1:  # one automaton in memory at a time
            docs = cut_lineage(docs)
    return docs
