"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are all words of the examples, and those beginnings of words (four to six letters, which also meet inflected
forms) that tell toxic examples from others.  A telling term has its full weight and any other a small part of it: long
texts are so compared by what matters here rather than by their subject, while texts without telling terms
still find their like, however rare their wording.

The examples' vectors form an inverted index whose rows are cut into blocks, with each term's greatest
weight per block.  A text's similarity to a block cannot exceed the sum of its weights times those
maxima, so blocks are read from the most promising on, until no block left can hold a nearer example:
the result is that of comparing with every example.  Nearest examples vote, the nearer the more, and the shares
of toxic examples among those with alike votes turn votes into scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capitrack.llm.examples import bounded_sample, label_per_document
from capitrack.llm.quality import isotonic

# Model size: labelled examples that terms are judged by, examples in the index (of up to MOST_LETTERS letters each), and
# telling terms.  They bound what the driver and every task hold; no term of an indexed example is left out.
MOST_EXAMPLES = 20_000
MOST_INDEXED = 3_000
MOST_LETTERS = 50_000
MOST_TELLING = 4_000
LEAST_EVIDENCE = 24.0  # log-likelihood ratio of a telling term; chance reaches it in one of a million terms
LEAST_LIFT = 5.0  # how much more often toxic examples hold it
OTHER_WEIGHT = 0.01  # of terms that tell nothing
NEIGHBOURS = 15
BLOCK = 256
DENSE = 20  # a term in more than one of so many examples has a weight for each
ROUNDING = 1e-5  # of cosines in single precision
ROW_BITS = 20
REMEMBERED = 200_000  # words whose terms a task keeps at hand
TOGETHER = 256  # texts compared at a time
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)


def word_terms(word: str) -> list[str]:
    """The word and each beginning of a longer word, marked by ``*``."""
    return [word, *[word[:length] + "*" for length in PREFIXES if len(word) > length]]


def _document_frequencies(batches):
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"], strict=True):
            (toxic if label else clean).update({t for word in set(WORD.findall((text or "").lower())) for t in word_terms(word)})
        terms = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})


def telling_terms(examples: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """The terms that tell toxic examples from the ``clean`` rest, each with its inverse document frequency."""
    counts = (examples.mapInPandas(_document_frequencies, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")))
    total = toxic + clean
    a, both = F.col("a"), F.col("a") + F.col("b")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))

    evidence = 2 * (part(a, both * toxic / total) + part(F.col("b"), both * clean / total)
                    + part(toxic - a, (total - both) * toxic / total)
                    + part(clean - F.col("b"), (total - both) * clean / total))
    lift = (a + 0.5) / (toxic + 1) / ((F.col("b") + 0.5) / (clean + 1))
    kept = (counts.where(a > 0).withColumn("g", evidence).where((F.col("g") >= LEAST_EVIDENCE) & (lift >= LEAST_LIFT))
            .orderBy(F.desc("g"), "term").limit(MOST_TELLING).select("term", both.alias("n")).collect())
    return {r["term"]: math.log((1 + total) / (1 + r["n"])) + 1 for r in kept}


def all_terms(texts: list[str], telling: dict[str, float]) -> dict[str, float]:
    """The weight of every word in ``texts`` and of the telling terms."""
    seen = Counter(word for text in texts for word in set(WORD.findall(text.lower())))
    return {w: OTHER_WEIGHT * (math.log((1 + len(texts)) / (1 + n)) + 1) for w, n in seen.items()} | telling


class Vectors:
    """Unit TF-IDF vectors over a fixed set of terms."""

    def __init__(self, terms: dict[str, float]):
        self.columns = {t: i for i, t in enumerate(sorted(terms))}
        self.idf = np.array([terms[t] for t in sorted(terms)])
        self.known: dict[str, list[int]] = {}

    def columns_of(self, word: str) -> list[int]:
        """Columns of a word's terms, remembered for the words met first."""
        found = self.known.get(word)
        if found is None:
            found = [self.columns[t] for t in word_terms(word) if t in self.columns]
            if len(self.known) < REMEMBERED:
                self.known[word] = found
        return found

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weights of the terms in ``text``; empty if it holds none."""
        found = [(c, n) for word, n in Counter(WORD.findall(text.lower())).items() for c in self.columns_of(word)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0)
        each, counts = np.array(found).T
        columns, place = np.unique(each, return_inverse=True)
        weights = (1 + np.log(np.bincount(place, counts))) * self.idf[columns]
        return columns, weights / np.linalg.norm(weights)


class BlockMaxIndex:
    """Labelled vectors by term, in blocks of rows with each term's greatest weight per block.

    Terms that many rows hold have a weight for every row of a block, the others a list of rows.
    """

    def __init__(self, rows: list[tuple], terms: int):
        """``rows``: (doc_id, label, columns, weights), like ones next to each other; those without terms only set the base rate."""
        bare = [label for _, label, columns, _ in rows if not len(columns)]
        # With a Laplace prior of one clean example.
        self.base = sum(bare) / (len(bare) + 1)
        rows = [r for r in rows if len(r[2])]
        self.ids = [str(r[0]) for r in rows]
        self.labels = np.array([r[1] for r in rows], float)
        held = np.bincount(np.concatenate([r[2] for r in rows] or [[]]).astype(np.int64), minlength=terms)
        self.dense = np.where(held * DENSE > len(rows), np.cumsum(held * DENSE > len(rows)) - 1, -1)
        self.greatest = np.zeros((terms, -(-len(rows) // BLOCK)), np.float32)
        self.blocks = []
        for b in range(self.greatest.shape[1]):
            own = rows[b * BLOCK:(b + 1) * BLOCK]
            columns, weights = (np.concatenate([r[i] for r in own]) for i in (2, 3))
            at = np.repeat(np.arange(len(own)), [len(r[2]) for r in own])
            np.maximum.at(self.greatest[:, b], columns, weights.astype(np.float32))
            full = np.zeros((self.dense.max(initial=-1) + 1, BLOCK), np.float32)
            place = self.dense[columns]
            full[place[place >= 0], at[place >= 0]] = weights[place >= 0]
            order = np.flatnonzero(place < 0)[np.argsort(columns[place < 0], kind="stable")]
            self.blocks.append((full, columns[order], at[order], weights[order]))

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int, but=None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples of every text, nearest first, ties by row; cosine 0 where there are fewer.

        Texts are (columns, weights).  ``but`` names a row per text that does not count.  Every text first meets the block with its greatest
        bound, and then each block that may still hold a nearer example.
        """
        lengths = np.array([len(c) for c, _ in texts])
        doc = np.repeat(np.arange(len(texts)), lengths)
        columns, weights = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
        columns, weights = columns.astype(np.int64), weights.astype(np.float32)
        place = self.dense[columns]
        often = place >= 0
        full_query = np.zeros((len(texts), self.dense.max(initial=-1) + 1), np.float32)
        full_query[doc[often], place[often]] = weights[often]
        bounds = np.zeros((len(texts), len(self.blocks)), np.float32)
        some = lengths > 0
        if some.any():
            bounds[some] = np.add.reduceat(weights[:, None] * self.greatest[columns], (np.cumsum(lengths) - lengths)[some])
        doc, columns, weights = doc[~often], columns[~often], weights[~often]
        # One number per candidate: the cosine in millionths, above what falls as the row rises.
        top = np.zeros((len(texts), k), np.int64)
        best = bounds.argmax(axis=1) if self.blocks else np.zeros(len(texts), np.int64)
        for later in (False, True):
            for b, (full, held, at, values) in enumerate(self.blocks):
                least = (top.min(axis=1) >> ROW_BITS) / 1e6
                meets = (bounds[:, b] > 0) & ((best != b) & (bounds[:, b] >= least - ROUNDING) if later else best == b)
                own = np.flatnonzero(meets)
                if not len(own):
                    continue
                scores = full_query[own] @ full
                terms = np.flatnonzero(meets[doc])
                first, last = np.searchsorted(held, columns[terms]), np.searchsorted(held, columns[terms], "right")
                counts = last - first
                ends = np.cumsum(counts)
                entries = np.repeat(first - (ends - counts), counts) + np.arange(counts.sum())
                cell = np.repeat(np.searchsorted(own, doc[terms]) * BLOCK, counts) + at[entries]
                scores += np.bincount(cell, values[entries] * np.repeat(weights[terms], counts), scores.size).reshape(scores.shape)
                if but is not None:
                    self_at = but[own] - b * BLOCK
                    inside = np.flatnonzero((self_at >= 0) & (self_at < BLOCK))
                    scores[inside, self_at[inside]] = 0
                millionths = np.rint(scores * 1e6).astype(np.int64)
                found = np.where(millionths > 0, (millionths << ROW_BITS) + ((1 << ROW_BITS) - 1 - b * BLOCK - np.arange(BLOCK)), 0)
                top[own] = np.partition(np.hstack([top[own], found]), -k, axis=1)[:, -k:]
        top = -np.sort(-top, axis=1)
        return (1 << ROW_BITS) - 1 - (top & ((1 << ROW_BITS) - 1)), (top >> ROW_BITS) / 1e6

    def vote(self, texts: list[tuple[np.ndarray, np.ndarray]], but=None) -> tuple[np.ndarray, list[list[str]]]:
        """Per text the share of toxic votes, and the examples that cast them; the base rate where no example is near.

        A vote weighs the inverse of the distance, so that an equal text decides.  The base rate votes too,
        with what the nearest example lacks in similarity.
        """
        if not texts or not self.blocks:
            return np.full(len(texts), self.base), [[] for _ in texts]
        rows, cosines = self.nearest(texts, NEIGHBOURS, but)
        votes = cosines / (1.01 - np.minimum(cosines, 1))
        doubt = np.maximum(0, 1 - cosines[:, 0])
        toxic = (votes * self.labels[np.where(cosines > 0, rows, 0)]).sum(axis=1)
        return (toxic + doubt * self.base) / (votes.sum(axis=1) + doubt), [
            [self.ids[r] for r in own[near].tolist()] for own, near in zip(rows, cosines > 0, strict=True)]

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Learn the share of toxic examples by vote, from examples that did not vote for themselves."""
        order = np.argsort(votes, kind="stable")
        at, shares = isotonic(votes[order], labels[order], np.ones(len(votes)))
        # An equal text has the label of its example: the ends count as one more example each.
        self.votes, self.shares = np.concatenate(([0.0], at, [1.0])), np.concatenate((shares[:1] / 2, shares, [(shares[-1] + 1) / 2]))

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        """Calibrated votes and their evidence."""
        votes, evidence = self.vote(texts)
        return pd.DataFrame({"score": np.interp(votes, self.votes, self.shares), "evidence": evidence})


def score_toxicity(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """Add a struct column ``name``: ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples as text.

    Learns from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label in ``labels``: all of
    them up to the numbers at the top of this module, or about so many chosen by a hash of the id.  Only a row's text
    sets its score, and texts of any length are read whole.  Missing and empty texts and those without a known word get the base
    rate of such examples; without labels of both kinds every score is 0.
    """
    spark = docs.sparkSession
    chosen = bounded_sample(label_per_document(labels, "toxic"), "doc_id", MOST_EXAMPLES)
    # The sample's size is bounded above, so it can be sent to every task.
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    counted = dict(examples.groupBy("label").count().collect())
    toxic, clean = counted.get(1, 0), counted.get(0, 0)
    if not toxic or not clean:
        return docs.withColumn(name, F.struct(F.lit(0.0).alias("score"), F.array().cast("array<string>").alias("evidence")))
    telling = telling_terms(examples, toxic, clean)
    share = F.pmod(F.xxhash64(F.lit("indexed"), "doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1, MOST_INDEXED / (toxic + clean)))
    known = examples.where(share & (F.length("text") <= MOST_LETTERS)).collect()  # about MOST_INDEXED texts of bounded length
    # Texts with the same most frequent word are mostly of one language; side by side they keep the blocks' maxima apart.
    known.sort(key=lambda r: (Counter(WORD.findall(r["text"].lower())).most_common(1), str(r["doc_id"])))
    vectors = Vectors(all_terms([r["text"] for r in known], telling))
    index = BlockMaxIndex([(r["doc_id"], r["label"], *vectors.of(r["text"])) for r in known], len(vectors.columns))
    place = {i: at for at, i in enumerate(index.ids)}
    texts = [vectors.of(r["text"]) for r in known]
    own = np.array([place.get(str(r["doc_id"]), -1) for r in known], np.int64)
    votes = [index.vote(texts[i:i + TOGETHER], own[i:i + TOGETHER])[0] for i in range(0, len(texts), TOGETHER)]
    index.calibrate(np.concatenate([*votes, [0.0]]), np.array([*[r["label"] for r in known], 0], float))
    model = spark.sparkContext.broadcast((vectors, index))

    @F.pandas_udf("struct<score: double, evidence: array<string>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        own, held = model.value
        parts = [held.scores([own.of(t or "") for t in texts.iloc[i:i + TOGETHER]]) for i in range(0, len(texts), TOGETHER)]
        return pd.concat(parts or [held.scores([])], ignore_index=True)

    return docs.withColumn(name, score("text"))
