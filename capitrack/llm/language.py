"""Language identification by rank-order profiles of n-grams.

A language's profile lists its most frequent sequences of one to three letters, word ends included.  A
text's own most frequent sequences are ranked likewise, and its distance to a language is the sum of
how far each is out of place in the profile.  The nearest language wins.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400  # n-grams per profile
MOST_TEXTS = 4_000  # learned from per language, chosen by a hash of the text
UNKNOWN = "und"


@lru_cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters in ``text`` as numbers, and how often each occurs.

    Letters are lowered; everything else is a word end, written once however long.
    """
    points = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points[~_letters()[points]] = 0
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    pairs = (points[:-1] << 21) | points[1:]
    grams = np.concatenate([points[points > 0], pairs, (pairs[:-1] << 21) | points[2:]])
    return np.unique(grams, return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE most frequent n-grams, most frequent first, ties by their number."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def _counts_by_language(batches):
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams, counts = ngram_counts(" ".join(texts))
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def language_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """Profiles learned from ``text`` and ``lang``; rows without either are left out.

    Of a language with more than MOST_TEXTS rows, about so many are chosen by text and ``doc_id``, so that one that
    mostly repeats a text is not lost.
    """
    known = texts.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text", "doc_id").alias("draw"))
    totals = known.groupBy("lang").agg(F.count(F.lit(1)).alias("total")).withColumnRenamed("lang", "_lang")
    scale = 1 << 30
    chosen = F.pmod("draw", F.lit(scale)) < F.lit(scale * MOST_TEXTS) / F.col("total")
    # One row per language: small enough for every task.
    sample = known.join(F.broadcast(totals), (F.col("lang") == F.col("_lang")) & chosen).select("lang", "text")
    ranked = (sample.mapInPandas(_counts_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
              .where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for r in ranked:
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


class Profiles:
    """All profiles as one table of ranks."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), [-1]]))
        self.ranks = np.full((len(self.grams), len(profiles)), PROFILE)
        for i, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(self, text: str) -> tuple[str, float]:
        """The nearest language, and by what share it is nearer than the next (1 if there is no other)."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(grams, counts)
        at = np.searchsorted(self.grams, own).clip(max=len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], PROFILE)
        # An n-gram that the profile lacks is as far out of place as can be.
        off = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        order = np.argsort(off, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1.0
        return self.languages[order[0]], float(1 - off[order[0]] / max(1, off[order[1]]))


def identify_language(docs: DataFrame, learned_from: DataFrame, name: str = "language") -> DataFrame:
    """Add a struct column ``name``: ``lang``, a language of ``learned_from``, and ``score`` (0 to 1).

    ``lang`` is ``und`` with score 0 for a missing text, one without letters, or if nothing was
    learned.  Only a row's text decides.  Languages equally near are decided by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(Profiles(language_profiles(learned_from)))

    @F.pandas_udf("struct<lang: string, score: double>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.nearest(t or "") for t in texts], columns=["lang", "score"])

    return docs.withColumn(name, nearest("text"))
