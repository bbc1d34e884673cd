"""Phrase counts and cut passages against plain loops, on texts made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from capitrack.llm import collocations as phrases
from capitrack.llm.collocations import _count, _unite, collocations
from capitrack.llm.repeated_passages import WINDOW, drop_repeated_passages

WORDS = ["alpha", "Beta", "ÉTÉ", "été", "x", "don't", "a-b", " ", "long" * 30]


def texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    passages = [[rng.choice(WORDS) for _ in range(30)] for _ in range(4)]
    out: list[str | None] = [None, "", " \t\n", "one"]
    for _ in range(n):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(20))]
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages)[rng.randrange(10):] + [f"w{rng.randrange(9)}"]
        out.append("".join(w + rng.choice([" ", "  ", "\t", ". ", "\n"]) for w in words))
    return out + out[-3:]


# ---------------------------------------------------------------- phrases

def plain_phrases(rows, least: int, absorbed: int) -> dict:
    counts: dict = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = {}
    for lang, own in counts.items():
        total = sum(n for p, n in own.items() if len(p) == 1)
        for p, a in own.items():
            longer = max((n for q, n in own.items() if len(q) == 3 and n >= least and p in (q[:2], q[1:])), default=0)
            if len(p) > 1 and a >= least and (len(p) == 3 or not longer or 100 * longer < absorbed * a):
                score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                out[lang, " ".join(p)] = (a, own[p[:k]], own[p[k:]], total, score)
    return out


def found_phrases(spark, rows, **options) -> dict:
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, word string")
    return {(r[0], r[1]): tuple(r)[2:] for r in collocations(docs, **options).collect()}


@pytest.mark.parametrize("least, absorbed", [(10, 50), (2, 90)])
def test_phrases(spark, least, absorbed):
    rows = [(t, lang) for lang, seed in (("en", 1), ("fr", 2), (None, 3)) for t in texts(seed, 40)]
    want = plain_phrases(rows, least, absorbed)
    assert len(want) > 20 and found_phrases(spark, rows, least=least, absorbed=absorbed) == want


def test_phrases_of_a_very_long_text_and_of_nothing(spark):
    rows = [("red house. " * 300_000 + "blue sky", "en")]
    assert found_phrases(spark, rows) == {("en", "red house"): (300_000, 300_000, 300_000, 600_002, 10**6)}
    assert found_phrases(spark, [(None, "en"), ("", None)]) == found_phrases(spark, []) == {}


# ---------------------------------------------------------------- passages

def plain_passages(rows) -> list:
    first: dict = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - WINDOW + 1):
            if i is not None:
                key = tuple(words[a:a + WINDOW])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for a in range(len(words) - WINDOW + 1):
            if i is not None and first[tuple(words[a:a + WINDOW])] < i:
                gone.update(range(a, a + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone)))
    return sorted(out, key=str)


def found_passages(spark, rows, kind="long") -> list:
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], f"doc_id {kind}, text string, id int, later string")
    return sorted((tuple(r) for r in drop_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept").collect()), key=str)


def test_passages(spark):
    """Ids are missing for some rows and shared by others."""
    rows = [(None if i % 17 == 5 else i - i % 9 // 8, t) for i, t in enumerate(texts(4, 80))]
    want = plain_passages(rows)
    assert sum(r[2] for r in want) > 500 and found_passages(spark, rows) == want


def test_passages_with_ids_as_text(spark):
    rows = [(f"{i:03}", t) for i, t in enumerate(texts(5, 30))]
    assert found_passages(spark, rows, "string") == plain_passages(rows)


def test_passages_of_very_long_texts_and_of_nothing(spark):
    long = " ".join(f"w{i % 70_001}" for i in range(300_000))
    (_, _, none, _), (_, words, gone, kept) = found_passages(spark, [(1, long), (2, f"before {long} after")])
    assert (none, words, gone, kept) == (0, 300_002, 300_000, "before after")
    assert found_passages(spark, []) == [] and found_passages(spark, [(1, None)]) == [(1, 0, 0, "")]


def test_passages_when_rows_of_an_earlier_id_lack_a_text(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    assert found_passages(spark, [(1, None), (1, passage), (2, passage)]) == [(1, 0, 0, ""), (1, 20, 0, passage), (2, 20, 20, "")]


def test_texts_are_dealt_out_once_for_sources_and_copies(spark, scratch, capsys):
    """A second shuffle of all texts would double the disk that the search for copies takes."""
    spark.createDataFrame(list(enumerate(texts(6, 40))), "doc_id long, text string").write.parquet(f"{scratch}/docs")
    broadcasts = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in broadcasts}
    try:
        for name in broadcasts:  # as for large tables
            spark.conf.set(name, "-1")
        found = drop_repeated_passages(spark.read.parquet(f"{scratch}/docs")).select("row.doc_id", "n_removed")
        assert sum(r.n_removed for r in found.collect()) > 200
        found.explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(\w*id#", plan)) == 1 and "ReusedExchange" in plan, plan


def test_uniting_a_range_takes_a_small_multiple_of_its_size():
    rng = np.random.default_rng(1)
    long = pa.array([" ".join(f"w{n}" for n in rng.integers(0, 3000, 2000)) for _ in range(300)])
    batch = pa.record_batch([long, pa.array(["en"] * len(long))], ["text", "lang"])
    packed = pa.Table.from_batches(list(_count(1)([batch])))
    tracemalloc.start()
    found = _unite(10)(packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.filter(pc.equal(found["length"], 1)).num_rows == 3000
    assert peak < 6 * packed.nbytes, peak / packed.nbytes


def test_counting_takes_little_memory_for_every_word():
    rng = np.random.default_rng(1)
    long = pa.array([" ".join(f"w{n}" for n in rng.integers(0, 3000, 2000)) for _ in range(370)])
    batch = pa.record_batch([long, pa.array(["en"] * len(long))], ["text", "lang"])
    list(_count(20)([batch.slice(0, 1)]))  # tables that are made once
    tracemalloc.start()
    packed = sum(rows.num_rows for rows in _count(20)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packed >= 20 and peak < 150 * 740_000, peak / 740_000


def test_no_task_unites_a_large_range(spark, monkeypatch):
    """A range reaches its task whole, so its size decides how much memory Spark and Python take."""
    def sized(least):
        unite = _unite(least)

        def checked(rows):
            assert rows.nbytes < 32 << 20, rows.nbytes
            return unite(rows)
        return checked

    monkeypatch.setattr(phrases, "_unite", sized)
    rng = np.random.default_rng(1)
    rows = [(" ".join(f"w{n}" for n in rng.integers(0, 100_000, 100_000)) + ". red house", "en") for _ in range(22)]
    assert found_phrases(spark, rows)["en", "red house"][0] == 22
