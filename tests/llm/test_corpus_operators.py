"""Corpus operators on small rows: brute force, hand-worked cases and odd rows.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from capitrack.llm import decontaminate, mixing, secret_scan, sharding, winnowing
from capitrack.llm.mixing import mix_documents
from capitrack.llm.sharding import assign_shards
from capitrack.llm.components import connected_components
from capitrack.llm.decontaminate import benchmark_overlap
from capitrack.llm.language import identify_language, language_profiles
from capitrack.llm.line_dedup import drop_repeated_lines
from capitrack.llm.near_dedup import drop_near_duplicates, near_duplicates
from capitrack.llm.quality import isotonic, score_quality
from capitrack.llm.shingles import U64, mix, superminhash
from capitrack.llm.toxicity import BlockMaxIndex, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, at string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("ban", "dor", "fel", "gim", "sut", "zar", "x")]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def rows(texts: dict) -> list[tuple]:
    return [(i, t, "en", "a", None, 0.5, "x") for i, t in texts.items()]


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty, blank, long and repeated texts, a missing id, missing columns and clashing names."""
    long = " ".join(words(1, 20_000))
    data = rows({1: None, 2: "", 3: " \n\t ", 4: long, 5: long, 6: "one", 7: "İß \U0001f600 你"})
    data += [(6, "one", "en", "a", None, 0.5, "x"), (None, "one two", None, None, None, None, None), (None,) * 7]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (6, 0, 1), (6, 0, 0), (None, 1, 1), (7, None, None)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "One two"), (2, None), (2, "!"), (None, "one")], "item_id long, text string")


def test_components_reach_the_least_node(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, j) for j in range(60, 90)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 50 for i in (50, *range(60, 90))}


def test_signatures_estimate_similarity():
    items = mix(np.arange(1, 1_201, dtype=U64))
    sets = np.concatenate([items[:1_000], items[200:]])
    a, b = superminhash(sets, np.array([0, 1_000, 2_000]), 389)
    assert abs((a == b).mean() - 800 / 1_200) < 0.08


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for family in range(12):
        base = words(family, 60 + family)
        for copy in range(6):
            text = list(base)
            for at in random.Random(copy).sample(range(60), copy):
                text[at] = f"new{family}x{copy}"
            texts[family * 10 + copy] = " ".join(text)
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(len(t.split()) - 2)} for i, t in texts.items()}
    reach = {i: i for i in texts}
    for _ in texts:  # until nothing changes at the latest
        for i in texts:
            for j in texts:
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    reach[i] = reach[j] = min(reach[i], reach[j])
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == reach
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_on_odd_rows(odd, empty):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates(odd).collect()}
    assert found[(5, found and max(n for i, n in found if i == 5))] == 4
    assert found[(1, 0)] == 1 and found[(2, 0)] == 2 and found[(6, 1)] == 6
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "6", "7", "None", "None"]
    assert drop_near_duplicates(empty).count() == 0


def test_near_duplicates_with_missing_or_shared_ids(spark):
    texts = [" ".join(words(200 + i, 40)) for i in range(4)]
    data = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (4, texts[3])]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3])}


def test_mix_meets_targets(spark):
    rand = random.Random(5)
    data = [(i, f"s{i % 3}", rand.randint(1, 40)) for i in range(900)] + [(1_000, None, 30), (1_001, "z", 0)]
    got = mixing.copy_counts(spark.createDataFrame(data, "doc_id long, source string, size long"), ["doc_id"]).toPandas()
    assert got["copies"].between(0, mixing.MOST_COPIES).all()
    by = got.assign(taken=got["copies"] * got["size"]).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "size": "sum"})
    assert abs(by["target"].sum() - by["size"].sum()) < 1e-6
    assert ((by["taken"] - by["target"]).abs() <= 1).all()
    assert abs(by["target"]["s1"] - 2 * by["target"]["s0"]) < 1e-6


def test_mix_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    data = [(i, "ab"[i % 2], 5 + i % 7) for i in range(400)]
    got = mixing.copy_counts(spark.createDataFrame(data, "doc_id long, source string, size long"), ["doc_id"]).toPandas()
    assert len(got) == 400
    for _, own in got.groupby("source"):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 100


def test_mix_on_odd_rows(odd, empty):
    out = mixing.mix_documents(odd)
    assert out.columns == odd.columns and out.where("doc_id is null and text is not null").count() <= 3
    assert mixing.mix_documents(empty).count() == 0


def test_shards_grow_by_moves_into_the_new_one(odd, empty, spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    got = sharding.shard_layout(docs, 12).toPandas()
    assert set(got[got["shard"] != got["grown_shard"]]["grown_shard"]) == {12}
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert got.groupby("shard").size().between(230, 440).all()
    assert sharding.shard_layout(odd, 3).count() == odd.count() and sharding.shard_layout(empty, 3).count() == 0


def test_a_changed_weight_moves_rows_of_its_region_only(spark):
    tree = sharding.shard_tree(40)
    heavier = [[[(i, 3.0 if i == 7 else w) for i, w in rack] for rack in racks] for racks in tree]
    moved = (spark.range(20_000).select(sharding.place(F.col("id"), tree).alias("a"), sharding.place(F.col("id"), heavier).alias("b"))
             .where("a != b").toPandas())
    assert len(moved) > 500 and all(b["region"] == 0 for b in moved["b"])
    share = spark.range(20_000).where(sharding.place(F.col("id"), heavier)["shard"] == 7).count() / 20_000
    assert abs(share - 3 / 42) < 0.01


def test_benchmark_words(odd, empty, benchmark):
    found = [(r.doc_id, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"], [tuple(s) for s in r.overlap.spans])
             for r in benchmark_overlap(odd, benchmark).collect()]
    assert (None, 2, 2, ["1"], [(0, 7)]) in found and (6, 1, 1, [], [(0, 3)]) in found and (1, 0, 0, [], []) in found
    assert benchmark_overlap(empty, benchmark).count() == 0
    assert benchmark_overlap(odd, benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0


@pytest.mark.parametrize("window", [1, 4, 7])
@pytest.mark.parametrize("part_bytes", [60, 10_000])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, window, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    draw = random.Random(window)
    texts = {i: " ".join(draw.choices(["a", "b", "c", "Dé"], k=draw.randrange(40))) for i in range(60)}
    items = {i: " ".join(draw.choices(["A", "b", "c", "dé"], k=draw.randrange(12))) for i in range(12)}
    expected = {}
    for i, text in texts.items():
        own, hit, owners = text.lower().split(), set(), set()
        for item, passage in items.items():
            known = passage.lower().split()
            n = min(window, len(known))
            for a in range(len(own) - n + 1 if n else 0):
                if any(own[a:a + n] == known[b:b + n] for b in range(len(known) - n + 1)):
                    hit.update(range(a, a + n))
                    owners.add(str(item))
        expected[i] = len(own), len(hit), sorted(owners)
    found = benchmark_overlap(spark.createDataFrame(rows(texts), SCHEMA),
                              spark.createDataFrame(list(items.items()), "item_id long, text string"), window)
    assert {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in found.collect()} == expected


def test_secrets():
    automaton = secret_scan.keyword_automaton()
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good, bad = f"ghp_{body}{secret_scan.checksum(body)}", f"ghp_{body}000000"
    # Made-up credentials.
    text = f"İ API_KEY = 'abc123' token=ab secret:token=abcdef {good} {bad} AKIA{'Z9' * 8} {'0a' * 12}"
    found = [(k, text[a:b]) for k, a, b in secret_scan.secret_spans(text, automaton)]
    assert found == [("assign", "API_KEY = 'abc123"), ("assign", "secret:token=abcdef"), ("github", good),
                     ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)]
    assert secret_scan.secret_spans("", automaton) == []


def test_index_finds_the_nearest_of_all():
    draw = np.random.default_rng(3)
    examples = []
    for i in range(900):
        columns = np.sort(draw.choice(40, 5, replace=False))
        weights = draw.random(5)
        examples.append((i, i % 2, columns.tolist(), (weights / np.linalg.norm(weights)).tolist()))
    index = BlockMaxIndex(examples, 40)
    dense = np.zeros((900, 40))
    for row, own in enumerate(index.ids):
        dense[row, examples[int(own)][2]] = examples[int(own)][3]
    texts = [(np.array(c), np.array(w)) for _, _, c, w in examples[:300]] + [(np.zeros(0, int), np.zeros(0))]
    rows, cosines = index.nearest(texts, 7)
    for (columns, weights), near, at in zip(texts, cosines, rows, strict=True):
        all_ = dense[:, columns] @ weights
        assert np.allclose(near, np.sort(all_)[::-1][:7], atol=2e-6)
        assert np.allclose(all_[at[near > 0]], near[near > 0], atol=2e-6)
    _, others = index.nearest(texts[:300], 7, np.arange(300))
    assert (cosines[:300, 0] > 0.999).all() and (others[:, 0] < cosines[:300, 0]).any()


def test_a_copy_of_a_toxic_text_is_toxic_however_rare_its_wording(spark):
    """Half of the toxic examples share a word, the others have nothing in common."""
    texts = {i: " ".join([f"w{i}x{'abcdefghij'[j]}" for j in range(9)] + words(i, 30) + ["grolk"] * (i % 8 == 0)) for i in range(400)}
    rare = {1000 + i: texts[i] for i in range(4, 400, 8)}
    clean = {2000 + i: texts[i] for i in range(1, 400, 8)}
    docs = spark.createDataFrame(rows(texts | rare | clean), SCHEMA)
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["toxicity"]["score"] for r in score_toxicity(docs, known).collect()}
    assert min(got[i] for i in rare) >= 0.7 and max(got[i] for i in clean) < 0.3


def test_toxicity_learns_a_word(spark, odd, empty, labels):
    texts = {i: " ".join(words(i, 40) + ["grolk"] * (i % 4 == 0)) for i in range(400)}
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = score_toxicity(docs, known).toPandas()
    assert ((got["toxicity"].map(lambda r: r["score"]) >= 0.7) == (got["doc_id"] % 4 == 0)).all()
    assert score_toxicity(odd, labels).where("toxicity.score between 0 and 1").count() == odd.count()
    assert score_toxicity(empty, labels).count() == 0


def test_quality_learns_signs(spark, odd, empty, labels):
    texts = {i: " ".join(w + "#$%" * (i % 3 == 0) for w in words(i, 40)) for i in range(300)}
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    known = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    got = score_quality(docs, known).toPandas()
    assert ((got["score"] >= 0.7) == (got["doc_id"] % 3 > 0)).all()
    assert score_quality(odd, labels).where("score between 0 and 1").count() == odd.count()
    assert score_quality(empty, labels).count() == 0


def test_isotonic_pools_violators():
    at, share = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 2, 1, 2]), np.array([2.0, 2, 2, 2]))
    assert share.tolist() == [0, 0.75, 1] and at.tolist() == [1, 2.5, 4]


def test_languages(spark, odd, empty):
    data = [(i, " ".join(words(i, 30)) if i % 2 else " ".join(w[::-1] for w in words(i, 30)), "ab"[i % 2], None, None, None, None)
            for i in range(60)]
    docs = spark.createDataFrame(data, SCHEMA)
    got = identify_language(docs, docs.where("doc_id < 40")).where("doc_id >= 40").collect()
    assert all(r["language"]["lang"] == r["lang"] for r in got)
    unknown = identify_language(odd, docs).where("language.lang = 'und'")
    assert unknown.count() == 4 and identify_language(odd, empty).where("language.lang != 'und'").count() == 0


def test_fingerprints_choose_rightmost_least(spark, odd, empty):
    text = "abcdefgh" * 9
    prints = spark.createDataFrame([(text,)], "text string").select(winnowing.fingerprint(F.col("text")).alias("p"))
    at = prints.select(winnowing.positions(F.col("p")), winnowing.hashes(F.col("p"))).first()
    grams, size = len(text) - 7, winnowing.WINDOW
    assert len(at[1]) == 1  # eight different runs repeat, and the same one is least in every window
    assert all(b - a == 8 for a, b in zip(at[0], at[0][1:])) and at[0][0] >= size - 8 and at[0][-1] >= grams - 8
    linked = winnowing.with_next_row(odd)
    assert linked.count() == odd.count() and winnowing.with_next_row(empty).count() == 0


def test_every_row_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "RANGE_BYTES", 400)
    texts = {i * i: " ".join(words(i, i % 9)) for i in range(200)}
    found = {r.doc_id: r for r in winnowing.with_next_row(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    ids = sorted(found)
    assert len(ids) == 200
    for own, after in zip(ids, ids[1:] + ids[:1], strict=True):
        assert found[own].next_text == texts[after] and found[own].next_prints == found[after].prints


def test_text_ids_meet_the_next_in_order(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "RANGE_BYTES", 100)
    ids = ["", "B", "a", 'a"b', "a,b", "b\\", "é", "\uffee", "\U0001f600"]  # in order of their bytes
    docs = spark.createDataFrame([(i, f"text {n} " * 9) for n, i in enumerate(ids)] + [(None, "none")], "doc_id string, text string")
    found = {r.doc_id: r.next_text for r in winnowing.with_next_row(docs).collect()}
    texts = [f"text {n} " * 9 for n in range(len(ids))]
    assert found == dict(zip([None, *ids], [*texts, "none"], strict=True))


def test_passages_of_short_lines_go(spark):
    passage = [" ".join(words(i, 9)) for i in range(20)]
    docs = spark.createDataFrame(rows({i: "\n".join([*words(50 + i, 3), *passage, *words(90 + i, 3)]) for i in range(6)}), SCHEMA)
    got = {r.doc_id: r.text.split("\n") for r in drop_repeated_lines(docs).collect()}
    assert len(got[0]) == 26
    for i in range(1, 6):  # but for lines at its ends, whose chunks reach into the text around
        assert len(set(passage) & set(got[i])) <= 8 and set(words(50 + i, 2)) <= set(got[i])


def test_short_passages_go_whole(spark):
    """Passages of two to five lines in otherwise different texts, also across blank lines."""
    data, passages = {}, {}
    for n in range(40):
        passage = [" ".join(words(1_000 * n + i, 49 if n % 4 == 0 else 26)) for i in range(2 + n % 4)]
        for copy in range(2):
            own = [" ".join(words(50_000 + 100 * n + 10 * copy + i, 12)) for i in range(6)]
            passages[2 * n + copy] = own
            data[2 * n + copy] = "\n".join([*own[:3], ("\n\n" if n % 3 == 0 else "\n").join(passage), *own[3:]])
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows(data), SCHEMA)).collect()}
    assert all(got[i].text == data[i] for i in data if i % 2 == 0)
    assert all(got[i].text.split("\n") == passages[i] for i in data if i % 2)
    assert all(r.n_lines - r.n_removed == len(r.text.split("\n")) for r in got.values())


def test_lines_repeated_in_different_places_are_no_passage(spark):
    a, b, c, d = (" ".join(words(70 + i, 20)) for i in range(4))
    data = {1: f"{a}\nx\n{b}", 2: f"{c}\ny\n{d}", 3: f"{a}\n{b}\n{c}\n{d}", 4: "\n".join(["one two"] * 60)}
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows(data), SCHEMA)).collect()}
    assert {i: got[i] for i in (1, 2, 3)} == {i: data[i] for i in (1, 2, 3)}
    assert got[4] == "\n".join(["one two"] * 25)  # the first occurrence of fifty words


def test_repeated_lines_go(spark, odd, empty):
    passage = " ".join(words(3, 60))
    docs = spark.createDataFrame(rows({i: f"start {i}\n{passage}\nend {i}" for i in range(5)}), SCHEMA)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert got[0].text.count(passage) == 1 and all(passage not in got[i].text for i in range(1, 5))
    assert all(got[i].text == f"start {i}\nend {i}" and got[i].n_removed == 1 for i in range(1, 5))
    assert drop_repeated_lines(odd).count() == odd.count() and drop_repeated_lines(empty).count() == 0


def test_columns_of_any_name_survive(spark):
    """Names that the operators might use themselves, with a value per row."""
    names = ["_hash", "_id", "_text_hash", "hash", "id", "row", "nth", "copy", "at", "worded", "toxicity", "overlap", "_at", "text_hash", "component"]
    texts = {i: " ".join(words(i // 2, 40)) for i in range(20)}
    base = spark.createDataFrame(rows(texts), SCHEMA)
    docs = base.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for changed in (drop_near_duplicates(docs), mix_documents(docs), assign_shards(docs, 5)):
        assert set(docs.columns) <= set(changed.columns) and changed.count() > 0
        assert changed.where(" or ".join(f"`{n}` != concat('{n}', doc_id)" for n in names)).count() == 0


def test_a_language_that_repeats_one_text_is_learned(spark):
    texts = [(i, "der hund und die katze" if i % 2 else "the dog and the cat " + " ".join(words(i, 9)), "de" if i % 2 else "en")
             for i in range(12_000)]
    known = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert set(language_profiles(known)) == {"de", "en"}


def test_repeated_lines_of_very_long_texts(spark):
    long = "\n".join(f"line {i} of a long text" for i in range(30_000))
    docs = spark.createDataFrame([(1, long), (2, "before\n" + long)], "doc_id long, text string")
    kept = {r["doc_id"]: (r["n_lines"], r["n_removed"]) for r in drop_repeated_lines(docs).collect()}
    assert kept == {1: (30_000, 0), 2: (30_001, 30_000)}
