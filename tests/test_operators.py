"""General operators on small rows built here, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from capitrack.functions import dates, numbers, text
from capitrack.operators import aggregates, columns, reshape, rows, windows


def _median(values):
    vals = [v for v in values if v is not None]
    return statistics.median(vals) if vals else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 400)
    # A hot value holding a third of the rows, ties, NULLs and negative numbers.
    values = [rng.choice([None, 7.0, 7.0, 7.0, rng.uniform(-50, 50), float(rng.randint(0, 9))]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = aggregates.exact_median(df, "x", accuracy=20).first()
    assert got.n == sum(v is not None for v in values)
    want = _median(values)
    assert (got.median is None and want is None) or got.median == pytest.approx(want)


def test_exact_median_even_count_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "x double")
    assert aggregates.exact_median(df, "x").first().median == 6.0
    empty = spark.createDataFrame([(None,)], "x double")
    r = aggregates.exact_median(empty, "x").first()
    assert r.n == 0 and r.median is None


def test_strict_string_agg(spark):
    df = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("b", 1, "p"), ("b", 2, None)], "k string, o int, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(aggregates.strict_string_agg("v", F.col("o"), "; ").alias("s")).collect()}
    assert got == {"a": "x; y", "b": None}


def test_replace_first_and_all(spark):
    df = spark.createDataFrame([("a-b-c",), ("none",), (None,)], "s string")
    got = df.select(text.replace_first("s", "-", "+").alias("f"), text.replace_all("s", "-", "+").alias("a"),
                    text.replace_first("s", r"(\w)-", "$1=").alias("g")).collect()
    assert [tuple(r) for r in got] == [("a+b-c", "a+b+c", "a=b-c"), ("none", "none", "none"), (None, None, None)]


def test_separate_drops_extra_and_fills_missing(spark):
    df = spark.createDataFrame([("05 - North - East",), ("12",), ("07-South",), (None,)], "s string")
    got = df.select(*[c.alias(f"p{i}") for i, c in enumerate(text.separate(F.col("s"), r"\s*-\s*", 2))]).collect()
    assert [tuple(r) for r in got] == [("05", "North"), ("12", None), ("07", "South"), (None, None)]


def test_first_match_and_null_if_match(spark):
    df = spark.createDataFrame([("ATP $1,200 then $5",), ("no money",), ("N/A",), (None,)], "s string")
    got = df.select(text.first_match("s", r"\$[0-9][0-9,]*").alias("m"), text.first_match("s", r"(?<=ATP )\S+").alias("w"),
                    text.null_if_match(F.col("s"), "(?i)n/?a").alias("n")).collect()
    assert [tuple(r) for r in got] == [("$1,200", "$1,200", "ATP $1,200 then $5"), (None, None, "no money"),
                                       (None, None, None), (None, None, None)]


def _frac_years(a, b):
    if b < a:
        return -_frac_years(b, a)

    def shift(d, years):
        y = d.year + years
        try:
            return d.replace(year=y)
        except ValueError:
            return d.replace(year=y, day=28)

    whole = b.year - a.year
    if shift(a, whole) > b:
        whole -= 1
    last, nxt = shift(a, whole), shift(a, whole + 1)
    return whole + (b - last).days / (nxt - last).days


def test_fractional_years(spark):
    pairs = [(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 1, 1), dt.date(2020, 7, 1)),
             (dt.date(2023, 5, 10), dt.date(2020, 1, 1)), (dt.date(2021, 3, 1), dt.date(2021, 3, 1)),
             (dt.date(2019, 12, 31), dt.date(2024, 1, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.y for r in df.select(dates.fractional_years(F.col("a"), F.col("b")).alias("y")).collect()]
    assert got == pytest.approx([_frac_years(a, b) for a, b in pairs])
    assert got[0] == 1.0
    nulls = spark.createDataFrame([(None, dt.date(2020, 1, 1))], "a date, b date")
    assert nulls.select(dates.fractional_years(F.col("a"), F.col("b")).alias("y")).first().y is None


def test_shift_months_clamps(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 31),)], "d date")
    got = [r.s for r in df.select(dates.shift_months(F.col("d"), -12).alias("s")).collect()]
    assert got == [dt.date(2023, 2, 28), dt.date(2023, 3, 31)]


def test_if_any_if_all_are_three_valued(spark):
    df = spark.createDataFrame([(1, None), (None, None), (0, 0), (1, 1), (0, None)], "a int, b int")
    got = df.select(rows.if_any(["a", "b"], lambda c: c == 1).alias("any"),
                    rows.if_all(["a", "b"], lambda c: c == 1).alias("all")).collect()
    assert [tuple(r) for r in got] == [(True, None), (None, None), (False, False), (True, True), (None, False)]


def test_filter_regex_null_rule(spark):
    df = spark.createDataFrame([("Pre-Tender Budget",), ("pre-tender budget",), ("ATP",), (None,)], "t string")
    assert rows.filter_regex(df, "t", "pre-tender").count() == 3
    assert rows.filter_regex(df, "t", "pre-tender", keep_null=False).count() == 2
    assert [r.t for r in rows.filter_regex(df, "t", "pre-tender", keep=False).collect()] == ["ATP", None]


def test_keep_groups(spark):
    df = spark.createDataFrame([("a", "ATP"), ("a", "X"), ("b", "ATP"), ("c", "X"), ("c", None), ("d", None),
                                ("d", "ATP")], "k string, t string")
    got = sorted({r.k for r in rows.keep_groups(df, ["k"], min_rows=1, any_of=F.col("t") == "ATP").collect()})
    assert got == ["a", "d"]


def test_slice_and_ties(spark):
    df = spark.createDataFrame([("p", i, d) for i, d in [(1, 5), (2, 9), (3, 9), (4, 1)]] + [("q", 1, 3)],
                               "k string, i int, d int")
    sliced = rows.slice_per_key(df, ["k"], [F.col("i")], offset=1, limit=2)
    assert sorted((r.k, r.i, r.position) for r in sliced.collect()) == [("p", 2, 1), ("p", 3, 2)]
    ties = rows.top_with_ties(df, ["k"], [F.col("d").desc()])
    assert sorted((r.k, r.i) for r in ties.collect()) == [("p", 2), ("p", 3), ("q", 1)]


def test_sort_pins_rows_last(spark):
    df = spark.createDataFrame([(1, "Cancelled", "b"), (1, None, "c"), (1, "Open", "a"), (0, "Cancelled", "z")],
                               "board int, status string, id string")
    out = rows.sort_rows(df, F.col("board"), rows.pin_last(F.col("status") == "Cancelled"), F.col("id"))
    assert [r.id for r in out.collect()] == ["z", "a", "c", "b"]


def test_blank_repeats(spark):
    df = spark.createDataFrame([(1, "One", "p1"), (1, "One", "p2"), (1, "Uno", "p3"), (2, "Two", "p4")],
                               "b int, name string, id string")
    out = windows.blank_repeats(df.withColumn("_b", F.col("b")), ["_b"], [F.col("id")], ["b", "name"], "name")
    assert sorted((r.id, r.b, r.name) for r in out.collect()) == [
        ("p1", 1, "One"), ("p2", None, None), ("p3", 1, "Uno"), ("p4", 2, "Two")]


def test_ratio_to_first(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 30.0), ("b", 1, 0.0), ("b", 2, 5.0), ("c", None, 4.0),
                                ("c", 1, None)], "k string, n int, v double")
    order = F.struct(F.col("n").isNull(), F.col("n"))
    got = {(r.k, r.n): r.r for r in windows.ratio_to_first(df, ["k"], order, "v", "r").collect()}
    assert got[("a", 1)] == 4.0 and got[("a", 2)] == 4.0
    assert got[("b", 1)] is None and got[("c", None)] is None


def test_nest_unnest_round_trip(spark):
    data = [("a", i, f"v{i}") for i in range(7)] + [("b", 0, None)]
    df = spark.createDataFrame(data, "k string, i int, v string")
    nested = reshape.nest_in_chunks(df, ["k"], [F.col("i")], "rows", chunk_rows=3)
    assert sorted((r.k, r.chunk, len(r.rows)) for r in nested.collect()) == [
        ("a", 0, 3), ("a", 1, 3), ("a", 2, 1), ("b", 0, 1)]
    back = reshape.unnest(nested.drop("chunk"), "rows")
    assert sorted(tuple(r) for r in back.collect()) == sorted(data, key=lambda t: (t[0], t[1]))
    parents = spark.createDataFrame([("a",), ("z",)], "k string").join(nested.drop("chunk"), "k", "left")
    kept = reshape.unnest(parents, "rows", keep_empty=True)
    assert ("z", None, None) in [tuple(r) for r in kept.collect()]
    filled = parents.select("k", reshape.null_row_if_empty(F.col("rows"), "struct<i:int,v:string>").alias("rows"))
    assert {r.k: len(r.rows) for r in filled.collect() if r.k == "z"} == {"z": 1}


def test_pivot_and_repivot(spark):
    df = spark.createDataFrame([("p", "atp", 1, True), ("p", "pre", 3, False), ("p", "pre", 2, True), ("q", "atp", 5, None)],
                               "id string, stage string, d int, w boolean")
    best = F.max(F.struct("d", "w"))
    wide = reshape.pivot_wider(df, ["id"], "stage", ["atp", "pre", "post"], {"d": best["d"], "w": best["w"]})
    got = {r.id: r.asDict() for r in wide.collect()}
    assert got["p"] == {"id": "p", "d_atp": 1, "w_atp": True, "d_pre": 3, "w_pre": False, "d_post": None, "w_post": None}
    assert got["q"]["d_atp"] == 5
    report = spark.createDataFrame([("p", 1, 2, 3)], "id string, fdk_funding int, fdk_remaining int, cc_funding int")
    long = reshape.repivot_names(report, ["id"], ["fdk", "cc"], ["funding", "remaining"], "program")
    assert sorted(tuple(r) for r in long.collect()) == [("p", "cc", 3, None), ("p", "fdk", 1, 2)]


def test_select_rename_map_cast(spark):
    df = spark.createDataFrame([(1, "x", " 2.5 ", "a")], "id int, date_a string, cost string, Status string")
    assert columns.select_columns(df, names=["id"], contains=["status"], any_of=["nope"]).columns == ["id", "Status"]
    assert columns.select_columns(df, between=("date_a", "cost")).columns == ["date_a", "cost"]
    assert columns.select_columns(df, of_type=["int"]).columns == ["id"]
    with pytest.raises(ValueError):
        columns.select_columns(df, all_of=["nope"])
    renamed = columns.rename_columns(df, {"cost": "cost_total"}, columns.clean_name)
    assert renamed.columns == ["id", "date_a", "cost_total", "status"]
    assert columns.clean_name("Board Number (Name)") == "board_number_name"
    assert columns.clean_name("projectName") == "project_name"
    cast = columns.cast_columns(df, {"cost": "double", "date_a": "double"}).first()
    assert cast.cost == 2.5 and cast.date_a is None
    mapped = columns.map_columns(df, ["date_a", "Status"], F.upper).first()
    assert (mapped.date_a, mapped.Status) == ("X", "A")


def test_recode_values_dict_and_table(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "v string")
    assert [r.v for r in columns.recode_values(df, "v", {"a": "A", "c": "C"}).collect()] == ["A", "b", None, "C"]
    table = spark.createDataFrame([("b", "B")], "from_value string, to_value string")
    assert sorted(str(r.v) for r in columns.recode_values(df, "v", table).collect()) == ["B", "None", "a", "c"]


def test_numbers(spark):
    df = spark.createDataFrame([(1.0, None, 3.0, 0.125, 0.0)], "a double, b double, c double, h double, z double")
    r = df.select(numbers.row_min("a", "b", "c").alias("lo"), numbers.row_max("a", "b", "c").alias("hi"),
                  numbers.ratio("a", "z").alias("r"), numbers.round_even("h", 2).alias("e"),
                  numbers.near(F.lit(0.1) + F.lit(0.2), F.lit(0.3)).alias("n")).first()
    assert (r.lo, r.hi, r.r, r.e, r.n) == (1.0, 3.0, None, 0.12, True)


def test_spread_numbering_equals_row_number(spark):
    rng = random.Random(11)
    # A hot key with 40% of the rows, a NULL key, ties broken by a unique id.
    data = [("hot" if rng.random() < 0.4 else rng.choice(["a", "b", None]), i, rng.choice([None, 1, 2]))
            for i in range(3000)]
    df = spark.createDataFrame(data, "k string, i int, v int").repartition(5)
    order = [F.col("v").asc_nulls_last(), F.col("i")]
    got = {(r.k, r.i): r.n for r in windows.number_rows_spread(df, ["k"], order, "n").collect()}
    want = {(r.k, r.i): r.n for r in windows.number_rows(df, ["k"], order, "n").collect()}
    assert got == want and len(got) == 3000


def test_catalog_round_trip_and_inferred_casts(spark):
    df = spark.createDataFrame([("p", "12", " 2024-01-05 ", "x")], "id string, n string, d string, s string")
    catalog = [("n", "amount", "int")]
    stored = columns.map_catalog(df, catalog)
    assert stored.columns == ["id", "amount", "d", "s"] and stored.first().amount == 12
    back = columns.map_catalog(stored, columns.invert_catalog(catalog, df.schema))
    assert back.columns == df.columns and back.first().n == "12"
    inferred = {r.column_name: r.inferred_type for r in columns.infer_types(df).collect()}
    assert inferred == {"id": "string", "n": "int", "d": "date", "s": "string"}
    typed = columns.apply_inferred(df, inferred).first()
    assert typed.n == 12 and typed.d == dt.date(2024, 1, 5)


def test_keep_nulls_and_union_all(spark):
    from capitrack.operators.relational import union_all
    df = spark.createDataFrame([(1, None, None), (2, 5, None), (3, 5, 6)], "i int, a int, b int")
    assert sorted(r.i for r in rows.keep_nulls(df, ["a", "b"], how="any").collect()) == [1, 2]
    assert sorted(r.i for r in rows.keep_nulls(df, ["a", "b"], how="all").collect()) == [1]
    stacked = union_all([df.select("i", "a"), df.select("i", "b"), df.select("i")])
    assert stacked.columns == ["i", "a", "b"] and stacked.count() == 9


def test_user_function_per_group(spark):
    from capitrack.plans.funding import apply_pandas_per_group
    # A made-up per-board function: each board's rows ranked by amount, computed in pandas.
    df = spark.createDataFrame([(1.0, "a", 5.0), (1.0, "b", 7.0), (2.0, "c", 1.0)], "board double, id string, x double")

    def rank_in_board(pdf):
        pdf = pdf.sort_values("x", ascending=False)
        pdf["rank"] = range(1, len(pdf) + 1)
        return pdf

    out = apply_pandas_per_group(df, "board", rank_in_board, "board double, id string, x double, rank long")
    assert sorted((r.id, r["rank"]) for r in out.collect()) == [("a", 2), ("b", 1), ("c", 1)]


def test_to_wide_keeps_all_slots(spark):
    from capitrack.plans.tracker import to_wide
    long = spark.createDataFrame([("p", 1, "m1"), ("p", 3, "m3")], "id string, slot int, v string")
    wide = to_wide(long, ["id"], "v", "minutes_", n=4).first()
    assert (wide.minutes_1, wide.minutes_2, wide.minutes_3, wide.minutes_4) == ("m1", None, "m3", None)
