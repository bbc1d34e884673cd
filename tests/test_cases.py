"""Hand-worked cases: small invented rows built here, with the results each rule must give."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from capitrack.functions.dates import parse_form_date, serial_to_date
from capitrack.functions.text import board_from_file, board_from_label, board_text
from capitrack.operators.columns import add_columns, infer_types, null_profile
from capitrack.plans import funding, harvest, history, quality, reports, status, tracker
from capitrack.sources.tables import schema_of

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def hist_df(spark, records):
    """History rows from dicts; absent columns are NULL."""
    schema = schema_of("history")
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def events_df(spark, records):
    schema = schema_of("project_events")
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def test_form_dates(spark):
    df = spark.createDataFrame([(" 2024-04-15 ",), ("45000",), ("45000.5",), ("Jan. 12 2025",), ("June 3 2024",),
                                ("N/A",), ("2024-02-30",), ("Sept. 3 2024",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_form_date("t")).collect()]
    assert got == [D(2024, 4, 15), D(2023, 3, 15), D(2023, 3, 15), D(2025, 1, 12), D(2024, 6, 3),
                   None, None, None, None]


def test_serials_count_from_day_0_either_way(spark):
    df = spark.createDataFrame([(-1.0,), (-0.5,), (0.0,), (2958465.9,), (2958466.0,), (-693593.0,), (-693594.0,), (None,)], "n double")
    assert [r[0] for r in df.select(serial_to_date("n")).collect()] == [
        D(1899, 12, 29), D(1899, 12, 29), D(1899, 12, 30), D(9999, 12, 31), None, D(1, 1, 1), None, None]


def test_board_keys(spark):
    df = spark.createDataFrame([("5.1 - North.xlsx", "05.1-001 North")], "f string, l string")
    r = df.select(board_from_file("f"), board_from_label("l"),
                  board_text(F.lit(Decimal("12.0")).cast("decimal(6,1)")),
                  board_text(F.lit(Decimal("5.1")).cast("decimal(6,1)"))).first()
    assert r[0] == Decimal("5.1") and r[1] == Decimal("5.1") and r[2] == "12" and r[3] == "5.1"


APPROVAL_CASES = [
    # (events as (type, date), date_construction, pre expected, post expected)
    ([("Pre-Tender Budget (Within)", D(2025, 1, 10)), ("Post-Tender Budget", D(2025, 6, 1))], None,
     "2025-01-10 (Within Budget)", "2025-06-01 (Additional Funding)"),
    ([("Pre-Tender Budget (Within)", D(2025, 1, 10)), ("Pre-Tender Budget", D(2025, 2, 10))], D(2025, 12, 1),
     "2025-02-10 (Additional Funding)", "MISSING"),
    ([("Pre-Tender Budget", D(2025, 1, 10)), ("Pre-Tender Budget (Within)", D(2025, 1, 10))], None,
     "2025-01-10 (Additional Funding)", "Not Yet Approved"),
    ([("Post-Tender Budget (Within)", D(2025, 6, 1))], None, "Not Yet Approved", "2025-06-01 (Within Budget)"),
    ([("ATP", D(2024, 5, 1))], D(2025, 1, 1), "Not Necessary", "Not Necessary"),
    ([], D(2026, 2, 28), "MISSING", "MISSING"),
    ([], D(2026, 3, 1), "Not Yet Approved", "Not Yet Approved"),
]


def test_approval_status_cases(spark):
    ev, hist, want = [], [], {}
    for i, (events, built, pre, post) in enumerate(APPROVAL_CASES):
        pid = f"P{i}"
        for n, (etype, day) in enumerate(events, start=1):
            ev.append({"project_id": pid, "event_number": n, "event_type": etype, "event_date": day})
        hist.append({"project_id": pid, "seq": i, "board_number": Decimal("1.0"), "date_meeting": D(2025, 1, 1),
                     "date_harvest": D(2025, 1, 2), "date_construction": built})
        want[pid] = (pre, post)
    h = hist_df(spark, hist)
    included = h.select("project_id")
    out = status.approval_status(events_df(spark, ev), history.current_snapshot(h), included, "2026-03-01")
    got = {r.project_id: (r.pre_tender_complete, r.post_tender_complete) for r in out.collect()}
    assert got == want


def test_legacy_pre_tender_missing_when_post_exists(spark):
    ev = events_df(spark, [{"project_id": "P", "event_number": 1, "event_type": "Post-Tender Budget (Within)",
                            "event_date": D(2025, 6, 1)}])
    h = hist_df(spark, [{"project_id": "P", "seq": 1, "date_meeting": D(2025, 1, 1), "date_harvest": D(2025, 1, 2)}])
    commitments = spark.createDataFrame([], schema_of("commitments"))
    out = status.tender_status_legacy(ev, history.current_snapshot(h), commitments, h.select("project_id"),
                                      "2026-03-01", "2025-07-01").first()
    assert out.pre_tender_complete == "MISSING"
    assert out.post_tender_complete == "2025-06-01 (Within Budget)"
    assert out.pretender_package_type is None


def test_clean_values_cases(spark):
    rows_ = spark.createDataFrame(
        [("p", 1, "approx 12,500 sq ft", "45000"), ("p", 2, "N/A", "2025-01-01"), ("p", 3, "TBD", "45000.5")],
        "path string, seq long, square_footage_new string, date_construction string")
    rows_ = rows_.select("*", *[F.lit(None).cast("string").alias(c) for c in
                                ("square_footage_reno", "date_site_purchase", "date_substantial_completion",
                                 "date_opening", "date_completion", "cost_land", "cost_building", "cost_total")])
    headers = spark.createDataFrame([("p", "2023-03-15")], "path string, date_meeting string")
    out = harvest.clean_values(rows_, headers)
    got = rows(out, "seq", "square_footage_new", "date_construction", "construction_status")
    assert got == [(1, 12500.0, D(2023, 3, 15), "Under Construction"), (2, None, None, None),
                   (3, None, D(2023, 3, 15), "Under Construction")]


def test_merge_history_last_harvest_wins_and_fills(spark):
    stored = hist_df(spark, [{"project_id": "P", "seq": 1, "date_meeting": D(2025, 1, 10),
                              "date_harvest": D(2025, 1, 15), "meeting_minutes": "a"}])
    upload = hist_df(spark, [
        {"project_id": "P", "seq": 2, "date_meeting": D(2025, 1, 10), "date_harvest": D(2025, 3, 1),
         "meeting_minutes": "b", "record_status": "In Progress"},
        {"project_id": "P", "seq": 3, "date_meeting": D(2025, 2, 10), "date_harvest": D(2025, 3, 1),
         "meeting_minutes": "c"},
    ])
    merged = history.merge_history(upload, stored, "2025-03-01")
    assert rows(merged, "event_id", "meeting_minutes", "record_status") == [
        ("P|1", "b", "In Progress"), ("P|2", "c", "In Progress")]
    again = history.merge_history(upload, merged.drop("event_id"), "2025-03-01")
    assert rows(again, "event_id", "meeting_minutes", "record_status") == rows(
        merged, "event_id", "meeting_minutes", "record_status")
    first = history.rebuild_history(stored.unionByName(upload))
    assert rows(first.where(F.col("date_meeting") == D(2025, 1, 10)), "meeting_minutes") == [("a",)]


def test_snapshot_prefers_latest_harvest_over_latest_meeting(spark):
    h = hist_df(spark, [
        {"project_id": "P", "seq": 1, "date_meeting": D(2025, 2, 1), "date_harvest": D(2025, 2, 5)},
        {"project_id": "P", "seq": 2, "date_meeting": D(2025, 1, 1), "date_harvest": D(2025, 3, 5)},
        {"project_id": "P", "seq": 3, "date_meeting": D(2025, 4, 1), "date_harvest": None},
    ])
    assert rows(history.current_snapshot(h), "date_meeting") == [(D(2025, 1, 1),)]


def test_attribute_changes_normalises_postal_codes(spark):
    basic = spark.createDataFrame(
        [("f", 1, "A", "Name A", "1 Main", "Town", "a1a 1a1", 1.0, 2.0),
         ("f", 2, "B", "Name B", "2 Main", "Town", None, 1.0, 2.0)],
        "path string, seq long, project_id string, project_name_official string, location_address string, "
        "location_city string, location_postal_code string, location_latitude double, location_longitude double")
    projects = spark.createDataFrame(
        [("A", "Name A", "1 MAIN", "TOWN", "A1A1A1", 1.0, 2.0), ("B", "Name B", "2 MAIN", "TOWN", "X", 1.0, 2.0)],
        "project_id string, project_name_official string, location_address string, location_city string, "
        "location_postal_code string, location_latitude double, location_longitude double")
    assert rows(harvest.attribute_changes(basic, projects), "project_id") == [("B",)]


def test_status_rules_on_equal_dates(spark):
    h = hist_df(spark, [{"project_id": "P", "seq": 1, "date_meeting": D(2025, 5, 1), "date_harvest": D(2025, 5, 2),
                         "date_construction": D(2025, 5, 1)}])
    assert h.select(history.milestone_status(h)).first()[0] == "Under Construction"
    refreshed = status.refresh_status(history.current_snapshot(h), spark.createDataFrame([], schema_of("project_status")),
                                      "2025-05-01")
    assert refreshed.first().construction_status == "Planning"


def test_first_commitment_compares_numbers(spark):
    c = spark.createDataFrame([("P|10", "P", D(2025, 1, 10)), ("P|2", "P", D(2025, 1, 2))],
                              "event_id string, project_id string, date_construction date")
    assert status.first_commitment(c).first().event_id == "P|2"
    assert status.latest_commitment(c).first().event_id == "P|10"


def test_funding_buckets_keep_boards_apart(spark):
    p = spark.createDataFrame(
        [("a", "X", Decimal("1.0"), "Addition", Decimal("100")), ("b", "X", Decimal("1.0"), "Retrofit", Decimal("50")),
         ("c", "X", Decimal("2.0"), "Addition", Decimal("70"))],
        "project_id string, parent_id string, board_number decimal(6,1), project_type string, funding_total decimal(18,2)")
    got = rows(tracker.funding_by_type(p), "board_number", "funding_construction", "funding_demo", "funding_other_projects")
    assert got == [(Decimal("1.0"), Decimal("150.00"), None, None), (Decimal("2.0"), Decimal("70.00"), None, None)]


def test_minutes_line_up_on_board_slots(spark):
    b = Decimal("1.0")
    h = hist_df(spark, [
        {"project_id": "P", "seq": 1, "board_number": b, "date_meeting": D(2025, 1, 1), "date_harvest": D(2025, 1, 5),
         "meeting_minutes": "jan"},
        {"project_id": "P", "seq": 2, "board_number": b, "date_meeting": D(2025, 3, 1), "date_harvest": D(2025, 3, 5),
         "meeting_minutes": "mar"},
        {"project_id": "Q", "seq": 3, "board_number": b, "date_meeting": D(2025, 2, 1), "date_harvest": D(2025, 2, 5)},
    ])
    slots = tracker.meeting_slots(h)
    assert rows(slots, "slot", "heading") == [(1, "March 01, 2025"), (2, "February 01, 2025"), (3, "January 01, 2025")]
    got = rows(tracker.minutes_wide(h, slots).where(F.col("project_id") == "P"), "slot", "meeting_minutes")
    assert got == [(1, "mar"), (2, None), (3, "jan")]


def test_qa_flags_on_empty_row(spark):
    schema = schema_of("period_report")
    df = spark.createDataFrame([tuple("2023-24" if f.name == "period" else ("P" if f.name == "project_id" else None)
                                      for f in schema.fields)], schema)
    r = quality.qa_checks(df).first().asDict()
    failed = sorted(k for k, v in r.items() if v is False)
    assert failed == ["includes_cost", "status_present"]


def test_overdrawn_rounds_half_to_even(spark):
    schema = schema_of("period_report")
    vals = []
    for pid, rem in (("A", Decimal("100.50")), ("B", Decimal("100.51"))):
        rec = {"project_id": pid, "period": "2023-24", "fdk_funding": Decimal("100"), "fdk_remaining": rem}
        vals.append(tuple(rec.get(f.name) for f in schema.fields))
    out = quality.overdrawn_buckets(spark.createDataFrame(vals, schema))
    assert rows(out, "project_id", "bucket") == [("B", "fdk")]


def test_recency_threshold(spark):
    snap = spark.createDataFrame([("P1", Decimal("1.0"), D(2026, 3, 2)), ("P2", Decimal("2.0"), D(2026, 3, 1))],
                                 "project_id string, board_number decimal(6,1), date_meeting date")
    boards = spark.createDataFrame([(Decimal("1.0"), "Ann"), (Decimal("2.0"), "Ann")],
                                   "board_number decimal(6,1), analyst string")
    got = rows(reports.meeting_recency(snap, boards, "2026-04-01"), "days_since", "recent", "analyst_boards",
               "analyst_recent")
    assert got == [(30, True, 2, 1), (31, False, 2, 1)]


def test_boards_are_counted_per_analyst_in_one_reading(spark):
    """Boards without an analyst are counted together, and the snapshot is read once."""
    days = {1: D(2026, 3, 30), 2: D(2026, 1, 1), 3: D(2026, 3, 31), 4: None}
    snap = spark.createDataFrame([(f"P{n}", Decimal(n), day) for n, day in days.items()],
                                 "project_id string, board_number decimal(6,1), date_meeting date")
    boards = spark.createDataFrame([(Decimal(1), "Ann"), (Decimal(2), None)], "board_number decimal(6,1), analyst string")
    found = reports.meeting_recency(snap, boards, "2026-04-01")
    assert sorted(map(tuple, found.select(F.col("board_number").cast("int"), "analyst_boards", "analyst_recent").collect())) == [
        (1, 1, 1), (2, 3, 1), (3, 3, 1), (4, 3, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_latest_rows_give_the_same_snapshots_and_changes(spark):
    """Also where rows tie, repeat, or have no harvest date or project."""
    days = [None, *[D(2025, 1, d) for d in range(1, 5)]]
    h = hist_df(spark, [{"project_id": f"P{p}" if p else None, "seq": i % 3 or None, "date_meeting": days[i * p % 5],
                         "date_harvest": days[(i + p) * (i % 4) % 5], "cost_total": Decimal(i % 7), "record_status": f"{i}"}
                        for p in range(12) for i in range(3 * p + 4)])
    h = h.union(h.where("seq = 1"))
    last = h.agg(F.max("date_harvest")).first()[0]
    latest = history.latest_rows(h, last)
    assert latest.count() < h.count()
    before = F.coalesce(F.col("date_harvest") < F.lit(last), F.lit(True))
    for chosen in (history.critical_changes, history.current_snapshot, lambda rows: history.current_snapshot(rows.where(before))):
        want, got = chosen(h), chosen(latest)
        assert want.count() == got.count() > 0 and want.exceptAll(got).count() == 0


def test_critical_changes_ignore_minutes(spark):
    base = {"board_number": Decimal("1.0"), "date_meeting": D(2025, 1, 1), "cost_total": Decimal("10")}
    h = hist_df(spark, [
        dict(base, project_id="M", seq=1, date_harvest=D(2025, 1, 2), meeting_minutes="x"),
        dict(base, project_id="M", seq=2, date_harvest=D(2025, 1, 3), meeting_minutes="y"),
        dict(base, project_id="C", seq=3, date_harvest=D(2025, 1, 2)),
        dict(base, project_id="C", seq=4, date_harvest=D(2025, 1, 3), cost_total=Decimal("11")),
    ])
    assert rows(history.critical_changes(h), "project_id", "rank") == [("C", 1), ("C", 2)]


def test_allocation_parts_add_up(spark):
    df = spark.createDataFrame([("P", Decimal("20"), Decimal("100"), Decimal("150"))],
                               "project_id string, cc_funding decimal(18,2), total_funding decimal(18,2), "
                               "total_cost decimal(18,2)")
    got = {r.source: (r.current_funding, r.projected_cost) for r in funding.allocate_cost(df).collect()}
    assert got["cc"] == pytest.approx((20.0, 30.0)) and got["school"] == pytest.approx((80.0, 120.0))
    assert got["total"] == pytest.approx((100.0, 150.0))


def test_escalation_ratio_choice(spark):
    r = F.col("reported")
    p = F.col("prior")
    df = spark.createDataFrame([(1.0, 1.2), (1.1, 1.2), (1.1, None), (None, None)], "reported double, prior double")
    ratio = (F.when(r.isNull() & p.isNull(), 1.0).when(p.isNull(), r)
             .when(F.abs(r - 1) < funding.NEAR_ONE, p).otherwise(r))
    assert [x[0] for x in df.select(ratio).collect()] == [1.2, 1.1, 1.1, 1.0]


def test_exposure_floor_and_default(spark):
    ev = events_df(spark, [
        {"project_id": "A", "event_number": 1, "event_type": "ATP", "event_date": D(2021, 1, 1), "funding_cc": Decimal("100")},
        {"project_id": "A", "event_number": 2, "event_type": "Funding Approval", "event_date": D(2021, 2, 1), "funding_cc": Decimal("10")},
        {"project_id": "B", "event_number": 1, "event_type": "ATP", "event_date": D(2021, 1, 1), "funding_cc": Decimal("100")},
        {"project_id": "B", "event_number": 2, "event_type": "Funding Approval", "event_date": D(2021, 2, 1), "funding_cc": Decimal("40")},
    ])
    projects = spark.createDataFrame([("A", Decimal("100")), ("B", Decimal("100")), ("C", Decimal("100"))],
                                     "project_id string, funding_cc decimal(18,2)")
    got = {r.project_id: r.exposure for r in funding.funding_exposure(ev, projects).collect()}
    assert got == pytest.approx({"A": 15.0, "B": 0.0, "C": 25.0})


def test_schema_tools(spark):
    df = spark.createDataFrame([("1", " 2 ", "2024-01-05", "x", None), (None, "", "2024-02-30", "1.5", None)],
                               "a string, b string, c string, d string, e string")
    assert dict(rows(infer_types(df), "column_name", "inferred_type")) == {
        "a": "int", "b": "int", "c": "string", "d": "string", "e": "string"}
    prof = rows(null_profile(df), "position", "column_name", "nulls", "rows")
    assert prof[0] == (1, "a", 1, 2) and prof[4] == (5, "e", 2, 2)
    once = add_columns(df, [("risk_rating", "string")])
    assert add_columns(once, [("risk_rating", "string")]).columns == once.columns
    with pytest.raises(ValueError):
        add_columns(once, [("risk_rating", "int")])


def test_rules_reject_unknown_columns(spark):
    df = spark.createDataFrame([("P", "2023-24", 1)], "project_id string, period string, x int")
    with pytest.raises(ValueError):
        quality.qa_rules(df, [("r", "no_such_column > 1", "m", "pass")])
    with pytest.raises(ValueError):
        quality.qa_rules(df, [("r", "x > 1", None, "pass")])
    assert rows(quality.qa_rules(df, [("r", "x > 1", "m", "pass")]), "project_id", "rule") == [("P", "r")]
