"""Hand-worked cases: appended events, seeded projects, comments, notices, past minutes and repeated harvests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from capitrack import jobs
from capitrack.plans import harvest, history, quality, reports, tracker
from capitrack.sources import store
from capitrack.sources.tables import Tables, schema_of
from capitrack.streaming import harvest_stream
from tests.conftest import data_root


def root(folder="sf0.001"):
    return os.path.join(data_root(), folder)


def rows_of(spark, name, *rows):
    """A small table made up for the test; columns not given are NULL."""
    schema = spark.createDataFrame([], schema_of(name)).schema
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def test_new_events_carry_the_last_known_attributes(spark):
    day = dt.date(2024, 1, 1)
    events = rows_of(
        spark, "project_events",
        {"project_id": "1-001", "event_number": 1, "event_date": day, "result": "Approved", "project_description": "New school",
         "cumulative_funding": Decimal(500)},
        {"project_id": "1-001", "event_number": 2, "event_date": day, "project_description": "Larger school"},
        {"project_id": "1-002", "event_number": 1, "event_date": day})
    projects = rows_of(spark, "projects", {"project_id": "1-001"}, {"project_id": "1-002"}, {"project_id": "1-003"})
    new = spark.createDataFrame([(p, "Update") for p in ("1-001", "1-002", "1-003", "unknown")], "project_id string, event_type string")
    out = harvest.append_events(events, new, projects, "2026-04-01")
    added = {r.project_id: r for r in out.where("event_type = 'Update'").collect()}
    assert out.count() == 6 and set(added) == {"1-001", "1-002", "1-003"}
    first = added["1-001"]
    assert (first.event_id, first.result, first.project_description) == ("1-001|3", "Approved", "Larger school")
    assert (first.cumulative_funding, first.funding_total, first.scope_otg_added) == (500, 0, 0)
    assert (added["1-002"].event_number, added["1-002"].result, added["1-002"].cumulative_funding) == (2, None, 0)
    assert added["1-003"].event_id == "1-003|1"


def test_seeding_leaves_known_projects_as_they_are(spark):
    t = Tables(spark, root())
    before = history.current_snapshot(t.history)
    after = jobs.seed_projects(spark, root())
    assert before.exceptAll(after.select(before.columns)).count() == 0
    added = after.join(before, "project_id", "left_anti")
    expected = (t.projects.where("date_atp is not null").select("project_id")
                .union(t.approved_projects.select("project_id")).distinct().join(before, "project_id", "left_anti"))
    assert added.count() == expected.count()
    assert added.where("construction_status != 'Planning' or date_meeting is null").count() == 0
    assert added.where("date_construction is not null and board_number is not null").count() > 0


def test_comments_cover_overdrawn_funding_and_missing_boards(spark):
    report = rows_of(spark, "period_report", {
        "project_id": "1-001", "period": "2023-24", "construction_status": "Complete ",
        "fdk_funding": Decimal(10), "fdk_remaining": Decimal(50)})
    notes = {r.column_name: r for r in quality.cell_annotations(report, Tables(spark, root()).boards).collect()}
    overdrawn = notes["fdk_remaining"]
    assert "FDK remaining is more than its funding" in overdrawn.comment and "FDK remaining is more than FDK funding" in overdrawn.comment
    assert (overdrawn.sheet, overdrawn.row, overdrawn.col) == ("Funding", 8, report.columns.index("fdk_remaining") + 1)


def test_past_minutes_leave_a_gap_for_a_missed_meeting(spark):
    def met(project, month, text):
        return {"project_id": project, "board_number": Decimal(1), "date_meeting": dt.date(2025, month, 1),
                "date_harvest": dt.date(2025, month, 9), "seq": month, "meeting_minutes": text}

    past = rows_of(spark, "history", met("1-001", 1, "a"), met("1-001", 3, "c"), met("1-002", 2, "b"))
    row = tracker.with_past_minutes(spark.createDataFrame([("1-001",)], "project_id string"), past).first()
    assert [row[f"meeting_minutes_minus_{i}"] for i in (1, 2, 3, 4, 24)] == ["c", None, "a", None, None]


def test_outbox_holds_every_kind_of_notice(spark):
    out = jobs.notification_outbox(spark, root("sf0.01"))
    kinds = {r.kind for r in out.select("kind").distinct().collect()}
    assert {"analyst", "manager", "critical_changes", "removal"} <= kinds
    assert ("folder_alert" in kinds) == (jobs.manifest_audit(spark, root("sf0.01")).count() > 0)


def test_harvests_of_two_folders_build_on_each_other(spark, scratch):
    manifest = Tables(spark, root()).manifest
    latest, before = harvest.latest_folder(manifest)
    jobs.harvest_run(spark, root(), folder=before, store=scratch)
    earlier = store.read_latest(spark, f"{scratch}/history")
    jobs.harvest_run(spark, root(), folder=str(latest), store=scratch)
    later = store.read_latest(spark, f"{scratch}/history")
    keys = ["project_id", "date_meeting"]
    assert earlier.select(keys).exceptAll(later.select(keys)).count() == 0
    assert len([d for d in os.listdir(f"{scratch}/history") if d.startswith("v=")]) == 2
    minutes = store.read_latest(spark, f"{scratch}/board_minutes")
    assert minutes.groupBy("key").count().where(F.col("count") > 1).count() == 0
    audit = store.read_latest(spark, f"{scratch}/folder_audit")
    assert audit.count() == harvest.manifest_audit(manifest, latest, before).count()


def test_storing_jobs_run_on_odd_tables(spark, scratch):
    jobs.general_minutes(spark, root("odd"), store=scratch)
    keyed, apart = (store.read_latest(spark, f"{scratch}/{name}") for name in ("board_minutes", "minutes_without_board"))
    assert keyed.count() + apart.count() == jobs.general_minutes(spark, root("odd")).count()
    for job in (jobs.current_snapshot, jobs.merge_history, jobs.snapshot_sync, jobs.evolve_schema, jobs.status_transitions,
                jobs.manifest_audit, jobs.gate_upload, jobs.tracker_regeneration, jobs.tracker_rows, jobs.harvest_run):
        assert job(spark, root("odd")).count() >= 0, job.__name__


def test_folding_all_folders_at_once_equals_merging_one_after_another(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 7)]

    def rows(harvests, step):  # made up so that harvests repeat, replace each other and leave fields blank
        return rows_of(spark, "history", *[
            {"project_id": f"1-{p:03}", "seq": i, "date_meeting": days[(i * step + p) % 6], "date_harvest": harvests[(i + p * step) % len(harvests)],
             "record_status": None if (i + p) % 3 else f"status {p}-{i}-{step}", "pre_tender_complete": None if i % 4 else f"{i}-{step}",
             "cost_basis": "Class A", "meeting_minutes": f"{p}-{i}-{step}"}
            for p in range(40) for i in range(p % 9)])

    stored, uploads = rows([*days, None], 5), rows(days[1:5], 1)
    folded = harvest_stream.fold_by_folder(uploads, stored, days[1])
    merged = stored
    for day in days[1:5]:
        merged = history.merge_history(uploads.where(F.col("date_harvest") == day), merged.select(stored.columns), day)
    assert merged.count() == folded.count() > 100
    assert merged.exceptAll(folded).count() == 0
    # Many projects go to Python together; a call for each project would take most of the time.
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan
    # After their one shuffle, rows can be written part by part as they lie.
    parts = folded.groupBy(F.spark_partition_id()).agg(F.countDistinct(store.project_part()).alias("parts"))
    assert plan.count("Exchange ") == 1 and parts.agg(F.max("parts")).first()[0] == 1


def test_reporting_rebuilds_history_once_and_reads_it_back(spark, scratch):
    recency = jobs.reporting_run(spark, root(), out_dir=scratch)
    past = history.rebuild_history(Tables(spark, root()).history)
    for name, rows in (("history", past), ("snapshot", history.current_snapshot(past))):
        stored = store.read_latest(spark, f"{scratch}/{name}", rows.schema)
        assert stored.count() == rows.count() and stored.exceptAll(rows).count() == 0
    past = Tables(spark, root()).history
    changes = history.critical_changes(past)
    written = spark.read.schema(changes.schema).parquet(f"{scratch}/critical_changes")
    assert written.count() == changes.count() > 0 and written.exceptAll(changes).count() == 0
    t = Tables(spark, root())
    report = reports.history_report(past, tracker.funding_residual(t.projects, t.boards))
    written = reports.read_report(spark, f"{scratch}/history_report", report.schema)
    assert written.count() == report.count() and written.exceptAll(report).count() == 0
    # The returned rows come from the stored snapshot; no row is chosen again.
    assert "row_number" not in recency._jdf.queryExecution().optimizedPlan().toString()
