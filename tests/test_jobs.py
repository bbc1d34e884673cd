"""Jobs without a SQL statement, checked against brute-force versions, round trips and properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from capitrack import jobs
from capitrack.plans import funding, harvest, history, quality, reports, tracker
from capitrack.sources.store import read_latest
from capitrack.sources.tables import Tables
from capitrack.streaming import harvest_stream
from tests.conftest import data_root


def root(folder="sf0.001"):
    return os.path.join(data_root(), folder)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_grouped_fold_equals_folder_by_folder_merges(spark, scratch):
    t = Tables(spark, root())
    fast = harvest_stream.incremental_harvest(spark, root(), f"{scratch}/fast")
    slow = harvest_stream.fold_folder_by_folder(t.form_rows, t.form_headers, t.form_basic, t.history,
                                                f"{scratch}/slow")
    assert same_rows(fast.select(*slow.columns), slow)


def test_streamed_snapshot_equals_batch_snapshot(spark, scratch):
    t = Tables(spark, root("odd"))
    snap = harvest_stream.snapshot_stream(spark, root("odd"), scratch)
    assert same_rows(snap, history.current_snapshot(t.history))
    again = harvest_stream.snapshot_stream(spark, root("odd"), scratch)
    assert same_rows(again, snap)


def test_merge_is_idempotent(spark):
    t = Tables(spark, root("odd"))
    upload = harvest.prepare_upload(t.form_headers, t.form_rows, t.form_basic, t.history)
    once = history.merge_history(upload, t.history, "2026-04-01")
    twice = history.merge_history(upload, once.drop("event_id"), "2026-04-01")
    assert same_rows(once, twice)


def test_repartitioning_changes_nothing(spark):
    t = Tables(spark, root("odd"))
    a = history.current_snapshot(t.history)
    b = history.current_snapshot(t.history.repartition(7, "seq"))
    assert same_rows(a, b)


def test_report_file_round_trip(spark, scratch):
    for header in (True, False):
        rows = jobs.history_report(spark, root("odd"))
        path = f"{scratch}/report-{header}"
        reports.write_report(rows, path, header)
        back = reports.read_report(spark, path, rows.schema, header)
        assert same_rows(back, rows)
    # Text with a newline, quotes, an empty string and a NULL (made up for the test).
    odd_text = spark.createDataFrame([(1, 'line one\nline "two"'), (2, ""), (3, None), (4, "é, à")],
                                     "k int, v string")
    reports.write_report(odd_text, f"{scratch}/text")
    assert same_rows(reports.read_report(spark, f"{scratch}/text", odd_text.schema), odd_text)


def test_export_replaces_only_chosen_boards(spark, scratch):
    out = f"{scratch}/export"
    rows = jobs._tracker_rows(Tables(spark, root("sf0.01")))
    boards = sorted({r[0] for r in rows.select("board_number").distinct().collect()})
    first = tracker.export_partitions(rows, out)
    assert first.count() == len(boards)
    chosen = boards[:2]
    changed = rows.where(F.col("board_number").isin(*chosen)).withColumn("meeting_minutes", F.lit("new"))
    tracker.export_partitions(changed, out, chosen=chosen)
    back = read_latest(spark, out)
    assert back.where(F.col("board_number").isin(*chosen) & (F.col("meeting_minutes") != "new")).count() == 0
    assert back.where(~F.col("board_number").isin(*chosen)).count() == rows.where(
        ~F.col("board_number").isin(*chosen)).count()


def test_per_board_summary_equals_separate_runs(spark):
    report = Tables(spark, root("sf0.01")).period_report
    together = funding.apply_per_group(report, "board_number")
    boards = [r[0] for r in quality.period_rows(report).select("board_number").distinct().limit(3).collect()]
    for b in boards:
        alone = funding.funding_summary(report.where(F.col("board_number") == b))
        mine = together.where(F.col("board_number") == b).drop("board_number")
        got = sorted((r.timing, r.source, r.projects, round(r.current_funding, 2)) for r in mine.collect())
        want = sorted((r.timing, r.source, r.projects, round(r.current_funding, 2)) for r in alone.collect())
        assert got == want


def test_harvest_stops_when_nothing_passes(spark, scratch):
    t = Tables(spark, root())
    headers = t.form_headers.withColumn("error_count", F.lit(None).cast("int"))
    upload = harvest.prepare_upload(headers, t.form_rows, t.form_basic, t.history)
    with pytest.raises(RuntimeError):
        harvest.require_any_passed(upload)


def test_harvest_run_is_repeatable(spark, scratch):
    a = jobs.harvest_run(spark, root(), store=f"{scratch}/a")
    b = jobs.harvest_run(spark, root(), store=f"{scratch}/b")
    assert same_rows(a, b)
    assert a.groupBy("project_id", "date_meeting").count().where("count > 1").count() == 0


def test_bundles_are_bounded_and_complete(spark):
    t = Tables(spark, root("sf0.01"))
    parts = jobs._bundle_parts(t, jobs._tracker_rows(t))
    bundle = tracker.board_bundle(t.boards, parts, chunk_rows=5)
    sizes = bundle.select(F.size(F.from_json("rows_json", "array<string>")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 5
    assert bundle.select("board_number").distinct().count() == t.boards.count()


def test_outbox_is_stable_across_runs(spark):
    a = jobs.notification_outbox(spark, root("sf0.01")).select("message_id")
    b = jobs.notification_outbox(spark, root("sf0.01")).select("message_id")
    assert same_rows(a, b)
    assert a.distinct().count() == a.count()


def test_stream_snapshot_over_batches_with_late_rows_and_restart(spark, scratch):
    t = Tables(spark, root("odd"))
    h = t.history
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    # Newest harvests arrive first; older and undated rows arrive in later batches.
    parts = [h.where(F.col("date_harvest") >= "2024-01-01"), h.where(F.col("date_harvest") < "2024-01-01"),
             h.where(F.col("date_harvest").isNull())]

    def deliver(df, i):
        stage = os.path.join(scratch, f"stage{i}")
        df.coalesce(1).write.parquet(stage)
        (part,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
        target = os.path.join(inbox, f"history-{i}.parquet")
        os.rename(os.path.join(stage, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    for i, df in enumerate(parts):
        deliver(df, i)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(h.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    harvest_stream.maintain_snapshot(stream, store, ckpt)
    first = harvest_stream.latest_snapshot(spark, store, h.schema)
    assert same_rows(first, history.current_snapshot(h))
    assert len([d for d in os.listdir(os.path.join(store, "snapshot")) if d.startswith("v=")]) >= 3
    # A restart picks up only the new file: exact copies of stored rows change nothing.
    deliver(h.limit(50), 3)
    stream = spark.readStream.schema(h.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    harvest_stream.maintain_snapshot(stream, store, ckpt)
    assert same_rows(harvest_stream.latest_snapshot(spark, store, h.schema), first)


def test_incremental_harvest_over_split_batches_and_restart(spark, scratch):
    t = Tables(spark, root())
    rows = t.form_rows
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    # Rows of the same folder land in different files, so one folder spans several micro-batches.
    parts = [rows.where(F.col("seq") % 3 == k) for k in range(3)]
    for i, df in enumerate(parts):
        stage = os.path.join(scratch, f"stage{i}")
        df.coalesce(1).write.parquet(stage)
        (part,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
        target = os.path.join(inbox, f"form_rows-{i}.parquet")
        os.rename(os.path.join(stage, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    harvest_stream.harvest_from_stream(stream, t.form_headers, t.form_basic, t.history, store, ckpt)
    got = harvest_stream.latest_history(spark, store)
    slow = harvest_stream.fold_folder_by_folder(rows, t.form_headers, t.form_basic, t.history,
                                                os.path.join(scratch, "slow"))
    assert same_rows(got.select(*slow.columns), slow)
    assert len([d for d in os.listdir(os.path.join(store, "history")) if d.startswith("v=")]) == 3
    assert len([d for d in os.listdir(os.path.join(store, "snapshot")) if d.startswith("v=")]) == 3
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    harvest_stream.harvest_from_stream(stream, t.form_headers, t.form_basic, t.history, store, ckpt)
    assert same_rows(harvest_stream.latest_history(spark, store), got)


def test_rows_without_a_board_are_a_group(spark):
    report = Tables(spark, root("odd")).period_report
    got = funding.apply_per_group(report, "board_number").where("board_number is null").drop("board_number")
    want = funding.funding_summary(report.where("board_number is null"))
    assert want.count() > 0
    key = lambda r: (r.timing, r.source)
    for a, b in zip(sorted(got.collect(), key=key), sorted(want.collect(), key=key), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])
