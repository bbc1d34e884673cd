"""Stored tables: versions, parts, key checks, upserts, and the jobs' storing steps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from capitrack import jobs
from capitrack.plans import harvest, history, tracker
from capitrack.sources import store
from capitrack.sources.tables import Tables, schema_of
from tests.conftest import data_root


def root(folder="sf0.001"):
    return os.path.join(data_root(), folder)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_and_key_refusal(spark, scratch):
    table = os.path.join(scratch, "t")
    assert store.read_latest(spark, table) is None
    one = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    store.write_version(one, table, ["k"])
    assert same_rows(store.read_latest(spark, table, one.schema), one)
    dup = spark.createDataFrame([("a", 1), ("a", 3)], "k string, v int")
    with pytest.raises(ValueError):
        store.write_version(dup, table, ["k"])
    null_key = spark.createDataFrame([(None, 1)], "k string, v int")
    with pytest.raises(ValueError):
        store.write_version(null_key, table, ["k"])
    assert same_rows(store.read_latest(spark, table, one.schema), one)
    assert spark.read.parquet(f"{table}/latest").count() == 1


def test_parts_are_replaced_one_by_one(spark, scratch):
    """Only chosen parts change, one without rows becomes empty, and old versions stay readable."""
    table = f"{scratch}/t"
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c d", 3), (None, 4), ("x/y=z", 5)], "k string, v int")
    store.write_parts(first, table, store.value_part("k"))
    assert same_rows(store.read_latest(spark, table), first) and {"a", "b", "c d"} < store.stored_parts(spark, table)
    folders = set(os.listdir(table))
    new = spark.createDataFrame([("a", 10)], "k string, v int")
    store.write_parts(new, table, store.value_part("k"), ["k"], replaced={"a", "b"})
    (added,) = [f for f in set(os.listdir(table)) - folders if f.startswith("v=")]
    assert [f for f in os.listdir(f"{table}/{added}") if "=" in f] == ["stored_part=a"]
    assert same_rows(store.read_latest(spark, table), first.where("v > 2").union(new))
    assert store.read_latest(spark, table, parts={"b"}).count() == 0
    with pytest.raises(ValueError):
        store.write_parts(new.union(new), table, store.value_part("k"), ["k"], replaced={"a"})
    assert store.read_latest(spark, table, parts={"a"}).collect() == new.collect()


def test_new_columns_change_no_stored_row(spark, scratch):
    store.write_parts(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), scratch, store.value_part("k"))
    files = {f for _, _, names in os.walk(scratch) for f in names if f.startswith("part-")}
    wide = store.widen(spark, scratch, [("w", "decimal(5,1)"), ("v", "int")])
    assert sorted(map(tuple, wide.collect())) == [("a", 1, None), ("b", 2, None)]
    assert wide.schema["w"].dataType.simpleString() == "decimal(5,1)"
    added = {f for d, _, names in os.walk(scratch) for f in names if f.startswith("part-") and "/v=" in d and "/index/" not in d}
    assert added <= files
    with pytest.raises(ValueError):
        store.widen(spark, scratch, [("v", "string")])


def test_a_small_upload_rewrites_only_its_projects_parts(spark, scratch):
    """The second merge of one project's row touches one part, and equals a merge into all of history."""
    t = Tables(spark, root())
    upload = harvest.prepare_upload(t.form_headers, t.form_rows, t.form_basic, t.history)
    _, merged, _ = jobs._merge_stored(spark, upload.limit(0), t.history, "2026-04-01", scratch)
    one = upload.where(F.col("project_id") == upload.agg(F.min("project_id")).first()[0])
    before = merged.drop("event_id")
    want = history.merge_history(one, before, "2026-04-01")
    _, written, touched = jobs._merge_stored(spark, one, t.history, "2026-04-01", scratch)
    assert len(touched) == 1 and written.count() < want.count()
    assert same_rows(store.read_latest(spark, f"{scratch}/history"), want)


def test_merged_history_lies_by_part_after_one_shuffle(spark):
    """Merged rows can be written part by part as they lie; repeated rows and a project without id stay what they were."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_of("history"))
    empty = spark.createDataFrame([], columns)
    stored = spark.range(300).select((F.col("id") % 100).cast("string").alias("project_id"), F.col("id").alias("seq"),
                                     F.date_add(F.lit("2025-01-01"), (F.col("id") / 100).cast("int")).alias("date_meeting"))
    nameless = stored.where("seq = 7").withColumn("project_id", F.lit(None).cast("string"))
    stored = empty.unionByName(stored.union(stored).union(nameless), allowMissingColumns=True)
    merged = history.merge_history(stored.where("project_id = '5'").withColumn("date_harvest", F.lit("2025-03-01").cast("date")), stored, "2025-03-01")
    parts = merged.groupBy(F.spark_partition_id()).agg(F.countDistinct(store.project_part()).alias("parts"))
    assert parts.agg(F.max("parts")).first()[0] == 1
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert merged.count() == 301 and merged.where("project_id is null and event_id is null and seq = 7").count() == 1
    assert [tuple(r) for r in merged.where("project_id = '5'").select("event_id", "seq", F.col("date_harvest").isNotNull()).sort("seq").collect()] == [
        ("5|1", 5, True), ("5|2", 105, True), ("5|3", 205, True)]


def test_versions_of_newly_harvested_projects_equal_a_full_rebuild(spark, scratch):
    h = Tables(spark, root()).history
    days = sorted(r[0] for r in h.select("date_harvest").distinct().collect() if r[0])
    os.makedirs(f"{scratch}/earlier")
    h.where((F.col("date_harvest") < F.lit(days[-3])) | F.col("date_harvest").isNull()).write.parquet(f"{scratch}/earlier/history.parquet")
    jobs.row_versions(spark, f"{scratch}/earlier", store=scratch)
    again = jobs.row_versions(spark, root(), store=scratch, since=days[-3])
    assert same_rows(again, jobs.row_versions(spark, root()))


def test_upsert_inserts_and_replaces(spark, scratch):
    table = os.path.join(scratch, "t")
    store.upsert_version(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), table, ["k"])
    store.upsert_version(spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int"), table, ["k"])
    got = sorted(tuple(r) for r in store.read_latest(spark, table).collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]


def test_snapshot_table_replaced(spark, scratch):
    snap = jobs.current_snapshot(spark, root(), store=scratch)
    stored = store.read_latest(spark, f"{scratch}/snapshot")
    assert same_rows(stored.select(*snap.columns), snap)
    assert stored.count() == Tables(spark, root()).history.select("project_id").distinct().count()


def test_key_check_refuses_to_store_repeated_keys(spark, scratch):
    found = jobs.table_key_check(spark, root())
    if found.count():
        with pytest.raises(ValueError):
            jobs.table_key_check(spark, root(), store=scratch)
        assert store.read_latest(spark, f"{scratch}/history") is None


def test_merged_history_stored_with_unique_key(spark, scratch):
    merged = jobs.merge_history(spark, root(), store=scratch)
    stored = store.read_latest(spark, f"{scratch}/history")
    assert stored.groupBy("project_id", "date_meeting").count().where("count > 1").count() == 0
    assert stored.count() == merged.count()


def test_board_minutes_upsert_is_repeatable(spark, scratch):
    first = jobs.general_minutes(spark, root(), store=scratch)
    jobs.general_minutes(spark, root(), store=scratch)
    assert same_rows(store.read_latest(spark, f"{scratch}/board_minutes"), first)


def test_tracker_datasets_written_per_chosen_board(spark, scratch):
    rows = jobs.tracker_regeneration(spark, root())
    boards = [r.board_number for r in rows.select("board_number").distinct().limit(2).collect()]
    jobs.tracker_regeneration(spark, root(), store=scratch, boards=boards)
    written = store.read_latest(spark, f"{scratch}/tracker")
    assert {r.board_number for r in written.select("board_number").distinct().collect()} == set(boards)
    parts = {r.part for r in written.select("part").distinct().collect()}
    assert {"tracker_rows", "headings", "general_minutes"} <= parts


def test_gate_stops_when_nothing_passes(spark):
    t = Tables(spark, root())
    assembled = harvest.assemble_upload(t.form_headers, t.form_rows, t.form_basic)
    none_saved = t.form_headers.withColumn("error_count", F.lit(None).cast("int"))
    gated = harvest.gate_upload(assembled, none_saved, t.history)
    with pytest.raises(Exception):
        harvest.require_any_passed(gated)


def test_export_per_analyst(spark, scratch):
    out = jobs.partitioned_export(spark, root(), out_dir=f"{scratch}/by_analyst", by="analyst")
    rows = jobs.tracker_rows(spark, root())
    assert out.agg(F.sum("rows")).first()[0] == rows.count()
    analysts = {r.analyst or "~none" for r in out.collect()}
    assert len(analysts) > 2 and store.stored_parts(spark, f"{scratch}/by_analyst") == analysts


def test_a_chosen_board_without_rows_reads_back_empty(spark, scratch):
    rows = jobs.tracker_rows(spark, root()).select("project_id", "board_number")
    board, other = [r[0] for r in rows.select("board_number").distinct().limit(2).collect()]
    tracker.export_partitions(rows, scratch)
    left = rows.where(F.col("board_number") != board)
    written = tracker.export_partitions(left, scratch, chosen=[board, other])
    assert [r.board_number for r in written.collect()] == [other]
    assert same_rows(store.read_latest(spark, scratch), left)


def test_schema_evolution_and_sync_store(spark, scratch):
    jobs.evolve_schema(spark, root(), store=scratch)
    catalog = {r.column_name: r.data_type for r in store.read_latest(spark, f"{scratch}/catalog").collect()}
    assert catalog == {"risk_rating": "string", "cost_fte": "decimal(18,2)"}
    stored = store.read_latest(spark, f"{scratch}/history")
    assert {"risk_rating", "cost_fte"} <= set(stored.columns)
    assert stored.where(F.col("risk_rating").isNotNull()).count() == 0
    jobs.snapshot_sync(spark, root(), store=scratch)
    snap = store.read_latest(spark, f"{scratch}/snapshot")
    assert same_rows(snap, history.current_snapshot(Tables(spark, root()).history))


def test_cycle_rebuilds_the_tracker_from_the_merged_history(spark, scratch):
    rows = jobs.tracker_cycle(spark, root(), store=scratch)
    merged = store.read_latest(spark, f"{scratch}/history")
    snap = history.current_snapshot(merged.drop("event_id")).select("project_id", F.col("date_meeting").alias("latest"))
    assert rows.count() == jobs.active_projects(spark, root()).count()
    assert rows.join(snap, "project_id").where("not date_meeting <=> latest").count() == 0
    assert store.read_latest(spark, f"{scratch}/tracker").count() > 0
    with pytest.raises(RuntimeError):
        jobs.tracker_cycle(spark, root(), folder="1999-01-01", store=f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")
