"""Structured Streaming jobs: a continuously maintained snapshot and an incremental harvest.

The snapshot is a stateful streaming aggregation: Spark's state store keeps
each project's best row, and every micro-batch merges the changed projects
into a new snapshot version.  The incremental harvest stages the monthly
form rows as they arrive and, after every micro-batch, folds the projects
that these rows concern, folder by folder, into history and snapshot.
Tables are kept in parts by project, and a batch rewrites only the parts it
touches.  Both checkpoint their progress in the shared folder, so a restart
resumes without loss or double counting, and a replayed batch gives a
version with the same rows.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capitrack.functions.dates import epoch_day, folder_date, parse_form_date
from capitrack.functions.text import board_from_file, file_name
from capitrack.operators.windows import first_per_key, row_digest
from capitrack.plans.harvest import assemble_upload, prepare_upload, upload_for_history
from capitrack.plans.history import CARRIED_FIELDS, DIGEST, current_snapshot, merge_history, recode_cost_basis
from capitrack.session import cut_lineage
from capitrack.sources.store import (PROJECT_TASK, gather_projects, parts_of, project_part, read_latest, stored_parts, write_parts,
                                     write_version)
from capitrack.sources.tables import Tables, schema_of


def _stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of one stored table as a stream, whether it is a single file or a folder of part files."""
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(table).isDirectory():
        return reader.parquet(f"{root}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


# ---------------------------------------------------------------- snapshot

def snapshot_order_key(df: DataFrame) -> Column:
    """The snapshot order as one comparable struct: the greatest is the current row.

    Latest harvest (NULL oldest), then latest meeting, then greatest seq,
    then the row digest: the same total order as :func:`current_snapshot`.
    """
    h, m, q = F.col("date_harvest"), F.col("date_meeting"), F.col("seq")
    return F.struct(h.isNotNull(), h, m.isNotNull(), m, q.isNotNull(), q, row_digest(df))


def maintain_snapshot(rows: DataFrame, store: str, checkpoint: str) -> None:
    """Keep the table ``{store}/snapshot`` current while history rows arrive on the stream ``rows``.

    A streaming aggregation keeps each project's best row in Spark's state
    store (``max_by`` under the snapshot order), so a batch costs its own
    rows plus the projects it touches, and a late correction replaces the
    current row whenever it ranks higher.  No watermark is set: no row is
    ever too late, and the state holds one row per project.  In update mode
    each batch emits only the changed projects; they replace their rows in
    a new version that takes over all parts without a changed project.
    """
    cols = rows.columns
    best = rows.groupBy("project_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "project_id"]), snapshot_order_key(rows)).alias("_row"))
    table, spark = f"{store}/snapshot", rows.sparkSession

    def merge(changed: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(changed.select("project_id", "_row.*").select(*cols))
        touched = None
        if stored_parts(spark, table) is not None:
            touched = parts_of(fresh)
            fresh = read_latest(spark, table, parts=touched).join(fresh.select("project_id"), "project_id", "left_anti").unionByName(fresh)
        write_parts(fresh, table, project_part(), replaced=touched)

    query = (best.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_snapshot(spark: SparkSession, store: str, schema) -> DataFrame:
    """The newest snapshot version written by :func:`maintain_snapshot` (empty before the first batch)."""
    latest = read_latest(spark, f"{store}/snapshot")
    return spark.createDataFrame([], schema) if latest is None else latest


def snapshot_stream(spark: SparkSession, root: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """The current snapshot kept up to date from the history table read as a stream; returns the latest version."""
    rows = _stream_table(spark, root, "history", files_per_batch)
    maintain_snapshot(rows, store, f"{store}/checkpoints/snapshot")
    return latest_snapshot(spark, store, schema_of("history"))


# ---------------------------------------------------------------- incremental harvest

def harvest_from_stream(rows: DataFrame, headers: DataFrame, basic: DataFrame, history: DataFrame,
                        store: str, checkpoint: str) -> None:
    """Fold streamed monthly form rows into history after every micro-batch.

    Each batch is staged under its batch id.  Then the projects it concerns are folded again, folder by
    folder, from their stored ``history`` and all their staged rows; other projects stay as they are.  A batch
    concerns the projects of its rows and those of workbooks whose meeting date it changes (undated ones,
    dated by their board's other workbooks).  The first batch, and one that brings an earlier first folder, folds all.  So the
    versions after the last batch do not depend on how rows were split, and a replayed batch changes nothing.
    """
    spark = rows.sparkSession
    staging, base, table = f"{store}/staged", f"{store}/stored_history", f"{store}/history"
    staged_schema = StructType([*rows.schema.fields]).add("batch", "long").add("part", "string")

    def stage_and_fold(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("part", project_part()).write.mode("overwrite").partitionBy("part").parquet(f"{staging}/batch={batch_id}")
        if stored_parts(spark, base) is None:
            write_parts(history, base, project_part())
            write_version(history.groupBy("board_number").agg(F.max("date_meeting").alias("latest")), f"{store}/board_latest")
        staged = spark.read.schema(staged_schema).parquet(staging)
        dates = _workbook_dates(staged, headers, basic, read_latest(spark, f"{store}/board_latest"))
        # Read back from files, whose size tells Spark whether rows can be joined to them without a shuffle.
        dates = spark.read.schema(dates.schema).parquet(write_version(dates, f"{store}/batch_dates"))
        first = dates.agg(F.min("folder")).first()[0]
        known = read_latest(spark, f"{store}/workbook_dates", dates.schema)
        own, own_basic, touched, kept, kept_snapshot = staged, basic, None, None, None
        if known is not None and known.agg(F.min("folder")).first()[0] == first:
            changed = dates.join(known, ["path", "date_meeting"], "left_anti").select("path")
            concerned = cut_lineage(staged.where(F.col("batch") == batch_id).select("project_id")
                                    .union(staged.join(changed, "path", "left_semi").select("project_id"))
                                    .union(basic.join(changed, "path", "left_semi").select("project_id")).distinct())
            touched = parts_of(concerned)
            own, own_basic = (df.join(concerned, "project_id", "left_semi") for df in (staged.where(F.col("part").isin(*touched)), basic))
            kept, kept_snapshot = (read_latest(spark, t, parts=touched).join(concerned, "project_id", "left_anti")
                                   for t in (table, f"{store}/snapshot"))
        before = read_latest(spark, base, parts=touched)
        if kept is not None:
            before = before.join(concerned, "project_id", "left_semi")
        uploads = _dated_uploads(own.drop("batch", "part"), headers, own_basic, dates, history.schema)
        folded = cut_lineage(fold_by_folder(uploads, before, first))
        current = current_snapshot(folded.drop("event_id"))
        merged = folded if kept is None else gather_projects(kept).drop(PROJECT_TASK).unionByName(folded)
        write_parts(merged, table, project_part(), replaced=touched, gathered=True)
        write_parts(current if kept is None else kept_snapshot.unionByName(current), f"{store}/snapshot", project_part(),
                    replaced=touched)
        # Last, so that a batch cut short before finds the same changes again.
        write_version(dates, f"{store}/workbook_dates")

    query = (rows.writeStream.foreachBatch(stage_and_fold).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_history(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest history version written by :func:`harvest_from_stream`, or None before any batch."""
    return read_latest(spark, f"{store}/history")


def _workbook_dates(rows: DataFrame, headers: DataFrame, basic: DataFrame, board_latest: DataFrame) -> DataFrame:
    """``path``, ``folder`` and ``date_meeting`` of every workbook with rows, as its folder's harvest would date it.

    An undated workbook takes its board's latest meeting in history as it
    stands before the folder is merged: the stored history's latest meeting
    or any form-dated meeting of an earlier folder, whichever is later
    (fallback dates never exceed that maximum, so they cannot raise it).
    """
    filled = rows.select("path", "project_id").union(basic.select("path", "project_id")).where("length(project_id) != 1").select("path")
    saved = headers.where("error_count is not null").join(filled, "path", "left_semi").select(
        "path", board_from_file(file_name("path")).alias("board_number"), folder_date("path").alias("folder"),
        parse_form_date("date_meeting").alias("form"))
    w = Window.partitionBy("board_number").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    folders = saved.groupBy("board_number", "folder").agg(F.max("form").alias("m")).withColumn("day", epoch_day("folder"))
    earlier = folders.select("board_number", "folder", F.max("m").over(w).alias("earlier"))
    return (saved.join(earlier, ["board_number", "folder"], "left").join(board_latest, "board_number", "left")
            .select("path", "folder", F.coalesce("form", F.greatest("earlier", "latest")).alias("date_meeting"))
            .where("date_meeting is not null"))


def _dated_uploads(rows: DataFrame, headers: DataFrame, basic: DataFrame, dates: DataFrame, schema) -> DataFrame:
    """Upload rows of all workbooks in ``dates``, with these dates."""
    assembled = assemble_upload(headers, rows, basic).drop("date_meeting")
    return upload_for_history(assembled.join(dates.select("path", "date_meeting"), "path"), schema)


def _carried(names):
    """Arrow function giving the fields ``names`` of each project's rows after all merges.

    A project's rows are sorted by meeting, and each says from which day's merge to which it was in history.  Every
    merge gives blank fields the value of the meeting before, and a value once given stays with its row.
    """
    def carried(rows: pa.Array) -> pa.Array:
        flat, lengths = rows.flatten(), rows.value_lengths().to_pylist()
        since, until, *fields = (flat.field(c).to_pylist() for c in ("since", "until", *names))
        end = 0
        for n in lengths:
            own, end = range(end, end + n), end + n
            days = sorted({since[i] for i in own})
            spans = [(i, bisect_left(days, since[i]), len(days) if until[i] is None else bisect_left(days, until[i])) for i in own]
            for values in fields:
                known = [None] * len(days)  # after each day's merge, as of the meetings so far
                for i, first, last in spans:
                    if values[i] is None:
                        first = next((day for day in range(first, last) if known[day] is not None), last)
                        values[i] = known[first] if first < last else None
                    known[first:last] = [values[i]] * (last - first)
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(v, pa.string()) for v in fields], names))

    return carried


def fold_by_folder(uploads: DataFrame, history: DataFrame, first) -> DataFrame:
    """History after merging each harvest folder's uploads in ascending folder order.

    Equals running :func:`merge_history` once per folder with ``as_of`` the
    folder date.  Projects are independent once uploads are dated, and so are
    a project's meetings but for the carried fields.  So window functions
    tell for every row which merge brought it into history and which one
    replaced it, all after one shuffle by project, instead of rewriting
    history once per folder.  ``first`` is the first folder of all projects' uploads.
    """
    cols = history.columns
    stored, up = (df.select(*cols).withColumn("_kind", F.lit(kind)) for kind, df in enumerate((history, uploads)))
    start = F.lit(first).cast("date")
    harvested = F.col("date_harvest")
    both = gather_projects(stored.unionByName(up.where(harvested.isNotNull())))
    both = both.withColumn(DIGEST, row_digest(both.select(*cols)))  # after the shuffle, since digests do not compress
    project = [PROJECT_TASK, "project_id"]
    # A merge first drops what was stored from the same harvest.
    again = F.max("_kind").over(Window.partitionBy(*project, "date_harvest")) == 1
    both = both.withColumn("_again", F.when((F.col("_kind") == 0) & again, harvested)).where(~F.coalesce(F.col("_again") == start, F.lit(False)))
    both = both.withColumn("_since", F.when(F.col("_kind") == 1, harvested).otherwise(F.coalesce(start, F.lit("1970-01-01").cast("date"))))
    best = first_per_key(both, [*project, "date_meeting", "_kind", F.when(F.col("_kind") == 1, harvested)],
                         [harvested.desc_nulls_last(), F.col("seq").desc_nulls_last(), F.col(DIGEST).desc()]).drop(DIGEST)
    meeting = Window.partitionBy(*project, "date_meeting")
    best = best.withColumn("_stored", F.max(F.when(F.col("_kind") == 0, harvested)).over(meeting))
    best = best.where((F.col("_kind") == 0) | F.coalesce(harvested >= F.col("_stored"), F.lit(True)))
    best = best.withColumn("_until", F.least("_again", F.lead("_since").over(meeting.orderBy("_since", "_kind"))))

    row = F.struct(F.col("date_meeting").isNull().alias("_undated"), F.col("date_meeting").alias("_meeting"), "_since", "_kind", "_until",
                   F.struct(*cols).alias("row"))
    projects = best.groupBy(*project).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    narrow = F.transform("rows", lambda r: F.struct(r["_since"].alias("since"), r["_until"].alias("until"), *[r["row"][c].alias(c) for c in CARRIED_FIELDS]))
    carried = F.arrow_udf(_carried(CARRIED_FIELDS), "array<struct<" + ",".join(f"{c}:string" for c in CARRIED_FIELDS) + ">>")
    left = F.filter(F.arrays_zip("rows", carried(narrow).alias("carried")), lambda r: r["rows"]["_until"].isNull())
    folded = projects.select(F.posexplode(left).alias("_n", "r")).select(
        "_n", *[F.col(f"r.carried.{c}" if c in CARRIED_FIELDS else f"r.rows.row.{c}") for c in cols])
    event = F.concat(F.col("project_id"), F.lit("|"), (F.col("_n") + 1).cast("string"))
    return recode_cost_basis(folded).select(event.alias("event_id"), *cols)


def incremental_harvest(spark: SparkSession, root: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Fold submissions into history folder by folder as they arrive; returns the newest history version.

    Monthly form rows are read as a stream; headers, basic tables and stored
    history are static.  Late rows are never dropped: a row for an old
    meeting replaces the stored one when harvested later.
    """
    t = Tables(spark, root)
    rows = _stream_table(spark, root, "form_rows", files_per_batch)
    harvest_from_stream(rows, t.form_headers, t.form_basic, t.history, store, f"{store}/checkpoints/form_rows")
    out = latest_history(spark, store)
    if out is None:  # no row has arrived yet; basic information alone counts too
        nothing = spark.createDataFrame([], schema_of("form_rows"))
        latest = t.history.groupBy("board_number").agg(F.max("date_meeting").alias("latest"))
        dates = _workbook_dates(nothing, t.form_headers, t.form_basic, latest)
        uploads = _dated_uploads(nothing, t.form_headers, t.form_basic, dates, t.history.schema)
        out = fold_by_folder(uploads, t.history, dates.agg(F.min("folder")).first()[0])
    return out


def fold_folder_by_folder(rows: DataFrame, headers: DataFrame, basic: DataFrame, history: DataFrame,
                          store: str) -> DataFrame:
    """The plain sequence of per-folder merges, each cut from its lineage by a write.

    Cost grows with folders times history, so it serves small replays and
    as the exact statement the grouped fold is checked against.
    """
    spark = history.sparkSession
    days = sorted(r[0] for r in rows.select(folder_date("path")).distinct().collect() if r[0] is not None)
    current = history
    for i, day in enumerate(days):
        h, r, b = (df.where(folder_date("path") == F.lit(day)) for df in (headers, rows, basic))
        upload = prepare_upload(h, r, b, current)
        merged = merge_history(upload, current, day)
        merged.write.mode("overwrite").parquet(f"{store}/step={i}")
        current = spark.read.parquet(f"{store}/step={i}").drop("event_id")
    return spark.read.parquet(f"{store}/step={len(days) - 1}") if days else history
