"""Runnable jobs: each reads the stored tables under ``root`` and returns its result DataFrame.

Every job takes ``(spark, root)``; parameters with defaults follow.  Jobs
that also store tables or files write below the session's shared folder
(``spark.checkpoint.dir``), each run in a folder of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capitrack.functions.dates import folder_date
from capitrack.operators import columns as cols
from capitrack.operators.relational import key_violations
from capitrack.plans import funding, harvest, history, places, quality, reports, status, tracker, workbook_rows
from capitrack.session import cut_lineage, shared_dir
from capitrack.streaming import harvest_stream
from capitrack.sources import workbooks
from capitrack.sources.store import (link_version, parts_of, project_part, read_latest, stored_parts, upsert_version, widen,
                                     write_parts, write_version)
from capitrack.sources.tables import Tables, schema_of, table_path

AS_OF = "2026-04-01"
LEGACY_CUTOFF = "2025-07-01"
SYNC_CUTOFF = "2025-01-01"
ROLL_CUTOFF = "2022-09-01"
# Snapshot columns the status refresh reads.
REFRESH_COLUMNS = ["construction_status", "date_construction", "date_opening"]
FORM = "monthly 2.1"  # of new workbooks
NEW_COLUMNS = [("risk_rating", "string"), ("cost_fte", "decimal(18,2)")]


def _run_dir(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/capitrack/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- statuses

def active_projects(spark, root, policy="in_progress", as_of=AS_OF) -> DataFrame:
    """Projects the next tracker carries (primary capital projects under way), with their board."""
    t = Tables(spark, root)
    return status.active_projects(t.projects, t.project_status, policy, as_of)


def approval_status(spark, root, as_of=AS_OF) -> DataFrame:
    """Pre- and post-tender approval status per active project (the tracker's flagship column pair)."""
    t = Tables(spark, root)
    active = status.active_projects(t.projects, t.project_status)
    snap = history.current_snapshot(t.history.select("project_id", "date_harvest", "date_meeting", "seq",
                                                     "date_construction"))
    return status.approval_status(t.project_events, snap, active, as_of)


def tender_status_legacy(spark, root, as_of=AS_OF, cutoff=LEGACY_CUTOFF) -> DataFrame:
    """The earlier three-tier tender status, with grandfathering of projects that began construction early."""
    t = Tables(spark, root)
    active = status.active_projects(t.projects, t.project_status)
    snap = history.snapshot_columns(t.history, status.MILESTONES)
    return status.tender_status_legacy(t.project_events, snap, t.commitments, active, as_of, cutoff)


def milestone_status(spark, root) -> DataFrame:
    """Construction status of every history row from its milestone dates against its meeting date."""
    h = Tables(spark, root).history
    return h.select("seq", "project_id", "date_meeting", history.milestone_status(h).alias("construction_status"))


def refresh_status(spark, root, as_of=AS_OF) -> DataFrame:
    """Each project's construction status as of a day, cancellations kept, gaps filled from the status table."""
    t = Tables(spark, root)
    return status.refresh_status(history.snapshot_columns(t.history, REFRESH_COLUMNS), t.project_status, as_of)


def baseline_extract(spark, root, as_of=AS_OF) -> DataFrame:
    """Refreshed current dates and scope beside each project's first committed dates, with a child-care flag."""
    t = Tables(spark, root)
    refreshed = status.refresh_status(history.snapshot_columns(t.history, REFRESH_COLUMNS), t.project_status, as_of)
    return status.baseline_extract(refreshed, t.projects, t.commitments)


def schedule_slippage(spark, root, as_of=AS_OF) -> DataFrame:
    """Per board, days by which construction and opening slipped from the first committed dates."""
    return status.schedule_slippage(baseline_extract(spark, root, as_of), Tables(spark, root).projects)


def commitment_date_fallback(spark, root) -> DataFrame:
    """Each project's current milestone dates with gaps filled from its latest committed dates."""
    t = Tables(spark, root)
    snap = history.snapshot_columns(t.history, status.MILESTONES).select("project_id", *status.MILESTONES)
    return status.commitment_date_fallback(snap, t.commitments).select("project_id", *status.MILESTONES)


# ---------------------------------------------------------------- history

def current_snapshot(spark, root, store=None) -> DataFrame:
    """The current row of each project, as stored: the snapshot table below ``store`` (default a fresh
    folder) gets a new version holding exactly the current projects."""
    snap = history.current_snapshot(Tables(spark, root).history)
    written = write_version(snap, f"{store or _run_dir(spark, 'snapshot')}/snapshot", ["project_id"])
    return spark.read.schema(snap.schema).parquet(written).select(
        "project_id", "date_meeting", "date_harvest", "seq", "record_status", "construction_status",
        "date_construction", "date_opening", "cost_total")


def recode_cost_basis(spark, root) -> DataFrame:
    """Known spellings of the cost basis mapped onto standard labels; other values pass through."""
    return history.recode_cost_basis(Tables(spark, root).history).select("seq", "project_id", "cost_basis")


def rebuild_history(spark, root) -> DataFrame:
    """History rebuilt by the older policy: the first harvest of each project and meeting is kept."""
    h = Tables(spark, root).history.select(*history.SNAPSHOT_ORDER_COLUMNS, "record_status", "meeting_minutes",
                                           "cost_total")
    return history.rebuild_history(h).select("project_id", "date_meeting", "date_harvest", "seq", "record_status",
                                             "meeting_minutes", "cost_total")


def _upload(t: Tables, folder=None) -> DataFrame:
    h, r, b = t.form_headers, t.form_rows, t.form_basic
    if folder is not None:
        day = F.lit(folder).cast("date")
        h, r, b = (df.where(folder_date("path") == day) for df in (h, r, b))
    return harvest.prepare_upload(h, r, b, t.history)


def _merge_stored(spark, upload: DataFrame, first_history: DataFrame, as_of, store: str):
    """Fold ``upload`` into ``<store>/history``; returns the rows before and after, and the parts they lie in.

    History is kept in parts by project.  Only those with projects of the upload are read, merged and written; the
    first merge starts from ``first_history`` and writes all (parts None).
    """
    table = f"{store}/history"
    touched = None
    if stored_parts(spark, table) is not None:
        upload = cut_lineage(upload)  # read to find its parts, and again to merge
        touched = parts_of(upload)
    before = first_history if touched is None else read_latest(spark, table, parts=touched).drop("event_id")
    merged = history.merge_history(upload, before, as_of)
    return before, write_parts(merged, table, project_part(), ["project_id", "date_meeting"], touched, gathered=True), touched


def merge_history(spark, root, as_of=AS_OF, store=None) -> DataFrame:
    """Fold every submitted workbook's gated rows into stored history.

    The merged history becomes a new version of ``<store>/history`` (default a fresh folder) once its key
    (project_id, date_meeting) is checked, and is returned from there.  Where ``store`` holds history
    already, the upload is merged into that, and only the parts of its projects are rewritten.
    """
    t = Tables(spark, root)
    store = store or _run_dir(spark, "merge")
    _merge_stored(spark, _upload(t), t.history, as_of, store)
    return read_latest(spark, f"{store}/history").select(
        "event_id", "project_id", "date_meeting", "date_harvest", "seq", "record_status", "construction_status",
        "meeting_minutes", "cost_basis", "pretender_package_type", "pre_tender_complete", "post_tender_complete",
        "date_construction")


def snapshot_sync(spark, root, cutoff=SYNC_CUTOFF, store=None) -> DataFrame:
    """Actions of a sync with deletion between the snapshot as of ``cutoff`` and now.  The snapshot
    table below ``store`` (default a fresh folder) is rewritten to equal the current snapshot."""
    h = Tables(spark, root).history
    write_version(history.current_snapshot(h), f"{store or _run_dir(spark, 'sync')}/snapshot", ["project_id"])
    return history.snapshot_sync(h, cutoff)


def portfolio_trend(spark, root) -> DataFrame:
    """Per month end, board and construction status: how many projects there were, and their cost."""
    return history.portfolio_trend(Tables(spark, root).history)


def minutes_recovery(spark, root, store=None) -> DataFrame:
    """Minutes of every project's meetings, brought back where a later submission left them blank.

    ``<store>/history`` (default a fresh folder) gets one row per project and meeting with these minutes.
    """
    h = Tables(spark, root).history
    found = cut_lineage(history.recovered_minutes(h))
    fixed = F.col("row").withField("meeting_minutes", F.coalesce("minutes.meeting_minutes", "row.meeting_minutes"))
    write_parts(found.select(fixed.alias("row")).select("row.*"), f"{store or _run_dir(spark, 'minutes')}/history", project_part(),
                ["project_id", "date_meeting"])
    return found.select("project_id", "date_meeting", F.col("row.seq").alias("kept_seq"), F.col("minutes.seq").alias("source_seq"),
                        "minutes.meeting_minutes", "restored")


def opening_outlook(spark, root) -> DataFrame:
    """When schools still to open will likely open, judged by past forecasts with the same lead time."""
    return history.opening_outlook(Tables(spark, root).history)


def nearby_projects(spark, root, radius_km=5) -> DataFrame:
    """Projects of different boards that lie close together and have no parent in common: candidates for a shared site."""
    return places.nearby_projects(Tables(spark, root).projects, radius_km)


def row_versions(spark, root, store=None, since=None) -> DataFrame:
    """Superseded and current versions of each project's snapshot row, with validity periods by harvest.

    They are stored as ``<store>/row_versions`` (default a fresh folder).  With ``since`` only projects harvested
    on or after that day, or without a harvest date, are worked out anew: their open periods close and new ones
    begin, and all other projects' versions stay as stored.
    """
    h = Tables(spark, root).history.select(*history.SNAPSHOT_ORDER_COLUMNS)
    first = h.agg(F.min("date_harvest")).first()[0]
    table = f"{store or _run_dir(spark, 'versions')}/row_versions"
    if since is None or stored_parts(spark, table) is None:
        write_parts(history.row_versions(h, first), table, project_part(), ["project_id", "valid_from"])
    else:
        changed = cut_lineage(h.where((F.col("date_harvest") >= F.lit(since).cast("date")) | F.col("date_harvest").isNull())
                              .select("project_id").distinct())
        touched = parts_of(changed)
        kept = read_latest(spark, table, parts=touched).join(changed, "project_id", "left_anti")
        anew = history.row_versions(h.join(changed, "project_id", "left_semi"), first)
        write_parts(kept.unionByName(anew), table, project_part(), ["project_id", "valid_from"], touched)
    return read_latest(spark, table)


def critical_changes(spark, root) -> DataFrame:
    """Both of a project's two latest rows when they differ in cost, status, area or milestone dates."""
    h = Tables(spark, root).history
    out = history.critical_changes(h.select(*history.SNAPSHOT_ORDER_COLUMNS, *history.CRITICAL_COLUMNS))
    return out.select("project_id", F.col("rank").cast("int").alias("rank"), "seq", "date_harvest",
                      "date_meeting", "cost_total", "construction_status")


def merge_comments(spark, root) -> DataFrame:
    """A history row's design, site, cost and general comments joined into one labelled text."""
    h = Tables(spark, root).history
    return h.select("seq", "project_id", history.merged_comments(h).alias("merged_comments"))


def evolve_schema(spark, root, new_columns=NEW_COLUMNS, store=None) -> DataFrame:
    """History with new typed columns (NULL until harvests fill them).

    Below ``store`` (default a fresh folder) the column catalog gains the new columns, and history
    and its snapshot show them.  Stored rows are not rewritten: only the tables' indexes change.
    """
    store = store or _run_dir(spark, "schema")
    if read_latest(spark, f"{store}/history") is None:
        link_version(spark, f"{store}/history", table_path(root, "history"), schema_of("history"))
    out = widen(spark, f"{store}/history", new_columns)
    if read_latest(spark, f"{store}/snapshot") is None:
        write_version(history.current_snapshot(out), f"{store}/snapshot", ["project_id"])
    widen(spark, f"{store}/snapshot", new_columns)
    catalog = spark.createDataFrame([(n, str(t)) for n, t in new_columns], "column_name string, data_type string")
    upsert_version(catalog, f"{store}/catalog", ["column_name"])
    return out.select("seq", "project_id", "date_meeting", *[n for n, _ in new_columns])


def table_key_check(spark, root, store=None) -> DataFrame:
    """Key values of history that repeat, with their counts.  With ``store`` the table is stored only
    when there are none; otherwise storing is refused with an error."""
    h = Tables(spark, root).history
    if store:
        write_version(h, f"{store}/history", ["project_id", "date_meeting"])
    return key_violations(h, ["project_id", "date_meeting"]).select("project_id", "date_meeting", "rows")


def null_profile(spark, root) -> DataFrame:
    """Missing values per history column."""
    return cols.null_profile(Tables(spark, root).history).select(
        F.col("position").cast("int").alias("position"), "column_name", "nulls", "rows")


def infer_types(spark, root) -> DataFrame:
    """The narrowest type (int, bigint, double, date or string) that fits every value of each form text column."""
    return cols.infer_types(Tables(spark, root).form_rows)


# ---------------------------------------------------------------- workbooks

def workbook_cells(spark, root, sheet_pattern=None) -> DataFrame:
    """Cells of every submitted workbook the manifest lists; unreadable files as error rows."""
    t = Tables(spark, root)
    files = workbooks.with_content(harvest.submission_listing(t.manifest), t.workbook_files)
    return workbooks.workbook_cells(files, sheet_pattern)


def range_extract(spark, root, block=workbook_rows.OLDER_BLOCK, sheet_pattern=workbook_rows.OLDER_SHEET) -> DataFrame:
    """The older form's fixed block from every workbook, rows without an ID dropped, meeting date on each row."""
    return workbooks.range_extract(cut_lineage(workbook_cells(spark, root, sheet_pattern)), *block)


def form_extract(spark, root, part="monthly") -> DataFrame:
    """A table of all submitted workbooks of the current forms, as text, with each workbook's header fields.

    ``part`` names the table in the layouts; columns that a form lacks are NULL.
    """
    t = Tables(spark, root)
    names = t.form_layouts.groupBy("part").agg(F.array_sort(F.collect_set("name")).alias("names"))
    fields = dict(names.where(F.col("part").isin(part, workbooks.HEADER)).collect())
    header = [f for f in fields[workbooks.HEADER] if f not in fields[part]]
    return workbooks.form_extract(cut_lineage(workbook_cells(spark, root)), t.form_layouts, workbook_rows.VERSION_CELL,
                                  part, header, fields[part])


def workbook_harvest(spark, root, store=None) -> DataFrame:
    """Typed monthly project rows of all submitted workbooks, current and older forms alike.

    Below ``store`` (default a fresh folder) the decoded cells are kept, so that each file is decoded
    once, and ``unread_files`` lists unreadable workbooks and unknown forms with the reason.
    """
    cells, layouts, listing = _stored_cells(Tables(spark, root), store or _run_dir(spark, "workbooks"))
    return workbook_rows.monthly_rows(cells, layouts, listing)


def _stored_cells(t: Tables, store: str):
    """Cells of all submitted workbooks, kept below ``store`` with a list of unread files; layouts and listing."""
    listing = harvest.submission_listing(t.manifest)
    decoded = workbooks.workbook_cells(workbooks.with_content(listing, t.workbook_files))
    cells = t.spark.read.schema(decoded.schema).parquet(write_version(decoded, f"{store}/cells"))
    write_version(workbook_rows.unread_files(cells, t.form_layouts, listing), f"{store}/unread_files")
    return cells, t.form_layouts, listing


def project_info_harvest(spark, root, store=None) -> DataFrame:
    """Each project's latest official name, location and sign status, from the bytes of all submitted workbooks.

    Cells and unread files are kept below ``store`` as by :func:`workbook_harvest`.
    """
    cells, layouts, _ = _stored_cells(Tables(spark, root), store or _run_dir(spark, "workbooks"))
    return workbook_rows.project_info(cells, layouts)


def submission_register(spark, root) -> DataFrame:
    """Month by month, which boards sent a usable workbook, how many projects it covered and how long each has been silent."""
    t = Tables(spark, root)
    return harvest.submission_register(harvest.submission_listing(t.manifest), t.form_headers, t.form_rows, t.projects, t.boards)


# ---------------------------------------------------------------- harvest

def submission_listing(spark, root, folder=None) -> DataFrame:
    """The workbooks a harvest reads from one folder (default the latest): no lock files or combined report."""
    t = Tables(spark, root)
    if folder is None:
        folder = harvest.latest_folder(t.manifest)[0]
    return harvest.submission_listing(t.manifest, folder).select("path", "file", "mtime", "length", "board_number")


def manifest_audit(spark, root, folder=None, previous=None, store=None) -> DataFrame:
    """Files added or removed between two harvest folders; the alert notice text (added and removed
    lists) is written to ``<store>/folder_alert`` (default a fresh folder)."""
    t = Tables(spark, root)
    if folder is None or previous is None:
        latest, before = harvest.latest_folder(t.manifest, folder)
        folder, previous = folder or latest, previous or before
    audit = harvest.manifest_audit(t.manifest, folder, previous)
    write_version(harvest.audit_summary(audit), f"{store or _run_dir(spark, 'audit')}/folder_alert")
    return audit


def latest_submission(spark, root) -> DataFrame:
    """Each board's most recently modified workbook in every harvest folder, ties included."""
    return harvest.latest_submission(Tables(spark, root).manifest)


def changed_files(spark, root) -> DataFrame:
    """Files new or modified since the latest earlier listing of the same file name."""
    return harvest.changed_files(Tables(spark, root).manifest)


def archive_files(spark, root, folder=None, store=None, run_id=None) -> DataFrame:
    """Copy every selected submission of a harvest folder (default the latest) under a run stamp.

    The bytes go to ``<store>/archive`` (default a fresh folder in the shared
    folder), partitioned by ``run_id``; returns the run's rows without the
    bytes: path, file, SHA-256, size, or the reason a file could not be read.
    """
    t = Tables(spark, root)
    if folder is None:
        folder = harvest.latest_folder(t.manifest)[0]
    listing = harvest.submission_listing(t.manifest, folder)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    store = store or _run_dir(spark, "archive")
    return workbooks.archive_copies(workbooks.with_content(listing, t.workbook_files), f"{store}/archive", run_id)


def assemble_upload(spark, root) -> DataFrame:
    """Each workbook's monthly rows joined with its basic-information rows and stamped with file, board
    and dates."""
    t = Tables(spark, root)
    out = harvest.assemble_upload(t.form_headers, t.form_rows, t.form_basic)
    return out.select("path", "file", "project_id", "row_seq", "board_number", "date_meeting", "date_harvest",
                      "monthly", "basic_info", "record_status", "construction_status", "meeting_minutes",
                      "date_construction", "location_city", "location_postal_code")


def gate_upload(spark, root) -> DataFrame:
    """Upload rows of opened and saved workbooks, dated; a run with no passing workbook stops with an error."""
    t = Tables(spark, root)
    assembled = harvest.assemble_upload(t.form_headers, t.form_rows, t.form_basic)
    out = harvest.gate_upload(assembled, t.form_headers, t.history)
    harvest.require_any_passed(out)
    return out.select("path", "project_id", "row_seq", "board_number", "date_meeting", "date_harvest", "dated_by")


def clean_values(spark, root) -> DataFrame:
    """The forms' free-text dates, areas and costs as typed values, with construction status recomputed."""
    t = Tables(spark, root)
    out = harvest.clean_values(t.form_rows, t.form_headers)
    return out.select("seq", "path", "date_construction", "date_opening", "date_completion",
                      "square_footage_new", "cost_total", "construction_status")


def _store_minutes(minutes: DataFrame, store: str) -> None:
    """Upsert board minutes by key; those whose board label is no number have none and are kept apart."""
    upsert_version(minutes.where("key is not null"), f"{store}/board_minutes", ["key"])
    write_version(minutes.where("key is null"), f"{store}/minutes_without_board")


def general_minutes(spark, root, store=None) -> DataFrame:
    """Board-level minutes per board and meeting, also upserted by key into ``<store>/board_minutes``
    (default a fresh folder)."""
    out = harvest.general_minutes(Tables(spark, root).form_headers)
    _store_minutes(out, store or _run_dir(spark, "minutes"))
    return out


def status_transitions(spark, root, as_of=AS_OF, store=None) -> DataFrame:
    """Projects newly marked for removal by the harvest; one removal notice per row, addressed to the
    board's analyst, is written to ``<store>/removal_notices`` (default a fresh folder)."""
    t = Tables(spark, root)
    # Only the statuses decide a transition: merge just the keys, the order columns and the fields the
    # merge carries forward, never the long text columns.
    keep = set(history.SNAPSHOT_ORDER_COLUMNS) | set(history.CARRIED_FIELDS) | {"board_number", "cost_basis"}
    h = t.history.select(*[c for c in t.history.columns if c in keep])
    upload = harvest.prepare_upload(t.form_headers, t.form_rows, t.form_basic, h)
    merged = history.merge_history(upload, h, as_of).drop("event_id")
    out = harvest.status_transitions(history.current_snapshot(h), history.current_snapshot(merged),
                                     t.projects, t.boards)
    write_version(reports.removal_notices(out, t.contacts), f"{store or _run_dir(spark, 'transitions')}/removal_notices")
    return out


def attribute_changes(spark, root) -> DataFrame:
    """Update events for projects whose submitted official name or location differs from the stored one."""
    t = Tables(spark, root)
    return harvest.attribute_changes(t.form_basic, t.projects)


def append_events(spark, root, as_of=AS_OF) -> DataFrame:
    """Location and official-name update events appended after each project's existing events."""
    t = Tables(spark, root)
    new = harvest.attribute_changes(t.form_basic, t.projects)
    return harvest.append_events(t.project_events, new, t.projects, as_of)


def seed_projects(spark, root, as_of=AS_OF) -> DataFrame:
    """Snapshot after adding approved projects that have no history yet, as Planning with their planned dates."""
    t = Tables(spark, root)
    approved = harvest.approved_list(t.approved_projects, t.projects)
    return history.current_snapshot(harvest.seed_projects(approved, t.history, as_of))


def harvest_run(spark, root, folder=None, store=None) -> DataFrame:
    """One harvest of a submission folder (default the latest), stored as a new history version.

    Merges into the newest history below ``store``, of which only the parts
    with submitted projects are rewritten, or into the ``history``
    table if none is stored there yet.  Writes new versions below ``store``
    (default a fresh folder in the shared folder): archived copies of the
    folder's workbooks, the audit against the folder just before, history,
    snapshot, board minutes, removal notices and location events.  Stops
    before writing anything when no workbook passes the gate.
    """
    t = Tables(spark, root)
    folders = harvest.latest_folder(t.manifest, folder)
    folder = folder or folders[0]
    latest, before = folder, folders[1]
    listing = harvest.submission_listing(t.manifest, folder)
    picked = listing.select("path")
    h, r, b = (df.join(picked, "path", "left_semi") for df in (t.form_headers, t.form_rows, t.form_basic))
    store = store or _run_dir(spark, "harvest")
    known = read_latest(spark, f"{store}/history")
    upload = harvest.prepare_upload(h, r, b, t.history if known is None else known.drop("event_id"))
    harvest.require_any_passed(upload)
    workbooks.archive_copies(workbooks.with_content(listing, t.workbook_files), f"{store}/archive", str(latest))
    if before is not None:
        write_version(harvest.manifest_audit(t.manifest, folder, before), f"{store}/folder_audit")
    old, new, touched = _merge_stored(spark, upload, t.history, folder, store)
    snapshot = write_parts(history.current_snapshot(new.drop("event_id")), f"{store}/snapshot", project_part(),
                           ["project_id"], touched)
    _store_minutes(harvest.general_minutes(h), store)
    # Projects outside the rewritten parts have the statuses they had.
    previous = history.snapshot_columns(old, ["record_status"])
    write_version(reports.removal_notices(harvest.status_transitions(previous, snapshot, t.projects, t.boards), t.contacts),
                  f"{store}/removal_notices")
    write_version(harvest.attribute_changes(b, t.projects), f"{store}/location_events")
    return read_latest(spark, f"{store}/history").select(
        "event_id", "project_id", "date_meeting", "date_harvest", "board_number", "path", "record_status",
        "construction_status", "meeting_minutes", "cost_basis", "pre_tender_complete", "post_tender_complete",
        "date_construction", "date_opening")


# ---------------------------------------------------------------- tracker

def funding_by_type(spark, root) -> DataFrame:
    """Project funding summed into construction, demolition, site and other buckets per parent and board."""
    return tracker.funding_by_type(Tables(spark, root).projects)


def funding_residual(spark, root) -> DataFrame:
    """Funding the named programs do not explain (total less six program amounts), with the board's name."""
    t = Tables(spark, root)
    return tracker.funding_residual(t.projects, t.boards)


def meeting_slots(spark, root) -> DataFrame:
    """Each board's 24 most recent meeting dates, newest first, as tracker column headings."""
    return tracker.meeting_slots(Tables(spark, root).history)


def minutes_wide(spark, root) -> DataFrame:
    """Each project's meeting minutes lined up on its board's meeting slots, gaps where it missed a meeting."""
    h = Tables(spark, root).history.select("project_id", "board_number", "date_meeting", "date_harvest", "seq",
                                           "meeting_minutes")
    return tracker.minutes_wide(h, tracker.meeting_slots(h))


def general_minutes_wide(spark, root) -> DataFrame:
    """Board-level minutes lined up on the board's meeting slots."""
    t = Tables(spark, root)
    return tracker.general_minutes_wide(tracker.meeting_slots(t.history), harvest.general_minutes(t.form_headers))


def carry_forward_info(spark, root) -> DataFrame:
    """What only the forms carry (sign installed, opening ceremony date) for every active project."""
    t = Tables(spark, root)
    return tracker.carry_forward_info(t.form_basic, status.active_projects(t.projects, t.project_status))


def _tracker_rows(t: Tables, as_of=AS_OF) -> DataFrame:
    active = status.active_projects(t.projects, t.project_status)
    snap = history.snapshot_columns(t.history, status.MILESTONES)
    approvals = status.approval_status(t.project_events, snap, active, as_of)
    return tracker.tracker_rows(active, snap, t.projects, t.commitments, approvals, t.form_rows)


def tracker_regeneration(spark, root, as_of=AS_OF, store=None, boards=None) -> DataFrame:
    """Next cycle's tracker rows.  Each chosen board's dataset (tracker rows with past minutes, meeting
    slots, board minutes, commitments, basic information and contacts, as bundle records) is written
    to the table ``<store>/tracker`` (default a fresh folder), a folder per board, replacing only those boards."""
    return _regenerate(Tables(spark, root), as_of, store or _run_dir(spark, "tracker"), boards)


def _regenerate(t: Tables, as_of, store: str, boards=None) -> DataFrame:
    out = cut_lineage(_tracker_rows(t, as_of))  # the result and the bundle use them
    bundle = tracker.board_bundle(t.boards, _bundle_parts(t, out))
    tracker.export_partitions(bundle, f"{store}/tracker", "board_number", boards)
    return out.select("project_id", "board_number", "project_name", "project_type", "date_meeting",
                      "date_construction", "date_opening", "construction_status", "meeting_minutes",
                      "funding_construction", "funding_other_projects", "pre_tender_complete",
                      "post_tender_complete", "error_explained_23")


def tracker_cycle(spark, root, folder=None, as_of=AS_OF, store=None) -> DataFrame:
    """One monthly cycle: harvest a submission folder, then rebuild the tracker from the merged history.

    ``folder`` defaults to the latest one with a workbook that passes the gate.  Everything is stored
    below ``store`` (default a fresh folder), as ``harvest_run`` and ``tracker_regeneration`` do.  When no
    workbook passes, the harvest stops with an error and no tracker dataset is written.
    """
    t = Tables(spark, root)
    if folder is None:
        picked = harvest.submission_listing(t.manifest).select("path")
        h, r, b = (df.join(picked, "path", "left_semi") for df in (t.form_headers, t.form_rows, t.form_basic))
        passed = harvest.gate_upload(harvest.assemble_upload(h, r, b), h, t.history)
        folder = passed.agg(F.max("date_harvest")).first()[0]
    store = store or _run_dir(spark, "cycle")
    harvest_run(spark, root, folder, store)
    merged = read_latest(spark, f"{store}/history").drop("event_id")
    return _regenerate(t.replaced("history", merged), as_of, store)


def owner_lookup(spark, root) -> DataFrame:
    """Each board's analyst and the analyst's manager, with cleaned addresses."""
    t = Tables(spark, root)
    return tracker.owner_lookup(t.boards, t.contacts)


def _bundle_parts(t: Tables, rows: DataFrame) -> dict[str, DataFrame]:
    projects = t.projects.select("project_id", "board_number")
    slots = tracker.meeting_slots(t.history)
    return {
        "header": tracker.workbook_headers(t.boards, t.boards).select("board_number", "header.*"),
        "tracker_rows": tracker.with_past_minutes(rows, t.history),
        "commitments": status.latest_commitment(t.commitments).join(projects, "project_id"),
        "basic_info": tracker.carry_forward_info(t.form_basic, rows.select("project_id")).join(projects, "project_id"),
        "headings": slots.select("board_number", "slot", "heading"),
        "general_minutes": tracker.general_minutes_wide(slots, harvest.general_minutes(t.form_headers)),
        "contacts": tracker.owner_lookup(t.boards, t.contacts).drop("board_name"),
    }


def board_bundle(spark, root, as_of=AS_OF) -> DataFrame:
    """One nested export record per board, part and bounded chunk: header, tracker rows, commitments,
    headings, contacts.  The header asks for this month's minutes and has no meeting date yet."""
    t = Tables(spark, root)
    return tracker.board_bundle(t.boards, _bundle_parts(t, cut_lineage(_tracker_rows(t, as_of))))


def partitioned_export(spark, root, boards=None, out_dir=None, by="board_number") -> DataFrame:
    """Write the tracker rows one folder per board (or per ``analyst`` or ``manager`` of the board),
    replacing only the chosen values' folders; returns the rows written per chosen value."""
    t = Tables(spark, root)
    out_dir = out_dir or f"{_run_dir(spark, 'export')}/tracker"
    rows = _tracker_rows(t)
    if by != "board_number":
        owners = tracker.owner_lookup(t.boards, t.contacts).select("board_number", by)
        rows = rows.join(owners, "board_number", "left")
    return tracker.export_partitions(rows, out_dir, by, boards)


def cell_placement(spark, root, form=FORM) -> DataFrame:
    """The current values of all projects placed in their board's monthly table, by the form's own layout.

    What one workbook has no room for stands in the next one.
    """
    t = Tables(spark, root)
    snap = history.current_snapshot(t.history).drop("board_number", "project_name")
    rows = t.projects.select("project_id", "board_number", "project_name", "project_type").join(snap, "project_id", "left")
    records = rows.select("board_number", "project_id", F.struct(*rows.columns).alias("monthly"))
    return workbooks.form_cells(records, tracker.workbook_headers(t.boards, rows), t.form_layouts.where("part in ('monthly', 'header')"), form)


def tracker_workbooks(spark, root, form=FORM, as_of=AS_OF, store=None) -> DataFrame:
    """Every cell of the boards' next monthly workbooks, which are written below ``<store>/workbooks``.

    Values stand where the form's layout has them, so that a harvest reads the same values back.
    """
    t = Tables(spark, root)
    rows = cut_lineage(_tracker_rows(t, as_of))
    records = tracker.workbook_records(rows, history.current_snapshot(t.history), t.projects, tracker.carry_forward_info(t.form_basic, rows))
    cells = cut_lineage(workbooks.form_cells(records, tracker.workbook_headers(t.boards, rows), t.form_layouts, form))
    store = store or _run_dir(spark, "forms")
    write_version(workbooks.write_workbooks(cells, f"{store}/workbooks", workbook_rows.VERSION_CELL, form), f"{store}/written")
    return cells


# ---------------------------------------------------------------- quality

def qa_checks(spark, root) -> DataFrame:
    """Fourteen pass flags for every project row of the current funding report."""
    return quality.qa_checks(Tables(spark, root).period_report)


def overdrawn_buckets(spark, root) -> DataFrame:
    """Funding buckets whose remaining amount exceeds the funding by at least a rounded dollar."""
    return quality.overdrawn_buckets(Tables(spark, root).period_report).select(
        "project_id", "bucket", "funding", "remaining")


def violation_report(spark, root) -> DataFrame:
    """One worded line per failed check, with its owner, for follow-up."""
    t = Tables(spark, root)
    return quality.violation_report(t.period_report, t.boards)


def qa_review_run(spark, root, out_dir=None) -> DataFrame:
    """Violations of the current report, written below ``out_dir`` (default a fresh folder in the
    shared folder) as one flat report and per-analyst lists."""
    t = Tables(spark, root)
    lines = quality.violation_report(t.period_report, t.boards)
    out_dir = out_dir or _run_dir(spark, "qa-review")
    reports.write_report(lines, f"{out_dir}/violations")
    lines.write.mode("overwrite").partitionBy("analyst").parquet(f"{out_dir}/by_analyst")
    return lines


def qa_rules(spark, root, rules=quality.DEFAULT_RULES) -> DataFrame:
    """Violations of validation rules held as data (column comparisons included); bad rules are rejected."""
    return quality.qa_rules(Tables(spark, root).period_report, rules)


def cell_annotations(spark, root) -> DataFrame:
    """Review comments joined per project, sheet, column and author, each placed at its workbook cell."""
    t = Tables(spark, root)
    return quality.cell_annotations(t.period_report, t.boards)


def reconcile_lists(spark, root) -> DataFrame:
    """Follow-up lists: zero-cost report rows by owner, and funded projects that did not report."""
    t = Tables(spark, root)
    return quality.reconcile_lists(t.period_report, t.projects, t.boards)


# ---------------------------------------------------------------- reports

def meeting_recency(spark, root, as_of=AS_OF) -> DataFrame:
    """Days since each board's last reported meeting, whether it is recent, and counts per analyst."""
    t = Tables(spark, root)
    snap = history.current_snapshot(t.history.select("project_id", "board_number", "date_meeting",
                                                     "date_harvest", "seq"))
    return reports.meeting_recency(snap, t.boards, as_of)


def manager_matrix(spark, root, as_of=AS_OF) -> DataFrame:
    """Per manager, two lines per analyst with boards and days since their last meeting, across board columns."""
    t = Tables(spark, root)
    rec = meeting_recency(spark, root, as_of)
    return reports.manager_matrix(rec, t.boards, t.contacts)


def history_report(spark, root) -> DataFrame:
    """All history with each project's unexplained funding and a flag on its most recent meeting."""
    t = Tables(spark, root)
    out = reports.history_report(t.history, tracker.funding_residual(t.projects, t.boards))
    return out.select("seq", "project_id", "date_meeting", "date_harvest", "board_name", "funding_other",
                      "is_most_recent")


def reporting_run(spark, root, as_of=AS_OF, out_dir=None) -> DataFrame:
    """Archived reporting run: snapshot rebuilt from stored harvests (first harvest wins), then recency.

    Also writes below ``out_dir`` (default a fresh folder in the shared
    folder): the rebuilt history and snapshot as stored tables, the manager
    matrix per manager, critical changes, the full history report and the
    notices.
    """
    t = Tables(spark, root)
    out_dir = out_dir or _run_dir(spark, "reporting")
    # Everything below chooses rows by project, so history is shuffled once for all of it.
    kept = [t.history.repartition("project_id").persist()]
    t = t.replaced("history", kept[0])

    def stored(rows: DataFrame, name: str, key: list[str]) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(write_version(rows, f"{out_dir}/{name}", key))

    try:
        rebuilt = stored(history.rebuild_history(t.history), "history", ["project_id", "date_meeting"])
        snap = stored(history.current_snapshot(rebuilt), "snapshot", ["project_id"])
        rec = cut_lineage(reports.meeting_recency(snap, t.boards, as_of))
        reports.manager_matrix(rec, t.boards, t.contacts).write.mode("overwrite").partitionBy("manager").parquet(
            f"{out_dir}/manager_matrix")
        residual = tracker.funding_residual(t.projects, t.boards)
        reports.write_report(reports.history_report(t.history, residual), f"{out_dir}/history_report")
        # Changes and notices look at each project's latest rows only.
        last = t.history.agg(F.max("date_harvest")).first()[0]
        kept.append(history.latest_rows(t.history, last).persist())
        t = t.replaced("history", kept[1])
        history.critical_changes(t.history).write.mode("overwrite").parquet(f"{out_dir}/critical_changes")
        _outbox(t, rec, out_dir).write.mode("overwrite").parquet(f"{out_dir}/outbox")
    finally:
        for rows in kept:
            rows.unpersist()
    return rec


def recipient_lists(spark, root) -> DataFrame:
    """Mailing lists by role: data staff who are not financial, and managers or directors, with first names."""
    return reports.recipient_lists(Tables(spark, root).contacts)


def _outbox(t: Tables, recency: DataFrame, report_dir: str) -> DataFrame:
    """All notices, with the removals of the last harvest and the audit of the latest folder."""
    # The notices use history only to find changes: read just those columns and the board.
    changes_input = t.history.select(*history.SNAPSHOT_ORDER_COLUMNS, *history.CRITICAL_COLUMNS, "board_number")
    h = t.history.select(*history.SNAPSHOT_ORDER_COLUMNS, "record_status")
    last = h.agg(F.max("date_harvest")).first()[0]
    earlier = h.where(F.coalesce(F.col("date_harvest") < F.lit(last), F.lit(True)))
    removals = harvest.status_transitions(history.current_snapshot(earlier), history.current_snapshot(h),
                                          t.projects, t.boards)
    audit = harvest.audit_summary(harvest.manifest_audit(t.manifest, *harvest.latest_folder(t.manifest)))
    return reports.notification_outbox(recency, t.boards, t.contacts, changes_input, removals, audit, report_dir)


def notification_outbox(spark, root, as_of=AS_OF) -> DataFrame:
    """Outgoing notices (folder alert, removal, analyst, manager, critical changes) as rows with
    recipients, subject, body, attachments."""
    return _outbox(Tables(spark, root), meeting_recency(spark, root, as_of), "reports")


def report_export(spark, root, header=True, out_dir=None) -> DataFrame:
    """Write the history report as a flat file and return it as read back."""
    rows = history_report(spark, root)
    path = out_dir or f"{_run_dir(spark, 'report')}/history_report"
    reports.write_report(rows, path, header)
    return reports.read_report(spark, path, rows.schema, header)


# ---------------------------------------------------------------- funding

def _report(spark, root) -> DataFrame:
    return Tables(spark, root).period_report


def allocate_cost(spark, root) -> DataFrame:
    """Each current report row's funding and projected cost split into child-care, school and total parts."""
    return funding.allocate_cost(quality.period_rows(_report(spark, root)))


def timing_bucket(spark, root) -> DataFrame:
    """Each reported project's approval-timing bucket, from the fiscal year of its anticipated approval."""
    return funding.timing_bucket(_report(spark, root))


def residual_estimates(spark, root) -> DataFrame:
    """Prior-period estimates carried for projects that did not report this period."""
    return funding.residual_estimates(_report(spark, root))


def escalate_costs(spark, root) -> DataFrame:
    """Projected funding needs: current funding escalated by the reported or prior cost ratio."""
    return funding.escalate_costs(_report(spark, root)).select("project_id", "source", "ratio", "projected_funding")


def funding_summary(spark, root) -> DataFrame:
    """Count, current and projected funding and their difference per timing bucket and source, with totals."""
    return funding.funding_summary(_report(spark, root))


def interim_funding_report(spark, root, out_dir=None) -> DataFrame:
    """The interim funding analysis over all boards; prior-period estimates, per-board summaries and the
    follow-up lists are written below ``out_dir`` (default a fresh folder in the shared folder)."""
    t = Tables(spark, root)
    summary = funding.funding_summary(t.period_report)
    out_dir = out_dir or _run_dir(spark, "interim")
    funding.residual_estimates(t.period_report).write.mode("overwrite").parquet(f"{out_dir}/residual_estimates")
    funding.apply_per_group(t.period_report, "board_number").write.mode("overwrite").partitionBy(
        "board_number").parquet(f"{out_dir}/by_board")
    quality.reconcile_lists(t.period_report, t.projects, t.boards).write.mode("overwrite").parquet(
        f"{out_dir}/follow_up")
    return summary


def apply_per_group(spark, root) -> DataFrame:
    """The funding summary computed separately for every board and stacked, one plan for all boards."""
    return funding.apply_per_group(_report(spark, root), "board_number")


def approval_uplift(spark, root) -> DataFrame:
    """How much approvals raised funding: count and mean of each approval's amount over the funding before it."""
    return funding.approval_uplift(Tables(spark, root).project_events)


def approvals_by_year(spark, root) -> DataFrame:
    """Funding and child-care spaces approved per board and fiscal year, with the board's funding to date."""
    t = Tables(spark, root)
    return funding.approvals_by_year(t.project_events, t.projects)


def weighted_overrun(spark, root) -> DataFrame:
    """Cost overrun of over-budget projects, weighted by funding."""
    return funding.weighted_overrun(_report(spark, root))


def program_summary(spark, root) -> DataFrame:
    """Child-care program totals per board for projects flagged for review, the newer report first."""
    return funding.program_summary(_report(spark, root))


def funding_growth(spark, root) -> DataFrame:
    """Growth of child-care funding from a project's first event to its total, for approved multi-event
    projects."""
    return funding.funding_growth(Tables(spark, root).project_events)


def funding_exposure(spark, root) -> DataFrame:
    """Exposure if child-care costs grow to the cap: capped growth over the original amount, floored at zero."""
    t = Tables(spark, root)
    return funding.funding_exposure(t.project_events, t.projects)


def funding_total_row(spark, root) -> DataFrame:
    """Funding totals per board with a grand-total row."""
    return funding.funding_total_row(Tables(spark, root).projects)


def event_funding_ratio(spark, root) -> DataFrame:
    """On every event: the project's summed event funding over its first event's amount."""
    return funding.event_funding_ratio(Tables(spark, root).project_events)


def board_label_blanking(spark, root) -> DataFrame:
    """Projects per board and project type, the board's label shown only on its first row, for reading."""
    return funding.board_label_blanking(_report(spark, root))


def upload_priority_union(spark, root) -> DataFrame:
    """The current and previous report combined, each project taken from the first report that has it."""
    return funding.upload_priority_union(_report(spark, root)).select(
        "project_id", "source_period", "total_funding", "construction_status")


def catalog_map(spark, root, catalog=funding.DEFAULT_CATALOG) -> DataFrame:
    """The older report under storage names and types, using a catalog of renames and casts."""
    out = cols.map_catalog(_report(spark, root), catalog)
    return out.select("project_id", "period", "project_category", "ori_school_year", "funding_total")


def roll_forward_report(spark, root, cutoff=ROLL_CUTOFF, keep_ids=()) -> DataFrame:
    """A new period of the wide funding report: uncancelled projects opening after a cutoff, inputs blank."""
    t = Tables(spark, root)
    out = funding.roll_forward_report(t.period_report, t.projects, cutoff, keep_ids)
    return out.select("project_id", "board_number", "opening_date", "total_funding", "other_funding",
                      "construction_status", "total_cost")



# ---------------------------------------------------------------- streaming

def incremental_harvest(spark, root, store=None) -> DataFrame:
    """Fold streamed submissions into history folder by folder; returns the new history version."""
    store = store or _run_dir(spark, "incremental")
    out = harvest_stream.incremental_harvest(spark, root, store)
    return out.select("event_id", "project_id", "date_meeting", "date_harvest", "seq", "record_status",
                      "meeting_minutes")


def snapshot_stream(spark, root, store=None) -> DataFrame:
    """The snapshot kept up to date from streamed history rows; returns the latest version."""
    store = store or _run_dir(spark, "snapshot-stream")
    out = harvest_stream.snapshot_stream(spark, root, store)
    return out.select("project_id", "date_meeting", "date_harvest", "seq", "record_status", "construction_status")


def tracker_rows(spark, root, as_of=AS_OF) -> DataFrame:
    """Next cycle's tracker rows with every column the board workbooks carry."""
    t = Tables(spark, root)
    return tracker.with_past_minutes(_tracker_rows(t, as_of), t.history)
