"""Harvest: from a submission folder's workbooks to upload rows ready to merge into history.

Workbooks arrive as three decoded tables: ``form_headers`` (one row per
workbook), ``form_rows`` (its monthly table) and ``form_basic`` (its basic
information table), all keyed by the workbook's ``path``.  Harvest folders
are named by date: ``.../submissions/<yyyy-mm-dd>/...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capitrack.functions.dates import epoch_day, folder_date, parse_form_date, serial_to_date
from capitrack.functions.nulls import any_differs
from capitrack.functions.text import board_from_file, board_from_label, board_text, file_name, matches_ci
from capitrack.operators.columns import conform, select_matching
from capitrack.operators.windows import first_per_key
from capitrack.plans.history import current_snapshot, merge_history, milestone_status

# Placeholder the form shows until the board writes its general minutes.
MINUTES_PLACEHOLDER = "[PLEASE COMPLETE]"
# Cell values that mean "no value" in the forms' date and area columns.
NO_VALUE_TOKENS = ["N/A", "Unknown ATM", "Same as above", "Not Applicable", "?"]
# Unit words, separators and marks stripped from area and date text before reading a number.
NUMBER_NOISE = r"sq.ft| |,|sq ft|approx|'"

FORM_DATE_COLUMNS = ["date_site_purchase", "date_construction", "date_substantial_completion",
                     "date_opening", "date_completion"]


# ---------------------------------------------------------------- listing

def submission_listing(manifest: DataFrame, folder=None) -> DataFrame:
    """Workbooks a harvest reads: ``.xlsx`` files less ``~$`` lock files and the combined report.

    With ``folder`` (a date), only that harvest folder.  Adds ``folder`` and
    ``board_number`` (the file name's text before `` - ``, NULL when not a number).
    """
    f = F.col("file")
    out = (manifest
           .withColumn("folder", folder_date("path"))
           .where(~f.startswith("~$") & F.lower(f).endswith(".xlsx") & ~F.lower(f).contains("combined")))
    if folder is not None:
        out = out.where(F.col("folder") == F.lit(folder).cast("date"))
    return out.withColumn("board_number", board_from_file(f))


def latest_folder(manifest: DataFrame, until=None):
    """The latest harvest folder date, ``until`` at most if given, and the one before it (collected scalars)."""
    day = F.col("d")
    wanted = day.isNotNull() if until is None else day <= F.lit(until).cast("date")
    rows = (manifest.select(folder_date("path").alias("d")).where(wanted)
            .distinct().orderBy(F.col("d").desc()).limit(2).collect())
    dates = [r.d for r in rows]
    return (dates + [None, None])[:2]


def manifest_audit(manifest: DataFrame, folder, previous) -> DataFrame:
    """File names listed in exactly one of two harvest folders: ``added`` (new) or ``removed``.

    Only the sets matter, not the order.  ``alert`` is TRUE on every row.
    """
    cur = submission_listing(manifest, folder).select("file").distinct().withColumn("_cur", F.lit(True))
    prev = submission_listing(manifest, previous).select("file").distinct().withColumn("_prev", F.lit(True))
    both = cur.join(prev, "file", "full")
    return (both.where(F.col("_cur").isNull() | F.col("_prev").isNull())
            .select("file", F.when(F.col("_cur"), "added").otherwise("removed").alias("change"),
                    F.lit(True).alias("alert")))


def audit_summary(audit: DataFrame) -> DataFrame:
    """One row with the notice text: added and removed names joined in name order, or ``[NOTHING HERE]``."""
    def listed(kind):
        names = F.array_sort(F.collect_list(F.when(F.col("change") == kind, F.col("file"))))
        return F.when(F.size(names) == 0, "[NOTHING HERE]").otherwise(F.array_join(names, ", "))
    return audit.agg(listed("added").alias("added"), listed("removed").alias("removed"),
                     (F.count(F.lit(1)) > 0).alias("alert"))


def latest_submission(manifest: DataFrame) -> DataFrame:
    """Each board's most recently modified workbook per harvest folder, ties included."""
    listing = submission_listing(manifest).where(F.col("board_number").isNotNull())
    top = listing.groupBy("folder", "board_number").agg(F.max("mtime").alias("_max"))
    return (listing.join(top, ["folder", "board_number"])
            .where(F.col("mtime") == F.col("_max"))
            .select("folder", "board_number", "path", "file", "mtime"))


def changed_files(manifest: DataFrame) -> DataFrame:
    """Files new or modified against the same file name in the latest earlier folder."""
    listing = submission_listing(manifest).withColumn("_day", epoch_day("folder"))
    w = Window.partitionBy("file").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    with_prev = listing.withColumn("_prev_day", F.max("_day").over(w))
    prev = listing.select("file", F.col("_day").alias("_prev_day"), F.col("length").alias("_plen"),
                          F.col("mtime").alias("_pmtime"), F.col("path").alias("_ppath"))
    prev = first_per_key(prev, ["file", "_prev_day"], [F.col("_ppath").desc()])
    j = with_prev.join(prev, ["file", "_prev_day"], "left")
    status = (F.when(F.col("_prev_day").isNull(), "new")
              .when(~F.col("length").eqNullSafe(F.col("_plen")) | ~F.col("mtime").eqNullSafe(F.col("_pmtime")),
                    "modified"))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("path", "file", "folder", "status"))


def submission_register(listing: DataFrame, headers: DataFrame, rows: DataFrame, projects: DataFrame, boards: DataFrame) -> DataFrame:
    """Per board and month: whether a usable workbook came, its files and known projects, and how long it has been silent.

    A workbook is usable once it was opened and saved.  Months run from the first folder's to the last one's;
    ``months_silent`` is NULL until a board's first usable workbook.
    """
    month = F.trunc("folder", "month").alias("month")
    saved = headers.select("path", F.col("error_count").isNotNull().alias("saved"))
    files = listing.select("path", "board_number", month).join(saved, "path", "left")
    first, last = files.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    sent = files.groupBy("board_number", "month").agg(F.count(F.lit(1)).alias("files"), F.max(F.coalesce("saved", F.lit(False))).alias("usable"))
    covered = (rows.select("path", "project_id").join(files.where("saved"), "path").join(projects.select("project_id"), "project_id", "left_semi")
               .groupBy("board_number", "month").agg(F.countDistinct("project_id").alias("projects")))
    grid = boards.select("board_number", F.explode(months).alias("month"))
    number = F.year("month") * 12 + F.month("month")
    heard = F.max(F.when(F.col("usable"), number)).over(Window.partitionBy("board_number").orderBy("month"))
    return (grid.join(sent, ["board_number", "month"], "left").join(covered, ["board_number", "month"], "left")
            .select("board_number", "month", F.when(F.col("usable"), "submitted").when(F.col("files") > 0, "unsaved").otherwise("missing").alias("outcome"),
                    F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("projects", F.lit(0)).alias("projects"), (number - heard).alias("months_silent")))


# ---------------------------------------------------------------- upload

def _valid_id(c):
    return c.isNotNull() & (F.length(c) != 1)


def assemble_upload(headers: DataFrame, rows: DataFrame, basic: DataFrame) -> DataFrame:
    """Join each workbook's monthly and basic tables into upload rows.

    IDs that are NULL or one character long are dropped.  Within a workbook
    the two tables are full-joined on project_id (k and m copies give k*m
    rows); ``monthly`` and ``basic_info`` flag the sides present.  Risk,
    funding and past-minutes columns are dropped; project name, type and
    category come from neither table.  Rows are stamped with file, board,
    the header's raw meeting date and the folder's harvest date.
    """
    drop_pat = r"^(risk_|funding_|meeting_minutes_minus_)"
    neither = {"project_name", "project_type", "project_category"}
    r_cols = [c for c in rows.columns if c not in select_matching(rows, drop_pat) and c not in neither]
    b_cols = [c for c in basic.columns if c not in select_matching(basic, drop_pat) and c not in neither]
    r = (rows.where(_valid_id(F.col("project_id")))
         .select(*[F.col(c) for c in r_cols if c != "seq"], F.col("seq").alias("_rseq"),
                 F.lit(True).alias("monthly")))
    shared = set(r_cols) & set(b_cols) - {"path", "project_id", "seq"}
    b = (basic.where(_valid_id(F.col("project_id")))
         .select(*[F.col(c).alias(c + "_basic") if c in shared else F.col(c)
                   for c in b_cols if c != "seq"],
                 F.col("seq").alias("_bseq"), F.lit(True).alias("basic_info")))
    j = r.join(b, ["path", "project_id"], "full")
    j = j.withColumn("row_seq", F.coalesce("_rseq", "_bseq")).drop("_rseq", "_bseq")
    hdr = headers.select("path", F.col("date_meeting").alias("_hdr_date"))
    j = j.join(hdr, "path", "left")
    return j.select(
        "path", file_name("path").alias("file"), "project_id", "row_seq",
        board_from_file(file_name("path")).alias("board_number"),
        F.col("_hdr_date").alias("date_meeting"), folder_date("path").alias("date_harvest"),
        "monthly", "basic_info",
        *[c for c in j.columns if c not in {"path", "project_id", "row_seq", "monthly", "basic_info",
                                             "_hdr_date", "date_meeting", "file", "board_number"}])


def gate_upload(assembled: DataFrame, headers: DataFrame, history: DataFrame) -> DataFrame:
    """Keep rows of workbooks that were opened and saved; date them; drop undated rows.

    A workbook passes when its header's ``error_count`` is not NULL (zero
    passes).  ``date_meeting`` is the header's text read as a form date; when
    NULL it takes the board's latest meeting in history (``dated_by`` tells
    which).  Rows still undated are dropped.
    """
    saved = headers.where(F.col("error_count").isNotNull()).select("path")
    kept = assembled.join(saved, "path", "left_semi")
    latest = history.groupBy("board_number").agg(F.max("date_meeting").alias("_board_latest"))
    parsed = kept.withColumn("_form_date", parse_form_date("date_meeting"))
    dated = parsed.join(latest, "board_number", "left")
    return (dated
            .withColumn("dated_by", F.when(F.col("_form_date").isNotNull(), "form")
                        .when(F.col("_board_latest").isNotNull(), "board_fallback"))
            .withColumn("date_meeting", F.coalesce("_form_date", "_board_latest"))
            .where(F.col("date_meeting").isNotNull())
            .drop("_form_date", "_board_latest"))


def require_any_passed(gated: DataFrame) -> None:
    """Stop the run when no workbook passed the gate."""
    if gated.limit(1).count() == 0:
        raise RuntimeError("no submitted workbook passed the gate; nothing is written")


def _number_text(c):
    """Area or serial text to a number: no-value tokens and anything with letters are NULL."""
    stripped = F.regexp_replace(c, NUMBER_NOISE, "")
    return (F.when(c.isin(*NO_VALUE_TOKENS), F.lit(None))
            .when(stripped.rlike(r"\p{L}"), F.lit(None))
            .otherwise(stripped.try_cast("double")))


def clean_values(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Typed values from the monthly table's free text, and construction status recomputed.

    Dates and areas: no-value tokens are NULL; unit words, spaces, commas
    and apostrophes are removed; text still holding a letter is NULL; the rest
    is read as a number, and dates as spreadsheet serials.  Costs must be
    plain numbers.  Status follows the milestones against the meeting date.
    """
    hdr = headers.select("path", parse_form_date("date_meeting").alias("date_meeting"))
    df = rows.join(hdr, "path", "left")
    typed = {c: serial_to_date(_number_text(F.col(c))) for c in FORM_DATE_COLUMNS}
    typed.update({c: _number_text(F.col(c)) for c in ("square_footage_new", "square_footage_reno")})
    typed.update({c: F.col(c).try_cast("double") for c in ("cost_land", "cost_building", "cost_total")})
    out = df.withColumns(typed)
    return out.withColumn("construction_status", milestone_status(out))


def upload_for_history(gated: DataFrame, history_columns) -> DataFrame:
    """Gated upload rows cut to history's columns, dates read as form dates and numbers leniently."""
    df = gated.withColumn("seq", F.col("row_seq"))
    conv = {c: parse_form_date(c) for c in FORM_DATE_COLUMNS if c in df.columns}
    conv.update({c: F.col(c).try_cast("decimal(18,2)") for c in ("cost_total",) if c in df.columns})
    conv.update({c: F.col(c).try_cast("double") for c in ("square_footage_new", "square_footage_reno")
                 if c in df.columns})
    df = df.withColumns(conv)
    return conform(df, history_columns)


def prepare_upload(headers: DataFrame, rows: DataFrame, basic: DataFrame, history: DataFrame) -> DataFrame:
    """Assemble, gate and type one upload against stored history."""
    gated = gate_upload(assemble_upload(headers, rows, basic), headers, history)
    return upload_for_history(gated, history.schema)


# ---------------------------------------------------------------- board minutes

def general_minutes(headers: DataFrame) -> DataFrame:
    """Board-level minutes, one row per ``<board>-<yyyy-MM-dd>`` key; the greatest path wins.

    No gate and no date fallback: undated workbooks give no row.  The
    placeholder text becomes an empty string.
    """
    df = headers.select(
        "path",
        board_from_label("board_number_name").alias("board_number"),
        parse_form_date("date_meeting").alias("date_meeting"),
        F.when(F.col("meeting_minutes_general_current") == MINUTES_PLACEHOLDER, F.lit(""))
        .otherwise(F.col("meeting_minutes_general_current")).alias("meeting_minutes_general"),
    ).where(F.col("date_meeting").isNotNull())
    df = df.withColumn("key", F.concat(board_text("board_number"), F.lit("-"),
                                       F.date_format("date_meeting", "yyyy-MM-dd")))
    return first_per_key(df, ["key"], [F.col("path").desc()]).select(
        "key", "board_number", "date_meeting", "meeting_minutes_general")


# ---------------------------------------------------------------- reactions to a harvest

REMOVE_PATTERN = "remove from tracker"


def status_transitions(previous_snapshot: DataFrame, new_snapshot: DataFrame,
                       projects: DataFrame, boards: DataFrame) -> DataFrame:
    """Projects whose record status newly says remove from tracker, with names and analyst."""
    new = new_snapshot.select("project_id", "record_status")
    prev = previous_snapshot.select("project_id", F.col("record_status").alias("_prev"))
    j = new.join(prev, "project_id", "left")
    hit = matches_ci(F.col("record_status"), REMOVE_PATTERN)
    was = F.coalesce(matches_ci(F.col("_prev"), REMOVE_PATTERN), F.lit(False))
    out = j.where(hit & ~was).select("project_id", "record_status")
    p = projects.select("project_id", "project_name", "board_number", "board_name")
    b = boards.select("board_number", "analyst")
    return (out.join(p, "project_id", "left").join(b, "board_number", "left")
            .select("project_id", "record_status", "project_name", "board_number", "board_name", "analyst"))


ATTRIBUTE_COLUMNS = ["project_name_official", "location_address", "location_city",
                     "location_postal_code", "location_latitude", "location_longitude"]
LOCATION_EVENT = "Location or Official Name Update"
CARRIED_ATTRIBUTES = ["result", "project_description", "cumulative_funding"]


def attribute_changes(basic: DataFrame, projects: DataFrame) -> DataFrame:
    """Update events for projects whose submitted official name or location differs from the stored one.

    The first submitted row per project (smallest seq) is used; address,
    city and postal code are upper-cased and postal spaces removed.  NULL
    equals only NULL.
    """
    known = projects.select("project_id")
    first = first_per_key(basic.join(known, "project_id", "left_semi"), ["project_id"],
                          [F.col("seq").asc_nulls_last()])
    sub = first.select(
        "project_id", "project_name_official",
        F.upper("location_address").alias("location_address"),
        F.upper("location_city").alias("location_city"),
        F.regexp_replace(F.upper("location_postal_code"), " ", "").alias("location_postal_code"),
        "location_latitude", "location_longitude").alias("s")
    stored = projects.select("project_id", *ATTRIBUTE_COLUMNS).alias("p")
    j = sub.join(stored, F.col("s.project_id") == F.col("p.project_id"))
    differs = any_differs([(F.col(f"s.{c}"), F.col(f"p.{c}")) for c in ATTRIBUTE_COLUMNS])
    return j.where(differs).select(F.col("s.project_id").alias("project_id"),
                                   F.lit(LOCATION_EVENT).alias("event_type"),
                                   *[F.col(f"s.{c}").alias(c) for c in ATTRIBUTE_COLUMNS])


def append_events(events: DataFrame, new_events: DataFrame, projects: DataFrame, event_date) -> DataFrame:
    """Append new events after each project's existing ones.

    New events are numbered after the project's highest number and dated
    ``event_date``, and their missing funding and scope deltas are zero.
    What describes the project (CARRIED_ATTRIBUTES) carries forward: each
    column's last known value, events without a number counting as the
    latest.  Existing events are unchanged.
    """
    day = F.lit(event_date).cast("date")
    place = F.struct(F.col("event_number").isNull(), "event_number", "event_date", "event_id")
    last = events.groupBy("project_id").agg(
        F.max("event_number").alias("_last_n"),
        # max_by skips rows without a place, and so those without a value.
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(place, c))).alias(f"_last_{c}") for c in CARRIED_ATTRIBUTES])
    new = (new_events.join(projects.select("project_id"), "project_id", "left_semi")
           .join(last, "project_id", "left"))
    w = Window.partitionBy("project_id").orderBy("event_type")
    zero = F.lit(0).cast("decimal(18,2)")
    new = new.withColumns({
        "event_number": (F.coalesce(F.col("_last_n"), F.lit(0)) + F.row_number().over(w)).cast("int"),
        "event_date": day,
        "funding_total": F.coalesce(F.col("funding_total"), zero) if "funding_total" in new.columns else zero,
        "funding_cc": F.coalesce(F.col("funding_cc"), zero) if "funding_cc" in new.columns else zero,
        "scope_otg_added": F.lit(0),
        "scope_cc_spaces_added": F.lit(0),
        **{c: F.col(f"_last_{c}") for c in CARRIED_ATTRIBUTES},
        "cumulative_funding": F.coalesce(F.col("_last_cumulative_funding"), zero),
    })
    new = new.withColumn("event_id", F.concat(F.col("project_id"), F.lit("|"),
                                              F.col("event_number").cast("string")))
    return events.unionByName(new.select(*[c for c in events.columns if c in new.columns]),
                              allowMissingColumns=True)


def approved_list(approved: DataFrame, projects: DataFrame) -> DataFrame:
    """Approved projects: those of the latest round's list with its planned dates, and all with an ATP.

    The board of a listed project is the number its ID begins with.
    """
    dates = {"date_site_purchase": "site_purchase_date", "date_construction": "construction_date",
             "date_opening": "opening_date", "date_completion": "completion_date"}
    listed = approved.where("project_id is not null").dropDuplicates(["project_id"]).select(
        "project_id", F.substring_index("project_id", "-", 1).try_cast("decimal(6,1)").alias("board_number"), "project_name",
        *[parse_form_date(raw).alias(name) for name, raw in dates.items()])
    known = projects.where("date_atp is not null").select("project_id", "board_number", "project_name")
    return listed.unionByName(known.join(listed, "project_id", "left_anti"), allowMissingColumns=True)


def seed_projects(approved: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """History with a row for every approved project that has none yet: status Planning, dated ``as_of``."""
    day = F.lit(as_of).cast("date")
    base_seq = history.agg(F.max("seq")).first()[0] or 0
    seeded = approved.join(history.select("project_id"), "project_id", "left_anti").withColumns({
        "construction_status": F.lit("Planning"), "date_meeting": day, "date_harvest": day})
    # Each seeded project gets a single row, so one sequence number after the store's suffices.
    seeded = seeded.withColumn("seq", F.lit(base_seq + 1).cast("bigint"))
    return history.unionByName(seeded, allowMissingColumns=True)

