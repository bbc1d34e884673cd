"""Jobs that each put one general operator to work on the stored tables.

Each is a small, complete use of the operator as the tracker workflow uses
it: the column cleanups of the harvest, the joins and reshapes of the
tracker rebuild, the aggregates and text functions of the reports.  Every
job takes ``(spark, root)`` and reads the whole tables under ``root``.
Statements beside this module (``<name>.sql``) give the same results in
plain SQL and are used by the tests.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capitrack.functions import dates, numbers, text
from capitrack.functions.nulls import strict_sum
from capitrack.operators import aggregates, columns, reshape, rows, windows
from capitrack.operators.relational import coalesce_join as fill_from
from capitrack.operators.relational import priority_union as take_first_source
from capitrack.operators.relational import sync_actions
from capitrack.operators.relational import upsert as upsert_rows
from capitrack.plans import harvest, history, status
from capitrack.session import shared_dir
from capitrack.sources.store import write_version
from capitrack.sources.tables import Tables, read_table

MILESTONES = status.MILESTONES
REPORT_FUNDING = ["lp_funding", "cp_funding", "fdk_funding", "cc_funding", "eo_funding", "chr_funding",
                  "other_funding", "total_funding"]
# Programs whose funding and remaining amounts the older report lists side by side.
REMAINING_PROGRAMS = ["fdk", "cc", "eo", "other"]
# Rows a workbook's monthly table holds in the form layout.
FORM_CAPACITY = 73


# ---------------------------------------------------------------- sources and sinks

def table_scan(spark: SparkSession, root: str, name: str = "projects") -> DataFrame:
    """Load one named table; an unknown or missing table is an error."""
    return read_table(spark, root, name)


def file_manifest(spark, root) -> DataFrame:
    """Workbooks of every harvest folder with their folder date and board, less lock files and combined reports."""
    return harvest.submission_listing(Tables(spark, root).manifest).select(
        "path", "file", "mtime", "length", "folder", "board_number")


def table_create(spark, root, store: str | None = None) -> DataFrame:
    """Store the current snapshot as a typed table keyed by ``project_id`` and read it back.

    The key is checked (no repeats, no NULL) before anything is written; the
    table is a new version below ``store`` (default a fresh folder in the
    shared folder).
    """
    snap = history.current_snapshot(Tables(spark, root).history)
    table = store or f"{shared_dir(spark)}/capitrack/tables/snapshot-{uuid.uuid4().hex[:12]}"
    path = write_version(snap, table, ["project_id"])
    return spark.read.schema(snap.schema).parquet(path)


def upsert(spark, root) -> DataFrame:
    """Projects after applying the official names and locations the boards submitted.

    Changed projects' rows are replaced, new keys would be inserted, all
    other projects are kept as stored.
    """
    t = Tables(spark, root)
    changes = harvest.attribute_changes(t.form_basic, t.projects).drop("event_type")
    attrs = ["project_id", "board_number", "project_name"] + harvest.ATTRIBUTE_COLUMNS
    current = t.projects.select(*attrs)
    updated = changes.join(t.projects.select("project_id", "board_number", "project_name"), "project_id")
    return upsert_rows(current, updated.select(*attrs), ["project_id"])


def sync_table(spark, root, cutoff: str = "2025-01-01") -> DataFrame:
    """The snapshot table as of ``cutoff`` synced to the current snapshot, deletions included.

    Returns the table after the sync (one row per current project) with the
    action that brought each row there: ``insert``, ``update`` or ``unchanged``.
    """
    h = Tables(spark, root).history
    target = history.current_snapshot(h.where(F.col("date_harvest") < F.lit(cutoff).cast("date")))
    source = history.current_snapshot(h)
    cols = [c for c in h.columns if c != "project_id"]
    acts = sync_actions(target, source, ["project_id"], cols).where(F.col("action") != "delete")
    return source.select("project_id", "seq", "date_meeting", "date_harvest").join(
        acts.select("project_id", "action"), "project_id")


# ---------------------------------------------------------------- projections and filters

def select_columns(spark, root) -> DataFrame:
    """History's key, milestone dates, every status column and the cost, picked by name rules."""
    return columns.select_columns(Tables(spark, root).history, names=["project_id"], starts_with=["date_"],
                                  contains=["STATUS"], all_of=["cost_total"],
                                  any_of=["square_footage_new", "square_footage_total"], exclude=["date_harvest"])


def rename_columns(spark, root) -> DataFrame:
    """The older report under its storage names: fixed spellings, and ``<program>_funding`` as ``funding_<program>``."""
    report = Tables(spark, root).period_report

    def funding_first(name):
        return "funding_" + name[: -len("_funding")] if name.endswith("_funding") else name

    return columns.rename_columns(report, {"project_catigory": "project_category", "ori_sy": "ori_school_year"},
                                  funding_first)


def map_columns(spark, root) -> DataFrame:
    """Project locations with one cleanup (outer white space off, upper case) applied to each text column."""
    p = Tables(spark, root).projects.select("project_id", "location_address", "location_city",
                                            "location_postal_code")
    return columns.map_columns(p, ["location_address", "location_city", "location_postal_code"], text.upper_trim)


def filter_rows(spark, root) -> DataFrame:
    """Status rows of primary capital projects that are under way or on hold."""
    s = Tables(spark, root).project_status
    return rows.filter_rows(s, F.col("primary_capital_project"),
                            F.col("construction_status").isin("In Progress", "On Hold"))


def filter_regex(spark, root, pattern: str = "pre-tender") -> DataFrame:
    """Pre-tender approval events, whatever the case of their type; events without a type stay."""
    e = Tables(spark, root).project_events.select("project_id", "event_id", "event_type", "event_date")
    return rows.filter_regex(e, "event_type", pattern)


def filter_null(spark, root) -> DataFrame:
    """Monthly form rows that name a project and carry at least one milestone date."""
    r = Tables(spark, root).form_rows
    dated = rows.drop_nulls(r, MILESTONES, how="all")
    return rows.drop_nulls(dated, ["project_id"]).select("path", "seq", "project_id")


def filter_any_all(spark, root) -> DataFrame:
    """Per history row: is any milestone after the meeting, and are all milestones known (three-valued)."""
    h = Tables(spark, root).history
    meeting = F.col("date_meeting")
    return h.select("seq", "project_id", "date_meeting",
                    rows.if_any(MILESTONES, lambda c: c > meeting).alias("any_after_meeting"),
                    rows.if_all(MILESTONES, lambda c: c.isNotNull()).alias("all_known"))


def conform_schema(spark, root) -> DataFrame:
    """Submitted basic-information rows laid out like the projects table, absent columns as typed NULLs."""
    t = Tables(spark, root)
    return columns.conform(t.form_basic, t.projects.schema)


def cast_columns(spark, root) -> DataFrame:
    """Form rows' areas and costs cast leniently to numbers so workbooks can be stacked."""
    r = Tables(spark, root).form_rows.select("path", "seq", "square_footage_new", "square_footage_reno",
                                             "cost_land", "cost_building", "cost_total")
    return columns.cast_columns(r, {"square_footage_new": "double", "square_footage_reno": "double",
                                    "cost_land": "decimal(18,2)", "cost_building": "decimal(18,2)",
                                    "cost_total": "decimal(18,2)"})


# ---------------------------------------------------------------- joins

def left_join(spark, root) -> DataFrame:
    """History rows with their board's name and region (chosen lookup columns only)."""
    t = Tables(spark, root)
    return t.history.select("seq", "project_id", "board_number").join(
        t.boards.select("board_number", "board_name", "region"), "board_number", "left")


def full_join(spark, root) -> DataFrame:
    """Each workbook's monthly rows beside its basic-information rows, unmatched rows of both kept.

    Rows match on workbook and project; a missing project ID matches a
    missing one, as the forms' blank rows do.
    """
    t = Tables(spark, root)
    m = t.form_rows.select("path", "project_id", F.col("seq").alias("monthly_seq")).alias("m")
    b = t.form_basic.select("path", "project_id", F.col("seq").alias("basic_seq")).alias("b")
    j = m.join(b, (F.col("m.path") == F.col("b.path")) & F.col("m.project_id").eqNullSafe(F.col("b.project_id")),
               "full")
    return j.select(F.coalesce("m.path", "b.path").alias("path"),
                    F.when(F.col("m.path").isNotNull(), F.col("m.project_id"))
                    .otherwise(F.col("b.project_id")).alias("project_id"),
                    "monthly_seq", "basic_seq",
                    F.col("m.path").isNotNull().alias("monthly"), F.col("b.path").isNotNull().alias("basic_info"))


def semi_join(spark, root) -> DataFrame:
    """Submitted basic-information rows of known projects."""
    t = Tables(spark, root)
    return t.form_basic.select("path", "seq", "project_id").join(t.projects.select("project_id"), "project_id",
                                                                   "left_semi")


def anti_join(spark, root) -> DataFrame:
    """Projects that have no history row yet."""
    t = Tables(spark, root)
    return t.projects.select("project_id", "board_number").join(t.history.select("project_id"), "project_id",
                                                                 "left_anti")


def coalesce_join(spark, root) -> DataFrame:
    """Status dates with gaps filled from each project's latest commitment, column by column."""
    t = Tables(spark, root)
    latest = status.latest_commitment(t.commitments)
    return fill_from(t.project_status.select("project_id", "date_construction", "date_opening"), latest,
                     ["project_id"], ["date_construction", "date_opening"])


# ---------------------------------------------------------------- aggregates and reshaping

def group_aggregate(spark, root) -> DataFrame:
    """Per board: projects, funding (NULLs skipped), child-care funding (NULL if any is NULL), latest ATP
    and the first project by original date."""
    p = Tables(spark, root).projects
    first = F.struct(F.col("date_ori").isNull(), F.col("date_ori"), F.col("project_id"))
    return p.groupBy("board_number").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("funding_total").alias("funding_total"),
        strict_sum("funding_cc").alias("funding_cc"),
        F.max("date_atp").alias("latest_atp"),
        aggregates.first_by("project_id", first).alias("first_project"))


def global_aggregate(spark, root) -> DataFrame:
    """Whole-history cost: rows, reported costs, their sum, mean and exact median."""
    h = Tables(spark, root).history
    median = aggregates.exact_median_value(h, "cost_total")
    return h.agg(F.count(F.lit(1)).alias("rows"), F.count("cost_total").alias("reported"),
                 F.sum("cost_total").alias("total"), F.avg("cost_total").alias("mean"),
                 F.lit(median).cast("double").alias("median"))


def distinct_rows(spark, root) -> DataFrame:
    """Each board's distinct meeting dates in history."""
    return Tables(spark, root).history.select("board_number", "date_meeting").distinct()


def string_aggregate(spark, root) -> DataFrame:
    """Per workbook, its project IDs in row order joined by ``, ``; NULL when a row has no ID."""
    r = Tables(spark, root).form_rows
    return r.groupBy("path").agg(F.count(F.lit(1)).alias("rows"),
                                 aggregates.strict_string_agg("project_id", F.col("seq")).alias("project_ids"))


def total_row(spark, root) -> DataFrame:
    """Projects and funding per project type with a grand-total row."""
    p = Tables(spark, root).projects
    return reshape.with_total_row(p, "project_type", {"funding_total": F.sum("funding_total"),
                                                      "funding_cc": F.sum("funding_cc")}, "projects")


def _approval_stage() -> Column:
    t = F.col("event_type")
    return (F.when(t == "ATP", "atp")
            .when(text.matches_ci(t, "pre-tender"), "pretender")
            .when(text.matches_ci(t, "post-tender"), "posttender"))


def pivot_wider(spark, root) -> DataFrame:
    """Per project, the latest dated approval of each stage and whether it was within budget."""
    e = Tables(spark, root).project_events.where(F.col("event_date").isNotNull())
    staged = e.select("project_id", _approval_stage().alias("stage"), "event_date",
                      text.matches(F.col("event_type"), "Within").alias("within_budget"))
    best = F.max(F.struct("event_date", "within_budget"))
    return reshape.pivot_wider(staged.where(F.col("stage").isNotNull()), ["project_id"], "stage",
                               ["atp", "pretender", "posttender"],
                               {"date": best["event_date"], "within_budget": best["within_budget"]})


def pivot_longer(spark, root) -> DataFrame:
    """The older report's funding columns as one row per project, period and program, NULLs kept."""
    r = Tables(spark, root).period_report
    return reshape.unpivot_values(r, ["project_id", "period"], REPORT_FUNDING, "program", "amount",
                                  "decimal(18,2)")


def repivot_names(spark, root) -> DataFrame:
    """Per project, period and program: its funding and remaining amounts from ``<program>_<part>`` columns."""
    r = Tables(spark, root).period_report
    return reshape.repivot_names(r, ["project_id", "period"], REMAINING_PROGRAMS, ["funding", "remaining"],
                                 "program")


COMMITMENT_FIELDS = ["event_id", "date_construction", "date_opening"]


def _nested_commitments(t: Tables) -> DataFrame:
    c = t.commitments.select("project_id", text.numeric_suffix("event_id").alias("version"), *COMMITMENT_FIELDS)
    return reshape.nest_in_chunks(c, ["project_id"], [F.col("version").asc_nulls_last(), F.col("event_id")],
                                  "commitments")


def nest(spark, root) -> DataFrame:
    """Each project's committed-date versions packed into bounded sub-tables, in version order."""
    return _nested_commitments(Tables(spark, root))


def _projects_with_commitments(t: Tables) -> DataFrame:
    return t.projects.select("project_id").join(_nested_commitments(t), "project_id", "left")


def unnest(spark, root) -> DataFrame:
    """Every project with its committed-date versions flattened; a project with none keeps one empty row."""
    nested = _projects_with_commitments(Tables(spark, root)).drop("chunk")
    return reshape.unnest(nested, "commitments", keep_empty=True)


def nested_transform(spark, root) -> DataFrame:
    """Inside each project's sub-table: count versions, keep those with a construction date, take their
    latest opening."""
    n = _nested_commitments(Tables(spark, root))
    dated = F.filter("commitments", lambda c: c["date_construction"].isNotNull())
    latest = F.aggregate(dated, F.lit(None).cast("date"),
                         lambda acc, c: F.greatest(acc, c["date_opening"]))
    per_chunk = n.select("project_id", F.size("commitments").alias("versions"),
                         F.size(dated).alias("with_construction"), latest.alias("latest_opening"))
    return per_chunk.groupBy("project_id").agg(F.sum("versions").alias("versions"),
                                               F.sum("with_construction").alias("with_construction"),
                                               F.max("latest_opening").alias("latest_opening"))


def fill_null_nested(spark, root) -> DataFrame:
    """Every project's sub-table of versions, a missing one replaced by a single all-NULL row."""
    nested = _projects_with_commitments(Tables(spark, root))
    elem = "struct<version:bigint,event_id:string,date_construction:date,date_opening:date>"
    filled = nested.withColumn("commitments", reshape.null_row_if_empty(F.col("commitments"), elem))
    return filled.groupBy("project_id").agg(F.sum(F.size("commitments")).alias("versions"))


# ---------------------------------------------------------------- windows

def _history_order():
    return [F.col("date_meeting").asc_nulls_last(), F.col("date_harvest").asc_nulls_last(),
            F.col("seq").asc_nulls_last(), F.col(history.DIGEST)]


def sequence_ids(spark, root) -> DataFrame:
    """Number each project's history rows from 1 by meeting and harvest, and key them ``<project>|<n>``."""
    h = history.with_digest(Tables(spark, root).history.select(*history.SNAPSHOT_ORDER_COLUMNS))
    out = windows.number_rows(h, ["project_id"], _history_order(), "event_number")
    return out.select("seq", "project_id", "date_meeting", "event_number",
                      F.concat("project_id", F.lit("|"), F.col("event_number").cast("string")).alias("event_id"))


FILLED = ["record_status", "pretender_package_type", "pre_tender_complete", "post_tender_complete"]


def forward_fill(spark, root) -> DataFrame:
    """History with status and tender fields carried down from each project's earlier rows."""
    h = history.with_digest(Tables(spark, root).history.select(*history.SNAPSHOT_ORDER_COLUMNS, *FILLED))
    out = windows.forward_fill(h, ["project_id"], _history_order(), FILLED)
    return out.select("seq", "project_id", "date_meeting", "date_harvest", *FILLED)


def blank_repeats(spark, root) -> DataFrame:
    """Projects and funding per board and project type, the board's number and name shown only where the
    name changes from the row above.

    The rows are summaries (a board has one row per project type), so each
    board's window stays small however many projects it has.
    """
    p = Tables(spark, root).projects
    summary = p.groupBy("board_number", "project_type").agg(
        F.min("board_name").alias("board_name"), F.count(F.lit(1)).alias("projects"),
        F.sum("funding_total").alias("funding_total"))
    summary = summary.withColumn("_board", F.col("board_number"))
    out = windows.blank_repeats(summary, ["_board"], [F.col("project_type").asc_nulls_last()],
                                ["board_number", "board_name"], "board_name")
    return out.select(F.col("_board").alias("board"), "project_type", "board_number", "board_name", "projects",
                      "funding_total")


def flag_group_max(spark, root) -> DataFrame:
    """History rows flagged where they hold their project's latest meeting, ties included."""
    h = Tables(spark, root).history.select("seq", "project_id", "date_meeting")
    return windows.flag_group_max(h, ["project_id"], "date_meeting", "is_latest")


def filter_groups(spark, root) -> DataFrame:
    """Events of projects that have several events and at least one ATP."""
    e = Tables(spark, root).project_events.select("project_id", "event_id", "event_type", "event_date")
    return rows.keep_groups(e, ["project_id"], min_rows=1, any_of=F.col("event_type") == "ATP")


def ratio_to_first(spark, root) -> DataFrame:
    """On every event: the project's summed child-care funding over its first event's amount."""
    e = Tables(spark, root).project_events.select("project_id", "event_id", "event_number", "event_date",
                                                  "funding_cc")
    first = F.struct(F.col("event_number").isNull(), F.col("event_number"), F.col("event_date").isNull(),
                     F.col("event_date"), F.col("funding_cc").isNull(), F.col("funding_cc"))
    return windows.ratio_to_first(e, ["project_id"], first, "funding_cc", "ratio").select(
        "project_id", "event_id", "event_number", "ratio")


# ---------------------------------------------------------------- sorts and slices

def sort_rows(spark, root) -> DataFrame:
    """Projects in tracker order: by board, cancelled projects last, then by ID."""
    t = Tables(spark, root)
    p = t.projects.select("project_id", "board_number").join(
        t.project_status.select("project_id", "construction_status"), "project_id", "left")
    return rows.sort_rows(p, F.col("board_number").asc_nulls_last(),
                          rows.pin_last(F.col("construction_status") == "Cancelled"), F.col("project_id"))


def first_last_per_group(spark, root) -> DataFrame:
    """Each project's first and last history row by meeting, then harvest (NULL last), then seq."""
    h = history.with_digest(Tables(spark, root).history.select(*history.SNAPSHOT_ORDER_COLUMNS))
    order = F.struct(F.col("date_meeting"), F.col("date_harvest").isNull(), F.col("date_harvest"), F.col("seq"),
                     F.col(history.DIGEST))
    return h.groupBy("project_id").agg(
        aggregates.first_by("seq", order).alias("first_seq"),
        aggregates.first_by("date_meeting", order).alias("first_meeting"),
        aggregates.last_by("seq", order).alias("last_seq"),
        aggregates.last_by("date_meeting", order).alias("last_meeting"))


def top_with_ties(spark, root) -> DataFrame:
    """Each project's events on its latest event date, ties included."""
    e = Tables(spark, root).project_events.where(F.col("event_date").isNotNull())
    return rows.top_with_ties(e.select("project_id", "event_id", "event_type", "event_date"), ["project_id"],
                              [F.col("event_date").desc()], 1).drop("rank")


def top_k_per_group(spark, root, k: int = 3) -> DataFrame:
    """Each project's ``k`` most recent history rows, numbered from the newest."""
    h = history.with_digest(Tables(spark, root).history.select(*history.SNAPSHOT_ORDER_COLUMNS))
    order = [F.col("date_meeting").desc_nulls_last(), F.col("date_harvest").desc_nulls_last(),
             F.col("seq").desc_nulls_last(), F.col(history.DIGEST).desc()]
    return windows.top_k_per_key(h, ["project_id"], order, k).select("project_id", "rank", "seq", "date_meeting")


def limit_offset(spark, root, offset: int = 0, limit: int = FORM_CAPACITY) -> DataFrame:
    """Each workbook's monthly rows that fit the form: skip ``offset`` rows, keep up to ``limit``, in row order."""
    r = Tables(spark, root).form_rows.select("path", "seq", "project_id")
    return rows.slice_per_key(r, ["path"], [F.col("seq"), F.col("project_id").asc_nulls_last()], offset, limit)


# ---------------------------------------------------------------- set operations

def union_by_name(spark, root) -> DataFrame:
    """Stored and submitted project attributes stacked by column name, absent columns NULL."""
    t = Tables(spark, root)
    stored = t.projects.select(F.lit("projects").alias("source"), "project_id", "board_number",
                               "project_name_official", "location_city")
    submitted = t.form_basic.select(F.lit("form_basic").alias("source"), "project_id", "path",
                                    "project_name_official", "location_city", "sign_installed")
    return stored.unionByName(submitted, allowMissingColumns=True)


def set_difference(spark, root, folder=None) -> DataFrame:
    """Boards with no workbook in a harvest folder (default the latest)."""
    t = Tables(spark, root)
    if folder is None:
        folder = harvest.latest_folder(t.manifest)[0]
    sent = harvest.submission_listing(t.manifest, folder).select("board_number")
    return t.boards.select("board_number").subtract(sent)


def priority_union(spark, root) -> DataFrame:
    """Each project's construction status from the status table, else from its current history row."""
    t = Tables(spark, root)
    kept = t.project_status.select("project_id", "construction_status", "date_construction", "date_opening",
                                   F.lit("project_status").alias("source"))
    snap = history.snapshot_columns(t.history, ["construction_status", "date_construction", "date_opening"]).select(
        "project_id", "construction_status", "date_construction", "date_opening", F.lit("history").alias("source"))
    return take_first_source(kept, snap, ["project_id"])


# ---------------------------------------------------------------- scalar functions

def conditional(spark, root) -> DataFrame:
    """Approval stage of every event: the first matching rule wins, others are ``other``."""
    e = Tables(spark, root).project_events
    t = F.col("event_type")
    stage = (F.when(text.matches_ci(t, "post-tender"), "post-tender")
             .when(text.matches_ci(t, "pre-tender"), "pre-tender")
             .when(t == "ATP", "ATP")
             .when(text.matches_ci(t, "funding"), "funding")
             .otherwise("other"))
    budget = F.when(text.matches(t, "Within"), "Within Budget").when(
        text.matches_ci(t, "tender"), "Additional Funding")
    return e.select("project_id", "event_id", "event_type", stage.alias("stage"), budget.alias("budget"))


def null_functions(spark, root) -> DataFrame:
    """Basic-information answers: ``N/A`` read as missing, a missing answer as No, and name checks."""
    b = Tables(spark, root).form_basic
    sign = text.null_if_match(dates.strip_outer("sign_installed"), "(?i)n/?a")
    return b.select("path", "seq", "project_id",
                    sign.alias("sign_installed"),
                    F.coalesce(F.lower(sign) == "yes", F.lit(False)).alias("sign_yes"),
                    F.col("project_name_official").isNull().alias("official_name_missing"),
                    F.col("project_name").eqNullSafe(F.col("project_name_official")).alias("names_identical"))


def regex_match(spark, root) -> DataFrame:
    """History minutes: do they mention a tender (case-sensitive), the first dollar amount, the word after ``ATP``."""
    h = Tables(spark, root).history
    m = F.col("meeting_minutes")
    return h.select("seq", "project_id", text.matches(m, "Tender").alias("mentions_tender"),
                    text.first_match(m, r"\$[0-9][0-9,]*").alias("first_amount"),
                    text.first_match(m, r"(?<=ATP )\S+").alias("after_atp"))


def regex_replace(spark, root) -> DataFrame:
    """Board names from workbook file names: label and extension removed, runs of spaces collapsed."""
    m = Tables(spark, root).manifest
    name = text.replace_first(F.col("file"), r"^[0-9.]+\s*-\s*", "")
    name = text.replace_first(name, r"\.xlsx$", "")
    return m.select("path", "file", text.replace_all(name, r"\s+", " ").alias("board_part"))


def concat_format(spark, root) -> DataFrame:
    """Labels: the board label ``<number> - <name>`` and a project title ``<name> (<type>)``."""
    p = Tables(spark, root).projects
    return p.select("project_id",
                    F.concat(text.board_text("board_number"), F.lit(" - "), F.col("board_name")).alias("board_label"),
                    F.concat(F.col("project_name"), F.lit(" ("), F.col("project_type"), F.lit(")")).alias("title"))


def case_trim(spark, root) -> DataFrame:
    """Contacts' names upper-cased and addresses with outer white space removed."""
    c = Tables(spark, root).contacts
    return c.select("name", F.upper("name").alias("name_upper"), dates.strip_outer("email").alias("email"))


def split_column(spark, root) -> DataFrame:
    """Workbook headers' ``<label> - <name>`` split into the board label and name."""
    h = Tables(spark, root).form_headers
    parts = F.split("board_number_name", r"\s*-\s*", 2)  # the name itself may hold hyphens
    return h.select("path", "board_number_name", F.get(parts, F.lit(0)).alias("board_label"),
                    F.get(parts, F.lit(1)).alias("board_name"))


def parse_keys(spark, root) -> DataFrame:
    """Keys parsed from names: board number from each file name, harvest date from its folder."""
    m = Tables(spark, root).manifest
    return m.select("path", "file", text.board_from_file("file").alias("board_number"),
                    dates.folder_date("path").alias("date_harvest"))


def html_entities(spark, root) -> DataFrame:
    """Event descriptions with curly quotes and dashes as HTML entities, ready for a notice body."""
    e = Tables(spark, root).project_events
    return e.select("project_id", "event_id", text.html_entities("project_description").alias("description_html"))


def parse_date(spark, root) -> DataFrame:
    """Opening-ceremony dates typed from the forms' text (ISO, serial, or ``Jan. 12 2025``)."""
    b = Tables(spark, root).form_basic
    return b.select("path", "seq", "date_opening_ceremony",
                    dates.parse_form_date("date_opening_ceremony").alias("opening_ceremony"))


def serial_to_date(spark, root) -> DataFrame:
    """Workbook meeting dates written as spreadsheet serials, as dates (other text is NULL)."""
    h = Tables(spark, root).form_headers
    raw = dates.strip_outer("date_meeting")
    serial = F.when(raw.rlike(dates.NUMBER), dates.serial_to_date(raw.try_cast("double")))
    return h.select("path", "date_meeting", serial.alias("serial_date"))


def format_date(spark, root) -> DataFrame:
    """Meeting dates as headings (``March 05, 2025``), ISO text and year."""
    h = Tables(spark, root).history
    return h.select("seq", "project_id", dates.heading("date_meeting").alias("heading"),
                    dates.iso_text("date_meeting").alias("iso"), F.year("date_meeting").alias("year"))


def date_arithmetic(spark, root) -> DataFrame:
    """Per project: days from original date to ATP, the ATP date a year earlier, and years between."""
    p = Tables(spark, root).projects
    return p.select("project_id", F.datediff("date_atp", "date_ori").alias("days_to_atp"),
                    dates.shift_months(F.col("date_atp"), -12).alias("atp_year_before"),
                    dates.fractional_years(F.col("date_ori"), F.col("date_atp")).alias("years_to_atp"))


def fiscal_year(spark, root, start_month: int = 4) -> DataFrame:
    """Fiscal year of each project's ATP, such as ``2023-24`` (years start in April)."""
    p = Tables(spark, root).projects
    return p.select("project_id", "date_atp",
                    dates.fiscal_label(dates.fiscal_year("date_atp", start_month)).alias("fiscal_year"))


def row_min_max(spark, root) -> DataFrame:
    """Earliest and latest milestone date of each history row."""
    h = Tables(spark, root).history
    return h.select("seq", "project_id", numbers.row_min(*MILESTONES).alias("earliest"),
                    numbers.row_max(*MILESTONES).alias("latest"))


def math(spark, root) -> DataFrame:
    """Report arithmetic: cost over funding (NULL over 0), rounded half to even, cost in whole thousands
    rounded up, and whether the program parts add up to the total."""
    r = Tables(spark, root).period_report
    parts = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in REPORT_FUNDING[:-1]])
    spend = numbers.ratio("total_cost", "total_funding")
    return r.select("project_id", "period", spend.alias("cost_ratio"),
                    numbers.round_even(spend, 2).alias("cost_ratio_rounded"),
                    F.ceil(F.col("total_cost") / 1000).alias("cost_thousands"),
                    numbers.near(parts, F.col("total_funding")).alias("parts_add_up"))


# Project IDs known to be written wrongly on the forms, and the IDs they stand for.
ID_CORRECTIONS = [("55-040-01-01", "55-040-01")]


def recode_values(spark, root, id_corrections=ID_CORRECTIONS) -> DataFrame:
    """Monthly form rows with known wrong project IDs corrected and cost-basis spellings standardised."""
    r = Tables(spark, root).form_rows.select("path", "seq", "project_id", "cost_basis")
    fixes = spark.createDataFrame(list(id_corrections), "from_value string, to_value string")
    out = columns.recode_values(r, "project_id", fixes)
    return columns.recode_values(out, "cost_basis", history.COST_BASIS_LABELS)


# ---------------------------------------------------------------- table functions

def _yes_no(c) -> Column:
    """``yes``/``no`` in any case as ``Yes``/``No``; other answers unchanged."""
    return F.when(F.lower(c) == "yes", "Yes").when(F.lower(c) == "no", "No").otherwise(c)


def fold_transforms(spark, root) -> DataFrame:
    """Submitted basic information after a list of cleanups applied one after another."""
    b = Tables(spark, root).form_basic.select("path", "seq", "project_id", "location_city",
                                              "location_postal_code", "sign_installed")
    steps = [
        lambda df: df.withColumn("location_city", text.upper_trim("location_city")),
        lambda df: df.withColumn("location_postal_code",
                                 F.regexp_replace(F.upper("location_postal_code"), r"\s+", "")),
        lambda df: df.withColumn("sign_installed", _yes_no(dates.strip_outer("sign_installed"))),
    ]
    return reduce(lambda df, step: df.transform(step), steps, b)
