"""Next cycle's tracker dataset: funding buckets, meeting slots, wide minutes, bundles, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capitrack.functions.dates import folder_date, heading, parse_form_date
from capitrack.functions.nulls import strict_sum
from capitrack.functions.text import board_text, clean_email
from capitrack.operators.columns import conform
from capitrack.operators.relational import coalesce_join
from capitrack.operators.reshape import nest_in_chunks, null_row_if_empty
from capitrack.operators.windows import first_per_key
from capitrack.plans.harvest import MINUTES_PLACEHOLDER
from capitrack.plans.history import DIGEST, with_digest
from capitrack.plans.status import MILESTONES, latest_commitment
from capitrack.sources.store import value_part, write_parts

# Project types summed into each funding bucket; every other type, NULL included, is "other".
CONSTRUCTION_TYPES = ["Addition", "New Construction", "Purchase", "Retrofit"]
DEMOLITION_TYPES = ["Demolition"]
SITE_TYPES = ["Land Acquisition"]
# Program amounts subtracted from a project's total to leave its unexplained funding.
PROGRAM_COLUMNS = ["funding_lp", "funding_cp", "funding_fdk", "funding_cc", "funding_eo", "funding_chr"]
SLOTS = 24
STARTING_STATUS = "In Progress"


def funding_by_type(projects: DataFrame) -> DataFrame:
    """Funding per (parent_id, board_number) in construction, demolition, site and other buckets.

    A bucket is NULL when it has no project or any of its amounts is NULL.
    NULL parent ids form one group per board.
    """
    t = F.col("project_type")
    known = CONSTRUCTION_TYPES + DEMOLITION_TYPES + SITE_TYPES
    other = t.isNull() | ~t.isin(*known)
    return projects.groupBy("parent_id", "board_number").agg(
        strict_sum("funding_total", t.isin(*CONSTRUCTION_TYPES)).alias("funding_construction"),
        strict_sum("funding_total", t.isin(*DEMOLITION_TYPES)).alias("funding_demo"),
        strict_sum("funding_total", t.isin(*SITE_TYPES)).alias("funding_site"),
        strict_sum("funding_total", other).alias("funding_other_projects"),
    ).select("parent_id", "board_number",
             *[F.col(c).cast("decimal(18,2)").alias(c) for c in
               ("funding_construction", "funding_demo", "funding_site", "funding_other_projects")])


def funding_residual(projects: DataFrame, boards: DataFrame) -> DataFrame:
    """Total funding less the six program amounts (NULL if any is NULL), with the board's name."""
    other = F.col("funding_total")
    for c in PROGRAM_COLUMNS:
        other = other - F.col(c)
    p = projects.select("project_id", "board_number", other.cast("decimal(18,2)").alias("funding_other"))
    b = boards.select("board_number", "board_name")
    return p.join(b, "board_number", "left").select("project_id", "board_number", "board_name", "funding_other")


def meeting_slots(history: DataFrame, n: int = SLOTS) -> DataFrame:
    """Each board's ``n`` latest distinct meeting dates, slot 1 newest, with headings.

    Dates are made distinct per board first, so ranking never sees a
    board's full history in one task.
    """
    dates = history.select("board_number", "date_meeting").where(F.col("date_meeting").isNotNull()).distinct()
    w = Window.partitionBy("board_number").orderBy(F.col("date_meeting").desc())
    return (dates.withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= n)
            .select("board_number", F.col("slot").cast("int").alias("slot"), "date_meeting",
                    heading("date_meeting").alias("heading")))


def minutes_by_meeting(history: DataFrame) -> DataFrame:
    """One row per (project_id, date_meeting): the latest harvest's row, then greatest seq."""
    order = [F.col("date_harvest").desc_nulls_last(), F.col("seq").desc_nulls_last(), F.col(DIGEST).desc()]
    return first_per_key(with_digest(history), ["project_id", "date_meeting"], order).select(
        "project_id", "date_meeting", "date_harvest", "seq", "meeting_minutes")


def minutes_wide(history: DataFrame, slots: DataFrame) -> DataFrame:
    """A project's minutes on each slot of its board; NULL where it has no row for that meeting."""
    boards = history.groupBy("project_id").agg(F.max("board_number").alias("board_number"))
    grid = boards.join(slots.select("board_number", "slot", "date_meeting"), "board_number")
    minutes = minutes_by_meeting(history).select("project_id", "date_meeting", "meeting_minutes")
    return (grid.join(minutes, ["project_id", "date_meeting"], "left")
            .select("project_id", "slot", "meeting_minutes"))


def general_minutes_wide(slots: DataFrame, general: DataFrame) -> DataFrame:
    """Board-level minutes on each of the board's slots."""
    g = general.select("board_number", "date_meeting", "meeting_minutes_general")
    return (slots.join(g, ["board_number", "date_meeting"], "left")
            .select("board_number", "slot", "meeting_minutes_general"))


def to_wide(long: DataFrame, keys, value: str, prefix: str, n: int = SLOTS) -> DataFrame:
    """Slots 1..n as columns ``<prefix>1..n``; the fixed value list keeps the schema stable."""
    return (long.groupBy(*keys).pivot("slot", list(range(1, n + 1))).agg(F.first(value))
            .select(*keys, *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(1, n + 1)]))


def carry_forward_info(basic: DataFrame, included: DataFrame) -> DataFrame:
    """Sign installed and opening ceremony date per active project, from its latest submitted form."""
    rows = basic.join(included.select("project_id"), "project_id", "left_semi").withColumn(
        "_folder", folder_date("path"))
    first = first_per_key(rows, ["project_id"], [F.col("_folder").desc_nulls_last(), F.col("seq").desc_nulls_last()])
    return first.select("project_id", "sign_installed",
                        parse_form_date("date_opening_ceremony").alias("date_opening_ceremony"))


def latest_form_values(form_rows: DataFrame, *columns: str) -> DataFrame:
    """Columns of each project's row in its latest-harvested workbook (greatest seq), ungated."""
    rows = form_rows.select("project_id", "path", "seq", *columns).withColumn("_folder", folder_date("path"))
    first = first_per_key(rows.where(F.col("project_id").isNotNull()), ["project_id"],
                          [F.col("_folder").desc_nulls_last(), F.col("seq").desc_nulls_last()])
    return first.select("project_id", *columns)


TRACKER_COLUMNS = (
    "project_id string, board_number decimal(6,1), project_name string, project_type string, "
    "date_meeting date, date_site_purchase date, date_construction date, "
    "date_substantial_completion date, date_opening date, date_completion date, "
    "construction_status string, meeting_minutes string, funding_construction decimal(18,2), "
    "funding_demo decimal(18,2), funding_site decimal(18,2), funding_other_projects decimal(18,2), "
    "pre_tender_complete string, post_tender_complete string, error_explained_23 string, "
    "error_explained_30 string"
)


def tracker_rows(included: DataFrame, snapshot: DataFrame, projects: DataFrame, commitments: DataFrame,
                 approvals: DataFrame, form_rows: DataFrame) -> DataFrame:
    """One row per active project for the next tracker cycle.

    Snapshot dates with NULLs filled from the latest commitment; name, board
    and type from projects; the four funding buckets of the project's
    (parent, board); both tender statuses; status reset to ``In Progress``
    and minutes cleared; the explanations of the latest submitted form.
    """
    known = included.select("project_id").join(snapshot.select("project_id", "date_meeting", *MILESTONES),
                                               "project_id", "left")
    snap = coalesce_join(known,
                         latest_commitment(commitments).select("project_id", *MILESTONES),
                         ["project_id"], MILESTONES)
    attrs = projects.select("project_id", "parent_id", "board_number", "project_name", "project_type")
    buckets = funding_by_type(projects).withColumnRenamed("parent_id", "_parent").withColumnRenamed(
        "board_number", "_board")
    base = included.select("project_id").join(attrs, "project_id", "left")
    with_buckets = base.join(
        buckets, F.col("parent_id").eqNullSafe(F.col("_parent")) & (F.col("board_number") == F.col("_board")),
        "left").drop("_parent", "_board", "parent_id")
    err = latest_form_values(form_rows, "error_explained_23", "error_explained_30")
    out = (with_buckets.join(snap, "project_id", "left")
           .join(approvals.select("project_id", "pre_tender_complete", "post_tender_complete"), "project_id", "left")
           .join(err, "project_id", "left")
           .withColumn("construction_status", F.lit(STARTING_STATUS))
           .withColumn("meeting_minutes", F.lit(None).cast("string")))
    return conform(out, TRACKER_COLUMNS)


def with_past_minutes(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``meeting_minutes_minus_1`` to ``_24``: minutes of the board's latest meetings, newest first.

    A meeting that the project missed leaves its column NULL.
    """
    h = history.select("project_id", "board_number", "date_meeting", "date_harvest", "seq", "meeting_minutes")
    own = minutes_wide(h.join(rows.select("project_id"), "project_id", "left_semi"), meeting_slots(h))
    return rows.join(to_wide(own, ["project_id"], "meeting_minutes", "meeting_minutes_minus_"), "project_id", "left")


def owner_lookup(boards: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each board's analyst and the analyst's manager, with cleaned addresses."""
    a = contacts.select(F.col("name").alias("analyst"), clean_email("email").alias("analyst_email"),
                        "manager")
    m = contacts.select(F.col("name").alias("manager"), clean_email("email").alias("manager_email"))
    return (boards.select("board_number", "board_name", "analyst")
            .join(a, "analyst", "left").join(m, "manager", "left")
            .select("board_number", "board_name", "analyst", "analyst_email", "manager", "manager_email"))


def board_bundle(boards: DataFrame, parts: dict[str, DataFrame], chunk_rows: int = 1000,
                 short=("header", "headings", "general_minutes", "contacts")) -> DataFrame:
    """Nested export records per board: one record per (board, part, chunk) of at most ``chunk_rows`` rows.

    Each part is a table with ``board_number``; a board with no rows in a
    part gets one all-NULL row so every record has the same shape.  The board
    label is ``<number> - <name>``.  Parts named in ``short`` have few rows per board; the others' rows are numbered by many tasks.
    """
    label = boards.select("board_number", F.concat(board_text("board_number"), F.lit(" - "),
                                                    F.col("board_name")).alias("label"))
    out = None
    for name, df in parts.items():
        cols = [c for c in df.columns if c != "board_number"]
        elem = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}"
                                    for f in df.schema.fields if f.name in cols) + ">"
        # A total order over the row's columns keeps chunk membership the same on every run.
        order = [F.col(f"`{f.name}`").asc_nulls_last() for f in df.schema.fields
                 if f.name in cols and f.dataType.typeName() != "map"]
        nested = nest_in_chunks(df, ["board_number"], order, "rows", chunk_rows, spread=name not in short)
        full = (label.join(nested, "board_number", "left")
                .select("board_number", "label", F.lit(name).alias("part"),
                        F.coalesce("chunk", F.lit(0)).alias("chunk"),
                        F.to_json(null_row_if_empty(F.col("rows"), elem)).alias("rows_json")))
        out = full if out is None else out.unionByName(full)
    return out


def export_partitions(rows: DataFrame, table: str, key: str = "board_number", chosen=None) -> DataFrame:
    """Store ``rows`` as a table with one folder per value of ``key``, replacing only the ``chosen`` values' parts.

    Other values keep their earlier rows, and a chosen value without rows has none afterwards.  Without ``chosen``
    the whole table is replaced.  Returns the row count written per value; the table reads back with ``read_latest``.
    """
    replaced = None
    if chosen is not None:
        values = rows.sparkSession.createDataFrame([(str(c),) for c in chosen], "value string").select(
            F.col("value").cast(rows.schema[key].dataType).alias(key))
        replaced = {r[0] for r in values.select(value_part(key)).collect()}
        rows = rows.where(F.col(key).isin(*chosen))
    return write_parts(rows, table, value_part(key), replaced=replaced).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def workbook_records(rows: DataFrame, snapshot: DataFrame, projects: DataFrame, info: DataFrame) -> DataFrame:
    """Tracker rows as the board workbooks hold them: ``monthly`` and ``basic_project_info`` fields per project.

    Monthly fields that the tracker rows lack come from the current snapshot, and every project starts as in progress.
    """
    lacking = [c for c in snapshot.columns if c not in rows.columns and c != "record_status"]
    latest = snapshot.select(F.col("project_id").alias("known"), F.struct(F.lit(STARTING_STATUS).alias("record_status"), *lacking).alias("latest"))
    monthly = F.struct(*rows.columns, F.lit(STARTING_STATUS).alias("record_status"), *[F.col(f"latest.{c}") for c in lacking])
    basic = projects.join(info.select("project_id", "sign_installed"), "project_id", "left").select(
        F.col("project_id").alias("project"), F.struct(*projects.columns, "sign_installed").alias("basic_project_info"))
    return (rows.join(latest, F.col("project_id") == F.col("known"), "left").select("board_number", "project_id", monthly.alias("monthly"))
            .join(basic, F.col("project_id") == F.col("project"), "left").drop("project"))


def workbook_headers(boards: DataFrame, included: DataFrame) -> DataFrame:
    """``header`` fields of every board in ``included``: its label, and minutes still to be written; the rest is empty."""
    label = F.when(F.col("board_name").isNotNull(), F.concat(board_text("board_number"), F.lit(" - "), F.col("board_name")))
    return included.select("board_number").distinct().join(boards, "board_number", "left").select("board_number", F.struct(
        label.alias("board_number_name"), F.lit(None).cast("date").alias("date_meeting"),
        F.lit(MINUTES_PLACEHOLDER).alias("meeting_minutes_general_current")).alias("header"))
