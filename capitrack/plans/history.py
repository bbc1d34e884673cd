"""Project history: the current snapshot, merging harvests, rebuilding, versions and changes.

History holds one row per project, meeting and harvest.  Two times matter:
``date_meeting`` (when the board met) and ``date_harvest`` (when the row was
read).  ``seq`` is the store's row order and breaks remaining ties.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capitrack.operators.relational import sync_actions
from capitrack.operators.windows import first_per_key, forward_fill, number_rows, row_digest, top_k_per_key
from capitrack.sources.store import PROJECT_TASK, gather_projects

# Status fields that keep their last known value when a newer row leaves them blank.
CARRIED_FIELDS = [
    "record_status",
    "pretender_package_type",
    "pre_tender_complete",
    "pre_tender_documents_reviewed",
    "posttender_package_type",
    "post_tender_complete",
    "post_tender_documents_reviewed",
]

# Known spellings of the cost basis and the standard label each maps to.
COST_BASIS_LABELS = {
    "Class A": "Based on Class A or B Cost Report",
    "Class A Estimate": "Based on Class A or B Cost Report",
    "Class B": "Based on Class A or B Cost Report",
    "Class B Estimate": "Based on Class A or B Cost Report",
    "Class D": "Based on Class C or lower Cost Report",
    "Class D Estimate": "Based on Class C or lower Cost Report",
    "Par analogie aux coûts actuels des projets similaires": "Based on repeat design",
    "Par analogie avec les projets Kanata Sud et Barrhaven Sud": "Based on repeat design",
    "Based on Tender results": "Based on Tender Results",
    "Tender Results": "Based on Tender Results",
}

# Columns whose change between a project's two latest rows is worth a notice.
CRITICAL_COLUMNS = [
    "cost_total", "construction_status", "square_footage_new", "square_footage_reno",
    "date_site_purchase", "date_construction", "date_substantial_completion",
    "date_opening", "date_completion",
]


DIGEST = "_row_digest"


def snapshot_order() -> list[Column]:
    """Latest harvest first (NULL oldest), then latest meeting, then greatest seq, then digest."""
    return [F.col("date_harvest").desc_nulls_last(), F.col("date_meeting").desc_nulls_last(),
            F.col("seq").desc_nulls_last(), F.col(DIGEST).desc()]


def with_digest(df: DataFrame) -> DataFrame:
    """Add the row digest used as the final tie-break."""
    return df.withColumn(DIGEST, row_digest(df))


def current_snapshot(history: DataFrame) -> DataFrame:
    """The current row of each project: latest harvest, then latest meeting, then greatest seq.

    A correction to an old meeting harvested later therefore becomes current.
    Exact repeated rows tie on everything and give the same row.
    """
    return first_per_key(with_digest(history), ["project_id"], snapshot_order()).drop(DIGEST)


def latest_rows(history: DataFrame, last) -> DataFrame:
    """Each project's rows that can be current, or the one before, now or ahead of the harvest on ``last``.

    All rows that tie are kept, so snapshots and critical changes of these few rows equal those of all history.
    """
    earlier = F.coalesce(F.col("date_harvest") < F.lit(last), F.lit(True))
    order = snapshot_order()[:-1]  # without the digest, which would be computed for every row
    place = F.rank().over(Window.partitionBy("project_id", earlier).orderBy(*order))
    return history.withColumn("_place", place).where("_place <= 2").drop("_place")


# The columns that decide which row is current.
SNAPSHOT_ORDER_COLUMNS = ["project_id", "date_harvest", "date_meeting", "seq"]


def snapshot_columns(history: DataFrame, columns) -> DataFrame:
    """The current row of each project, reading only the ordering columns and ``columns``.

    Rows that tie on the whole order are told apart by a digest of the
    columns read, so the returned values never depend on partitioning, and
    the scan skips every other column (the long text ones above all).
    """
    keep = SNAPSHOT_ORDER_COLUMNS + [c for c in columns if c not in SNAPSHOT_ORDER_COLUMNS]
    return current_snapshot(history.select(*keep))


def recode_cost_basis(df: DataFrame, column: str = "cost_basis") -> DataFrame:
    """Map known cost-basis spellings onto standard labels by exact match; others pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in COST_BASIS_LABELS.items() for x in kv])
    return df.withColumn(column, F.coalesce(F.try_element_at(lookup, F.col(column)), F.col(column)))


def rebuild_history(history: DataFrame) -> DataFrame:
    """Older policy: per project and meeting keep the first harvest (NULL harvest last), then smallest seq."""
    order = [F.col("date_harvest").asc_nulls_last(), F.col("seq").asc_nulls_last(), F.col(DIGEST).asc()]
    return first_per_key(with_digest(history), ["project_id", "date_meeting"], order).drop(DIGEST)


def merge_history(upload: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Fold upload rows (history's columns) into stored history.

    Stored rows harvested on ``as_of`` are dropped for projects in the upload.
    Per (project_id, date_meeting) the row with the latest harvest wins (NULL
    oldest), upload rows before stored ones, then the greatest seq.  Meetings
    are numbered per project into ``event_id``, status fields carry forward
    and the cost basis is recoded.  Merging the same upload again changes
    nothing.
    """
    as_of = F.lit(as_of).cast("date")
    cols = history.columns
    up = upload.select(*cols).withColumn("_from_upload", F.lit(1))
    stored = history.select(*cols).withColumn("_from_upload", F.lit(0))
    # One shuffle by project serves every step below: the per-project flag,
    # the per-(project, meeting) choice, the numbering and the fill, and then
    # writing the stored parts.  Digests do not compress, so they are made after it.
    both = gather_projects(up.unionByName(stored))
    project = [PROJECT_TASK, "project_id"]
    both = both.withColumn(DIGEST, row_digest(both.select(*cols)))
    both = both.withColumn("_in_upload", F.max("_from_upload").over(Window.partitionBy(*project)) == 1)
    both = both.where(~(F.col("_in_upload") & (F.col("_from_upload") == 0)
                        & F.coalesce(F.col("date_harvest") == as_of, F.lit(False)))).drop("_in_upload")
    order = [F.col("date_harvest").desc_nulls_last(), F.col("_from_upload").desc(),
             F.col("seq").desc_nulls_last(), F.col(DIGEST).desc()]
    chosen = first_per_key(both, [*project, "date_meeting"], order).drop("_from_upload", DIGEST)
    by_meeting = [F.col("date_meeting").asc_nulls_last()]
    numbered = number_rows(chosen, project, by_meeting, "_n")
    filled = forward_fill(numbered, project, by_meeting, CARRIED_FIELDS)
    out = recode_cost_basis(filled).withColumn(
        "event_id", F.concat(F.col("project_id"), F.lit("|"), F.col("_n").cast("string"))).drop("_n")
    return out.select("event_id", *cols)


def snapshot_sync(history: DataFrame, cutoff) -> DataFrame:
    """Compare the snapshot as of ``cutoff`` (rows harvested before it) with the current one.

    One row per project in either: insert, delete, update or unchanged.
    """
    target = current_snapshot(history.where(F.col("date_harvest") < F.lit(cutoff).cast("date")))
    source = current_snapshot(history)
    return sync_actions(target, source, ["project_id"], [c for c in history.columns if c != "project_id"])


def row_versions(history: DataFrame, first_harvest=None) -> DataFrame:
    """Superseded and current versions of each project's snapshot row, by harvest date.

    The snapshot at harvest date h is built from rows harvested on or before
    h (NULL harvests always count, as oldest).  Because the harvest date
    leads the snapshot order, the row chosen at h is the best row harvested
    exactly on h when the project has one, and otherwise the row chosen
    before; rows with a NULL harvest are chosen until the first dated one.
    So versions come from one pass per (project, harvest) instead of a
    snapshot per harvest date.  ``first_harvest`` is the first day of the
    whole history, where ``history`` holds only some projects.
    """
    spark = history.sparkSession
    first_h = first_harvest or history.agg(F.min("date_harvest")).first()[0]
    history = with_digest(history)
    inner = [F.col("date_meeting").desc_nulls_last(), F.col("seq").desc_nulls_last(), F.col(DIGEST).desc()]
    dated = first_per_key(history.where(F.col("date_harvest").isNotNull()),
                          ["project_id", "date_harvest"], inner)
    dated = dated.select("project_id", F.col("date_harvest").alias("valid_from"), "seq", "date_meeting")
    if first_h is None:
        return spark.createDataFrame([], "project_id string, valid_from date, valid_to date, seq bigint, date_meeting date")
    first_dated = dated.groupBy("project_id").agg(F.min("valid_from").alias("_first"))
    undated = first_per_key(history.where(F.col("date_harvest").isNull()), ["project_id"], inner)
    undated = (undated.join(first_dated, "project_id", "left")
               .where(F.col("_first").isNull() | (F.col("_first") > F.lit(first_h)))
               .select("project_id", F.lit(first_h).cast("date").alias("valid_from"), "seq", "date_meeting"))
    steps = dated.unionByName(undated)
    w = Window.partitionBy("project_id").orderBy("valid_from")
    changed = steps.withColumn("_prev", F.lag("seq").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("seq")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "project_id", "valid_from", "valid_to", "seq", "date_meeting")


def portfolio_trend(history: DataFrame) -> DataFrame:
    """Per month end, board and construction status: ``projects`` in that state and their ``cost_total``.

    A project's state at a month's end is its current row among those harvested by then, and lasts
    until a later month's harvest.  Each state counts into its group when it begins and out when it
    ends, so only changes are grouped and summed up, never every project in every month.
    """
    month = F.year("date_harvest") * 12 + F.month("date_harvest") - 1
    dated = history.where("date_harvest is not null")
    # Structs compare field by field with NULL lowest: the snapshot order, then the values themselves.
    states = dated.groupBy("project_id", month.alias("month")).agg(F.max(F.struct(
        "date_harvest", "date_meeting", "seq", "board_number", "construction_status", "cost_total")).alias("s"))
    until = F.lead("month").over(Window.partitionBy("project_id").orderBy("month"))
    steps = states.withColumn("until", until).select(
        "s.board_number", "s.construction_status", "s.cost_total",
        F.inline(F.array(F.struct("month", F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n")))))
    group = ["board_number", "construction_status"]
    changes = steps.where("month is not null").groupBy(*group, "month").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("cost_total").isNotNull(), F.col("n"))).alias("known"),
        F.sum(F.col("cost_total") * F.col("n")).alias("cost"))
    in_order = Window.partitionBy(*group).orderBy("month")
    last = dated.agg(F.max(month)).first()[0]
    totals = changes.select(
        *group, "month", (F.coalesce(F.lead("month").over(in_order), F.lit(last) + 1) - 1).alias("to"),
        *[F.sum(c).over(in_order).alias(c) for c in ("n", "known", "cost")])
    return totals.where("n > 0").withColumn("m", F.explode(F.sequence("month", "to"))).select(
        F.last_day(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))).alias("month_end"),
        *group, F.col("n").alias("projects"), F.when(F.col("known") > 0, F.col("cost")).cast("decimal(28,2)").alias("cost_total"))


def critical_changes(history: DataFrame) -> DataFrame:
    """Both of a project's two latest rows (by harvest, meeting, seq) when they differ in a critical column."""
    top2 = top_k_per_key(with_digest(history), ["project_id"], snapshot_order(), 2, "rank").drop(DIGEST)
    # The two rows already lie together; they differ if the least and the greatest do.
    both = Window.partitionBy("project_id")
    values = F.struct(*CRITICAL_COLUMNS)
    spread = top2.withColumns({"_least": F.min(values).over(both), "_greatest": F.max(values).over(both)})
    return spread.where(~F.col("_least").eqNullSafe(F.col("_greatest"))).drop("_least", "_greatest")


def milestone_status(df: DataFrame, when_col: str = "date_meeting") -> Column:
    """Construction status from milestone dates against ``when_col``; first match wins."""
    d = F.col(when_col)
    return (F.when(F.col("date_completion") <= d, "Complete")
            .when(F.col("date_opening") <= d, "Open")
            .when(F.col("date_construction") <= d, "Under Construction")
            .when(F.col("date_construction") > d, "Planning"))


def merged_comments(df: DataFrame) -> Column:
    """Non-NULL design, site, cost and general comments joined as ``DESIGN: .. SITE: ..``; none is NULL."""
    parts = []
    for label, col in (("DESIGN: ", "design_comments"), ("SITE: ", "site_comments"),
                       ("COST: ", "cost_comments"), ("GENERAL: ", "comments")):
        c = F.col(col) if col in df.columns else F.lit(None).cast("string")
        parts.append(F.concat(F.lit(label), c))
    text = F.concat_ws(" ", *parts)
    none = reduce(lambda a, b: a & b, [p.isNull() for p in parts])
    return F.when(~none, text)


def recovered_minutes(history: DataFrame) -> DataFrame:
    """Per project and meeting: its last harvested row, and the last minutes that are more than white space.

    Output: the keys, ``row`` (a struct of the last row), ``minutes`` (``date_harvest``, ``seq`` and ``meeting_minutes`` of the
    row they come from) and ``restored``: whether the last row itself had none.
    """
    text = F.struct("date_harvest", "seq", "meeting_minutes")  # NULL is least
    written = F.col("meeting_minutes").rlike(r"(?U)\S")  # no-break spaces count as white space
    last = F.max_by(F.struct(*history.columns), F.struct("date_harvest", "seq", "meeting_minutes", DIGEST))
    found = with_digest(history).groupBy("project_id", "date_meeting").agg(last.alias("row"), F.max(F.when(written, text)).alias("minutes"))
    blank = ~F.coalesce(F.col("row.meeting_minutes").rlike(r"(?U)\S"), F.lit(False))
    return found.withColumn("restored", F.col("minutes").isNotNull() & blank)


def opening_outlook(history: DataFrame) -> DataFrame:
    """When projects still to open will likely open, from the errors of past forecasts with the same lead.

    A lead is the number of calendar months from the meeting to the forecast opening.  ``likely_opening`` and
    ``late_opening`` add the error that half and nine tenths of such forecasts did not exceed.  Errors are counted
    by their length in days, so a lead with very many forecasts is never sorted as a whole.
    """
    h = history.select("project_id", "date_harvest", "date_meeting", "seq", "date_opening")
    state = h.groupBy("project_id").agg(F.max(F.struct("date_harvest", "date_meeting", "seq", "date_opening")).alias("s")).select(
        "project_id", "s.date_meeting", "s.date_opening")
    lead = ((F.year("date_opening") - F.year("date_meeting")) * 12 + F.month("date_opening") - F.month("date_meeting")).alias("lead_months")
    opened = state.where("date_opening <= date_meeting").select("project_id", F.col("date_opening").alias("actual"))
    forecasts = (h.join(opened, "project_id").groupBy("project_id", "date_meeting", "actual")
                 .agg(F.max(F.struct("date_harvest", "seq", "date_opening")).alias("f"))
                 .select("date_meeting", "actual", "f.date_opening").where("date_opening > date_meeting"))
    errors = forecasts.groupBy(lead, F.datediff("actual", "date_opening").alias("days")).count()
    of_lead = Window.partitionBy("lead_months")
    upto = F.sum("count").over(of_lead.orderBy("days"))
    shares = errors.withColumns({"upto": upto, "all": F.sum("count").over(of_lead)}).groupBy("lead_months").agg(
        F.max("all").alias("forecasts"), F.min(F.when(F.col("upto") * 10 >= F.col("all") * 5, F.col("days"))).alias("likely"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all") * 9, F.col("days"))).alias("late"))
    ahead = state.where("date_opening > date_meeting").select("*", lead)
    return ahead.join(shares, "lead_months", "left").select(
        "project_id", "date_meeting", "date_opening", "lead_months", F.coalesce("forecasts", F.lit(0)).alias("forecasts"),
        F.date_add("date_opening", F.col("likely")).alias("likely_opening"), F.date_add("date_opening", F.col("late")).alias("late_opening"))
