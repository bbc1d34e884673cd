"""Project statuses: which projects the tracker carries, tender approvals, construction status.

Approval status is computed with one grouped aggregation per project: the
latest event of each stage is found with ``max_by`` over an ordering struct,
so partial aggregation reduces every project before the shuffle and no
window has to hold a project's events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.functions.text import matches_ci, numeric_suffix
from capitrack.operators.relational import coalesce_join
from capitrack.operators.windows import first_per_key

ATP = "ATP"
PRE = "Pre-Tender Budget"
POST = "Post-Tender Budget"
APPROVAL_PATTERN = "^ATP$|pre-tender|post-tender"
MILESTONES = ["date_site_purchase", "date_construction", "date_substantial_completion",
              "date_opening", "date_completion"]

# Selection policies for the projects the next tracker carries.
ACTIVE_POLICIES = ("in_progress", "in_progress_or_unknown", "recent_or_open", "not_closed")


def active_projects(projects: DataFrame, status: DataFrame, policy: str = "in_progress",
                    as_of=None) -> DataFrame:
    """Projects the next tracker carries, with their board.

    ``in_progress`` (default): primary capital projects whose status is
    exactly ``In Progress``.  Older policies: ``in_progress_or_unknown`` also
    keeps projects whose two status fields are both NULL; ``not_closed`` keeps
    projects neither cancelled nor complete; ``recent_or_open`` keeps
    uncancelled projects opening after two years before ``as_of``.
    """
    j = projects.select("project_id", "board_number").join(status, "project_id", "left")
    pcp = F.col("primary_capital_project")
    cs = F.col("construction_status")
    if policy == "in_progress":
        keep = (pcp == F.lit(True)) & (cs == "In Progress")
    elif policy == "in_progress_or_unknown":
        keep = ((pcp == F.lit(True)) & (cs == "In Progress")) | (pcp.isNull() & cs.isNull())
    elif policy == "not_closed":
        keep = ~F.coalesce(cs.isin("Cancelled", "Complete"), F.lit(False))
    elif policy == "recent_or_open":
        limit = F.add_months(F.lit(as_of).cast("date"), -24)
        keep = (~F.coalesce(cs == "Cancelled", F.lit(False))
                & (F.col("date_opening").isNull() | (F.col("date_opening") > limit)))
    else:
        raise ValueError(f"unknown policy {policy}; choose from {ACTIVE_POLICIES}")
    return j.where(F.coalesce(keep, F.lit(False))).select("project_id", "board_number")


def approval_events(events: DataFrame) -> DataFrame:
    """Approval events with ``within_budget`` and the type stripped of `` (Within)``."""
    return (events.where(matches_ci(F.col("event_type"), APPROVAL_PATTERN))
            .select("project_id", "event_number", "event_date",
                    F.col("event_type").contains("Within").alias("within_budget"),
                    F.replace(F.col("event_type"), F.lit(" (Within)"), F.lit("")).alias("stage")))


def _best(stage: str, value: Column) -> Column:
    """``value`` of the stage's latest event: latest date (NULL only if none dated),
    then smaller event number (NULL last), then not within budget."""
    order = F.struct(F.col("event_date"), -F.col("event_number"), ~F.col("within_budget"))
    return F.max_by(value, F.when(F.col("stage") == stage, order))


def stage_summary(events: DataFrame) -> DataFrame:
    """Per project: date and within-budget flag of the latest ATP, pre- and post-tender event.

    ``has_<stage>`` tells whether the stage has any counted event.
    """
    ev = approval_events(events)
    aggs = []
    for key, stage in (("atp", ATP), ("pre", PRE), ("post", POST)):
        aggs += [
            F.max(F.when(F.col("stage") == stage, F.col("event_date"))).alias(f"{key}_date"),
            _best(stage, F.col("within_budget")).alias(f"{key}_within"),
            F.max(F.col("stage") == stage).alias(f"has_{key}"),
        ]
    return ev.groupBy("project_id").agg(*aggs)


def _dated_label(date_col: str, within_col: str) -> Column:
    d = F.date_format(F.col(date_col), "yyyy-MM-dd")
    return F.when(F.col(within_col), F.concat(d, F.lit(" (Within Budget)"))).otherwise(
        F.concat(d, F.lit(" (Additional Funding)")))


def approval_status(events: DataFrame, snapshot: DataFrame, included: DataFrame, as_of) -> DataFrame:
    """Pre- and post-tender approval status of each included project.

    First match per stage: dated and within budget, ``<date> (Within
    Budget)``; dated, ``<date> (Additional Funding)``; the project has a dated
    ATP, ``Not Necessary``; construction began before ``as_of``, ``MISSING``;
    else ``Not Yet Approved``.
    """
    summary = stage_summary(events)
    started = snapshot.select("project_id", (F.col("date_construction") < F.lit(as_of).cast("date"))
                              .alias("in_construction"))
    j = included.select("project_id").join(summary, "project_id", "left").join(started, "project_id", "left")

    def label(key):
        return (F.when(F.col(f"{key}_date").isNotNull(), _dated_label(f"{key}_date", f"{key}_within"))
                .when(F.col("atp_date").isNotNull(), "Not Necessary")
                .when(F.coalesce(F.col("in_construction"), F.lit(False)), "MISSING")
                .otherwise("Not Yet Approved"))

    return j.select("project_id", label("pre").alias("pre_tender_complete"),
                    label("post").alias("post_tender_complete"))


def latest_commitment(commitments: DataFrame) -> DataFrame:
    """Each project's commitment with the highest number after ``|`` (compared as a number)."""
    return first_per_key(commitments.withColumn("_n", numeric_suffix("event_id")), ["project_id"],
                         [F.col("_n").desc_nulls_last(), F.col("event_id").desc()]).drop("_n")


def first_commitment(commitments: DataFrame) -> DataFrame:
    """Each project's commitment with the lowest number after ``|`` (``|2`` before ``|10``)."""
    return first_per_key(commitments.withColumn("_n", numeric_suffix("event_id")), ["project_id"],
                         [F.col("_n").asc_nulls_last(), F.col("event_id").asc()]).drop("_n")


def commitment_date_fallback(snapshot: DataFrame, commitments: DataFrame) -> DataFrame:
    """Snapshot milestone dates, each NULL filled from the latest commitment's same column."""
    return coalesce_join(snapshot, latest_commitment(commitments).select("project_id", *MILESTONES),
                         ["project_id"], MILESTONES)


def tender_status_legacy(events: DataFrame, snapshot: DataFrame, commitments: DataFrame,
                         included: DataFrame, as_of, cutoff) -> DataFrame:
    """Earlier three-tier tender status with grandfathering.

    (1) Projects with a counted pre- or post-tender event: dated stages are
    labelled as in :func:`approval_status`; a missing pre-tender is
    ``MISSING`` when a post-tender is dated, a missing post-tender is
    ``MISSING`` when construction began before ``as_of``, otherwise ``Not yet
    submitted/reviewed``; package and review fields are NULL.  (2) Other
    projects whose construction date (snapshot, else latest commitment) is
    before ``cutoff``: ``Not Applicable`` everywhere.  (3) The rest: not yet
    submitted, package types not yet known.
    """
    summary = stage_summary(events)
    known = included.select("project_id").join(snapshot.select("project_id", *MILESTONES), "project_id", "left")
    dated = commitment_date_fallback(known, commitments)
    built = dated.select("project_id", "date_construction")
    j = (included.select("project_id").join(summary, "project_id", "left")
         .join(built, "project_id", "left"))
    has_tender = F.coalesce(F.col("has_pre") | F.col("has_post"), F.lit(False))
    grandfathered = F.coalesce(F.col("date_construction") < F.lit(cutoff).cast("date"), F.lit(False))
    began = F.coalesce(F.col("date_construction") < F.lit(as_of).cast("date"), F.lit(False))
    not_yet = "Not yet submitted/reviewed"
    pre = (F.when(F.col("pre_date").isNotNull(), _dated_label("pre_date", "pre_within"))
           .when(F.col("post_date").isNotNull(), "MISSING").otherwise(not_yet))
    post = (F.when(F.col("post_date").isNotNull(), _dated_label("post_date", "post_within"))
            .when(began, "MISSING").otherwise(not_yet))
    null = F.lit(None).cast("string")

    def pick(tender, old, rest):
        return F.when(has_tender, tender).when(grandfathered, F.lit(old)).otherwise(F.lit(rest))

    return j.select(
        "project_id",
        pick(pre, "Not Applicable", not_yet).alias("pre_tender_complete"),
        pick(post, "Not Applicable", not_yet).alias("post_tender_complete"),
        pick(null, "Not Applicable", "Not Yet Known").alias("pretender_package_type"),
        pick(null, "Not Applicable", "Not Yet Known").alias("posttender_package_type"),
        pick(null, "Not Applicable", not_yet).alias("pre_tender_documents_reviewed"),
        pick(null, "Not Applicable", not_yet).alias("post_tender_documents_reviewed"),
    )


def refresh_status(snapshot: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Construction status as of a day, then gaps filled from the status table.

    ``Cancelled`` stays; else ``Complete`` after opening, ``Under
    Construction`` after construction start, ``Planning`` on or before it,
    else unchanged.  The result is full-joined to the status table and each
    NULL status or date takes the table's value.
    """
    day = F.lit(as_of).cast("date")
    s = snapshot.select(
        "project_id",
        F.when(F.col("construction_status") == "Cancelled", "Cancelled")
        .when(day > F.col("date_opening"), "Complete")
        .when(day > F.col("date_construction"), "Under Construction")
        .when(day <= F.col("date_construction"), "Planning")
        .otherwise(F.col("construction_status")).alias("construction_status"),
        "date_construction", "date_opening").alias("s")
    t = status.select("project_id", "construction_status", "date_construction", "date_opening").alias("t")
    j = s.join(t, F.col("s.project_id") == F.col("t.project_id"), "full")
    return j.select(
        F.coalesce("s.project_id", "t.project_id").alias("project_id"),
        *[F.coalesce(f"s.{c}", f"t.{c}").alias(c)
          for c in ("construction_status", "date_construction", "date_opening")])


def baseline_extract(refreshed: DataFrame, projects: DataFrame, commitments: DataFrame) -> DataFrame:
    """Current dates and scope beside the first commitment's dates and a standalone child-care flag."""
    p = projects.select("project_id", "scope_otg_added", "scope_cc_spaces_added",
                        F.coalesce(F.col("project_category") == "Child Care", F.lit(False)).alias("cc_standalone"))
    first = first_commitment(commitments).select(
        "project_id", F.col("date_construction").alias("baseline_date_construction"),
        F.col("date_opening").alias("baseline_date_opening"))
    return (refreshed.join(p, "project_id").join(first, "project_id", "left")
            .select("project_id", "construction_status", "date_construction", "date_opening",
                    "scope_otg_added", "scope_cc_spaces_added", "baseline_date_construction",
                    "baseline_date_opening", "cc_standalone"))


def schedule_slippage(baselines: DataFrame, projects: DataFrame) -> DataFrame:
    """Per board and milestone: days from the first committed date to the current one, where both are known.

    ``late`` counts the projects behind their commitment; early ones have negative days.
    """
    slips = F.array(*[F.struct(F.lit(name).alias("milestone"),
                               F.datediff(f"date_{name}", f"baseline_date_{name}").alias("days"))
                      for name in ("construction", "opening")])
    rows = baselines.join(projects.select("project_id", "board_number"), "project_id").select("board_number", F.inline(slips))
    return rows.where("days is not null").groupBy("board_number", "milestone").agg(
        F.count(F.lit(1)).alias("projects"), F.count_if(F.col("days") > 0).alias("late"), F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"), F.max("days").alias("max_days"))
