"""Funding analysis over the wide funding report and the approval events.

The interim analysis splits each reported project into child-care and
school parts, buckets it by approval timing, escalates current funding by
cost ratios and summarises current against projected funding.  Every step
takes an optional ``by`` list of extra grouping columns so the same plan runs
per board without collecting a board's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capitrack.functions.dates import fiscal_label, fiscal_year
from capitrack.functions.nulls import floor_zero, strict_sum
from capitrack.functions.text import matches_ci
from capitrack.operators.relational import priority_union
from capitrack.operators.windows import first_per_key
from capitrack.plans.quality import CURRENT, PREVIOUS, period_rows
from capitrack.plans.tracker import PROGRAM_COLUMNS

# First fiscal year (start year) of the current funding cycle; older anticipated years map onto it.
CYCLE_START_YEAR = 2023
# Ratios this close to 1 count as "no change" (the tolerance of a floating-point equality test).
NEAR_ONE = 1.5e-8
MINISTRY = "With Ministry"  # a previous construction status, and the timing that follows from it
# Growth cap of child-care costs used for exposure.
EXPOSURE_CAP = 1.25
SOURCES = [("cc", "share"), ("school", "1 - share"), ("total", "1")]


def allocate_cost(rows: DataFrame, by=()) -> DataFrame:
    """Three rows per report row: ``cc``, ``school`` and ``total`` parts of funding and projected cost.

    share = cc funding / total funding, 0 when either is NULL or the total
    is 0; the parts use factors share, 1 - share and 1.
    """
    cc, total = F.col("cc_funding").cast("double"), F.col("total_funding").cast("double")
    share = F.when(cc.isNull() | total.isNull() | (total == 0), F.lit(0.0)).otherwise(cc / total)
    parts = F.array(*[F.struct(F.lit(name).alias("source"), F.expr(factor).alias("factor"))
                      for name, factor in SOURCES])
    return (rows.select("project_id", *by, share.alias("share"), total.alias("_tf"),
                        F.col("total_cost").cast("double").alias("_tc"))
            .select("project_id", *by, "share", "_tf", "_tc", F.inline(parts))
            .select("project_id", *by, "source", "share",
                    (F.col("_tf") * F.col("factor")).alias("current_funding"),
                    (F.col("_tc") * F.col("factor")).alias("projected_cost")))


def _dated_timing():
    """Timing of a row that was not with the ministry."""
    fy = F.greatest(fiscal_year("atp_anticipated_date"), F.lit(CYCLE_START_YEAR))
    return (F.when(F.col("atp_anticipated_date").isNotNull(), F.concat(F.lit("ATP "), fiscal_label(fy), F.lit(" FY")))
            .when(F.col("atp_date").isNotNull(), "Under Construction")
            .otherwise("Error"))


def timing_bucket(report: DataFrame, by=()) -> DataFrame:
    """Approval-timing bucket of each current-period row.

    ``With Ministry`` when the project's previous-period status was exactly
    that; else ``ATP <fiscal year> FY`` from the anticipated approval (older
    years become the current cycle's); else ``Under Construction`` when
    approved; else ``Error``.
    """
    keys = ["project_id", *by]
    ministry = (period_rows(report, PREVIOUS).where(F.col("construction_status") == MINISTRY)
                .select(*keys).distinct().withColumn("_ministry", F.lit(True)))
    cur = period_rows(report).join(ministry, keys, "left")
    return cur.select(*keys, F.when(F.col("_ministry"), MINISTRY).otherwise(_dated_timing()).alias("timing"))


def residual_estimates(report: DataFrame, by=()) -> DataFrame:
    """Prior-period allocations, NULL as 0, of projects that did not report this period."""
    keys = ["project_id", *by]
    missing = period_rows(report, PREVIOUS).join(period_rows(report).select(*keys), keys, "left_anti")
    alloc = allocate_cost(missing, by).withColumn(
        "source", F.when(F.col("source").isin("total", "cc"), F.col("source")).otherwise("school"))
    return alloc.groupBy(*keys, "source").agg(
        F.sum(F.coalesce("current_funding", F.lit(0.0))).alias("current_funding"),
        F.sum(F.coalesce("projected_cost", F.lit(0.0))).alias("projected_cost"))


def _ratio(projected, current):
    """Projected cost over current funding: 1 without funding, even if no cost is known; else NULL without either."""
    return F.when(current == 0, F.lit(1.0)).otherwise(projected / current)


def escalate_costs(report: DataFrame, by=()) -> DataFrame:
    """Projected funding per (project, source): current funding times the reported or prior cost ratio.

    First match: both ratios NULL gives 1; no prior gives the reported one;
    a reported ratio of 1 gives the prior; else the reported one.  ``timing``
    is the project's first approval timing by name.  One pass over the report
    sums both periods side by side.
    """
    now, before = (F.col("period") == p for p in (CURRENT, PREVIOUS))
    marked = report.where(now | before).withColumns({
        "_now": now, "_dated": F.when(now, _dated_timing()), "_ministry": before & (F.col("construction_status") == MINISTRY)})

    def total(column: str, current: bool):
        return F.sum(F.when(F.col("_now") == current, F.col(column)))

    sums = allocate_cost(marked, [*by, "_now", "_dated", "_ministry"]).groupBy("project_id", *by, "source").agg(
        total("current_funding", True).alias("current_funding"),
        _ratio(total("projected_cost", True), total("current_funding", True)).alias("reported"),
        _ratio(total("projected_cost", False), total("current_funding", False)).alias("prior"),
        F.when(F.max("_ministry"), MINISTRY).otherwise(F.min("_dated")).alias("timing"), F.max("_now").alias("_reports"))
    rep, pri = F.col("reported"), F.col("prior")
    ratio = (F.when(rep.isNull() & pri.isNull(), F.lit(1.0))
             .when(pri.isNull(), rep)
             .when(F.abs(rep - 1) < NEAR_ONE, pri)
             .otherwise(rep))
    return sums.where("_reports").select("project_id", *by, "source", ratio.alias("ratio"), "current_funding",
                                         (ratio * F.col("current_funding")).alias("projected_funding"), "timing")


def funding_summary(report: DataFrame, by=()) -> DataFrame:
    """Count, current and projected funding and their difference by timing and source, plus ``Total``.

    Sums read NULL as 0.  The totals are a second grouping set over the same rows.
    """
    rows = escalate_costs(report, by).withColumnRenamed("timing", "_timing")
    sets = rows.groupingSets([[*by, "_timing", "source"], [*by, "source"]], *by, "_timing", "source").agg(
        F.coalesce("_timing", F.lit("Total")).alias("timing"), F.count("project_id").alias("projects"),
        *[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("current_funding", "projected_funding")])
    return sets.select(*by, "timing", "source", "projects", "current_funding", "projected_funding",
                       (F.col("projected_funding") - F.col("current_funding")).alias("difference"))


def apply_per_group(report: DataFrame, key: str, job=funding_summary) -> DataFrame:
    """Run ``job`` separately for each value of ``key`` and stack the results.

    Jobs here take ``by`` grouping columns, so the per-group runs become one
    plan with ``key`` added to every grouping and join: the result equals
    running the job on each group's rows alone, whatever the partitioning,
    and no group is gathered into a single task.  A group for which the job
    gives no rows has none; rows without a ``key`` are a group too.
    """
    # Inside a struct a missing key equals itself, so joins keep its rows.
    return job(report.withColumn(key, F.struct(key)), by=[key]).withColumn(key, F.col(f"{key}.{key}"))


def apply_pandas_per_group(df: DataFrame, key: str, fn, schema: str) -> DataFrame:
    """Run a user's pandas function on each group (for functions Spark cannot express).

    Each group is handed to one Python worker as an Arrow batch, so use it
    only where a group is known to fit one task.
    """
    return df.groupBy(key).applyInPandas(fn, schema)


def approval_uplift(events: DataFrame, from_year: int = 2020) -> DataFrame:
    """Count and mean of amount / (cumulative - amount) over ATP events since ``from_year``."""
    amt = F.col("funding_total").cast("double")
    prior = (F.col("cumulative_funding") - F.col("funding_total")).cast("double")
    uplift = F.when(prior != 0, amt / prior)
    ev = (events.where((F.col("event_type") == "ATP") & (F.col("event_date") >= F.lit(f"{from_year}-01-01").cast("date")))
          .select(uplift.alias("u")).where(F.col("u").isNotNull() & ~F.isnan("u")))
    return ev.agg(F.count(F.lit(1)).alias("events"), F.avg("u").alias("mean_uplift"))


def approvals_by_year(events: DataFrame, projects: DataFrame) -> DataFrame:
    """Events, funding and child-care spaces approved per board and fiscal year, and the board's funding to date.

    Amounts are changes, so they add up; rows equal in every column are one event.  Undated events
    have a row of their own without a running total.
    """
    boards = projects.select("project_id", "board_number")
    per = (events.distinct().join(boards, "project_id", "left")
           .groupBy("board_number", fiscal_year("event_date").alias("year"))
           .agg(F.count(F.lit(1)).alias("events"), *[F.sum(F.coalesce(c, F.lit(0))).alias(name) for name, c in (
               ("funding", "funding_total"), ("funding_cc", "funding_cc"), ("cc_spaces", "scope_cc_spaces_added"))]))
    to_date = Window.partitionBy("board_number", F.col("year").isNull()).orderBy("year")
    return per.select("board_number", F.when(F.col("year").isNotNull(), fiscal_label(F.col("year"))).alias("fiscal_year"), "events",
                      F.col("funding").cast("decimal(28,2)"), F.col("funding_cc").cast("decimal(28,2)"), F.col("cc_spaces").cast("long"),
                      F.when(F.col("year").isNotNull(), F.sum("funding").over(to_date)).cast("decimal(28,2)").alias("funding_to_date"))


def weighted_overrun(report: DataFrame) -> DataFrame:
    """Over-budget current rows (NULL as 0): their count and total cost over total funding."""
    cost = F.coalesce(F.col("total_cost"), F.lit(0)).cast("double")
    fund = F.coalesce(F.col("total_funding"), F.lit(0)).cast("double")
    over = period_rows(report).select(cost.alias("c"), fund.alias("f")).where(F.col("c") > F.col("f"))
    return over.agg(F.count(F.lit(1)).alias("projects"),
                    F.when(F.sum("f") != 0, F.sum("c") / F.sum("f")).alias("ratio"))


def upload_priority_union(report: DataFrame) -> DataFrame:
    """Current rows plus previous rows of projects with no current row, tagged by source period."""
    cur = period_rows(report).withColumn("source_period", F.col("period"))
    prev = period_rows(report, PREVIOUS).withColumn("source_period", F.col("period"))
    return priority_union(cur, prev, ["project_id"])


def program_summary(report: DataFrame) -> DataFrame:
    """Child-care totals per board for review-flagged projects; the newer report takes priority."""
    rows = upload_priority_union(report)
    cc_row = (matches_ci(F.col("project_catigory"), "child care")
              | (F.col("cc_funding").isNotNull() & F.col("total_funding").isNotNull()
                 & (F.col("cc_funding") == F.col("total_funding"))))
    kept = rows.where(F.coalesce(cc_row, F.lit(False)) & (F.col("review_flag") == "y")).withColumn(
        "other_funding_part", F.col("total_funding") - F.col("cc_funding"))
    return kept.groupBy("board_number").agg(
        F.countDistinct("project_id").alias("projects"),
        strict_sum("cc_funding").cast("decimal(18,2)").alias("cc_funding"),
        strict_sum("other_funding_part").cast("decimal(18,2)").alias("other_funding"),
        strict_sum("total_funding").cast("decimal(18,2)").alias("total_funding"))


def _first_event_value(value: str):
    """``value`` of the earliest event: date, then event number, then smallest value, NULLs last."""
    order = F.struct(F.col("event_date").isNull(), F.col("event_date"),
                     F.col("event_number").isNull(), F.col("event_number"),
                     F.col(value).isNull(), F.col(value))
    return F.min_by(F.col(value), order)


def funding_growth(events: DataFrame) -> DataFrame:
    """First child-care amount, summed amount and their ratio, for projects with several events and an ATP."""
    agg = events.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("event_type") == "ATP").alias("_atp"),
        _first_event_value("funding_cc").alias("first_cc"),
        F.sum("funding_cc").cast("decimal(18,2)").alias("total_cc"))
    ratio = F.when(F.col("first_cc") != 0, F.col("total_cc").cast("double") / F.col("first_cc").cast("double"))
    return (agg.where((F.col("_n") > 1) & F.coalesce(F.col("_atp"), F.lit(False)))
            .select("project_id", "first_cc", "total_cc", ratio.alias("ratio")))


def funding_exposure(events: DataFrame, projects: DataFrame, cap: float = EXPOSURE_CAP) -> DataFrame:
    """(cap - growth ratio) * original child-care amount, floored at 0, per project with cc funding."""
    g = funding_growth(events).select("project_id", F.col("ratio").alias("_r"), "first_cc")
    p = projects.where(F.col("funding_cc").isNotNull()).select("project_id", "funding_cc")
    j = p.join(g, "project_id", "left")
    ratio = F.coalesce(F.col("_r"), F.lit(1.0))
    original = F.coalesce(F.col("first_cc"), F.col("funding_cc")).cast("double")
    return j.select("project_id", ratio.alias("ratio"), original.alias("original"),
                    floor_zero((F.lit(cap) - ratio) * original).alias("exposure"))


def funding_total_row(projects: DataFrame) -> DataFrame:
    """Per-board project count and funding sums, plus a grand-total row (board NULL, ``is_total``)."""
    out = projects.rollup("board_number").agg(
        F.grouping("board_number").alias("_g"),
        F.count(F.lit(1)).alias("projects"),
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("funding_total", "funding_cc", "funding_fdk")])
    return out.select("board_number", (F.col("_g") == 1).alias("is_total"), "projects",
                      "funding_total", "funding_cc", "funding_fdk")


def event_funding_ratio(events: DataFrame) -> DataFrame:
    """On every event row: the project's summed event funding over its first event's amount."""
    per = events.groupBy("project_id").agg(
        _first_event_value("funding_total").alias("_first"),
        F.sum("funding_total").alias("_sum"))
    ratio = F.when(F.col("_first") != 0, F.col("_sum").cast("double") / F.col("_first").cast("double"))
    return events.join(per, "project_id", "left").select("project_id", "event_number", "event_date",
                                                           ratio.alias("ratio"))


def board_label_blanking(report: DataFrame) -> DataFrame:
    """Per (board, project type) counts with the board's label shown only on its first row."""
    g = period_rows(report).groupBy("board_number", "project_type").agg(
        F.countDistinct("project_id").alias("projects"), F.min("board_name").alias("_name"))
    w = Window.partitionBy("board_number").orderBy(F.col("project_type").asc_nulls_last())
    first = F.row_number().over(w) == 1
    return g.select("board_number", "project_type", "projects",
                    F.when(first, F.col("board_number")).alias("board_number_shown"),
                    F.when(first, F.col("_name")).alias("board_name_shown"))


# Older report's analysis names mapped to storage names and types; others keep theirs.
DEFAULT_CATALOG = [
    ("project_catigory", "project_category", "string"),
    ("ori_sy", "ori_school_year", "string"),
    ("total_funding", "funding_total", "decimal(18,2)"),
]

REPORT_FUNDING = {
    "lp_funding": "funding_lp", "cp_funding": "funding_cp", "fdk_funding": "funding_fdk",
    "cc_funding": "funding_cc", "eo_funding": "funding_eo", "chr_funding": "funding_chr",
    "total_funding": "funding_total",
}
# Columns the analysts fill in anew each period.
INPUT_COLUMNS = ["construction_status", "design_status", "cost_estimate_basis", "land_cost", "building_cost",
                 "fte_cost", "total_cost", "cost_comments", "comments"]


def roll_forward_report(report: DataFrame, projects: DataFrame, cutoff, keep_ids=()) -> DataFrame:
    """Start a new period from the previous one: uncancelled projects opening after ``cutoff``
    (or listed in ``keep_ids``), one row each, with fresh funding and blank input columns."""
    prev = period_rows(report, PREVIOUS)
    open_later = (~F.coalesce(F.col("construction_status").contains("Cancel"), F.lit(False))
                  & (F.col("opening_date").isNull() | (F.col("opening_date") > F.lit(cutoff).cast("date"))))
    keep = open_later | F.col("project_id").isin(*keep_ids) if keep_ids else open_later
    chosen = first_per_key(prev.where(keep), ["project_id"],
                           [F.col("construction_date").asc_nulls_last(), F.col("board_number"),
                            F.col("project_name_long").asc_nulls_last()])
    residual = F.col("funding_total")
    for c in PROGRAM_COLUMNS:
        residual = residual - F.col(c)
    fund = projects.select("project_id", *[F.col(v).alias(f"_new_{k}") for k, v in REPORT_FUNDING.items()],
                           residual.cast("decimal(18,2)").alias("_new_other_funding"))
    j = chosen.join(fund, "project_id", "left")
    repl = {k: F.col(f"_new_{k}") for k in list(REPORT_FUNDING) + ["other_funding"]}
    repl.update({c: F.lit(None).cast(dict(chosen.dtypes)[c]) for c in INPUT_COLUMNS})
    repl["period"] = F.lit(CURRENT)
    return j.withColumns(repl).select(*chosen.columns)
