"""Data quality: business-rule flags on the funding report, overdrawn buckets, rules held as data.

Every check is one projection over the report, so all flags come from a
single scan; violations are unpivoted with ``inline`` of a filtered array
rather than one scan per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.operators.windows import number_rows_spread

CURRENT = "2023-24"
PREVIOUS = "2022-23"
REPORT_DATES = ["ori_date", "site_purchase_date", "atp_anticipated_date", "atp_date", "construction_date",
                "substantial_completion_date", "opening_date", "completion_date"]
# Funding buckets that have both a funding and a remaining column.
CHECKED_BUCKETS = ["fdk", "cc", "eo"]
# Anticipated approvals on or before this day are stale.
ATP_STALE_DAY = "2022-08-31"

# The fourteen pass flags in report order, and the wording of each failure.
FLAG_MESSAGES = {
    "ori_not_earliest": "a milestone date falls before the original approval date",
    "status_present": "construction status is missing",
    "atp_date_given": "pre-construction project has no approval or anticipated approval date",
    "dates_present": "construction, substantial completion, opening or completion date is missing",
    "construction_earliest": "construction date is not the earliest milestone date",
    "completion_latest": "completion date is not the latest milestone date",
    "includes_cost": "no building, FTE or land cost is reported",
    "fdk_remaining_ok": "FDK remaining is more than FDK funding",
    "other_remaining_ok": "other remaining is more than other funding",
    "savings_positive": "project savings are negative",
    "remaining_perc_entered": "spending share is missing for a project still under way",
    "savings_within_remaining": "project savings exceed the gross remaining amount",
    "atp_in_future": f"anticipated approval date is not after {ATP_STALE_DAY}",
    "savings_tab_correct": "total savings do not equal project savings",
}


def period_rows(report: DataFrame, period: str = CURRENT) -> DataFrame:
    return report.where(F.col("period") == period)


def qa_flags(report: DataFrame) -> dict[str, Column]:
    """The fourteen checks as Columns: TRUE passes, FALSE fails, NULL passes unreported."""
    c = F.col
    status = c("construction_status")
    ori_ok = reduce(lambda a, b: a & b, [c(d).isNull() | (c(d) >= c("ori_date")) for d in REPORT_DATES])
    milestones = ["construction_date", "substantial_completion_date", "opening_date", "completion_date"]
    return {
        "ori_not_earliest": ori_ok,
        "status_present": status.isNotNull(),
        "atp_date_given": c("atp_date").isNotNull() | c("atp_anticipated_date").isNotNull()
        | ~status.rlike("Pre-Construction"),
        "dates_present": reduce(lambda a, b: a & b, [c(d).isNotNull() for d in milestones])
        | ~(status.rlike("Construction") | status.rlike("Complete ")),
        "construction_earliest": c("construction_date") == F.least(*[c(d) for d in milestones]),
        "completion_latest": c("completion_date") == F.greatest(
            c("construction_date"), c("substantial_completion_date"), c("completion_date")),
        "includes_cost": F.coalesce(
            c("building_cost").isNotNull() | c("fte_cost").isNotNull() | c("land_cost").isNotNull()
            | status.rlike("Cancel"), F.lit(False)),
        "fdk_remaining_ok": c("fdk_remaining") <= c("fdk_funding"),
        "other_remaining_ok": c("other_remaining") <= c("other_funding"),
        "savings_positive": c("project_savings") >= 0,
        "remaining_perc_entered": status.rlike("^Complete|Cancel|Purchase completed")
        | (c("spending_total_perc") > 0.989) | (c("net_total_remaining") <= 0),
        "savings_within_remaining": c("project_savings") <= c("gross_total_remaining"),
        "atp_in_future": c("atp_anticipated_date") > F.lit(ATP_STALE_DAY).cast("date"),
        "savings_tab_correct": c("total_savings") == c("project_savings"),
    }


def qa_checks(report: DataFrame) -> DataFrame:
    """One row per current-period report row with the fourteen pass flags; repeats kept."""
    flags = qa_flags(report)
    return period_rows(report).select("project_id", *[v.alias(k) for k, v in flags.items()])


def overdrawn_buckets(report: DataFrame) -> DataFrame:
    """(row, bucket) pairs whose funding less remaining, NULL as 0 and rounded half to even, is negative."""
    rows = period_rows(report)
    entries = []
    for b in CHECKED_BUCKETS:
        f, r = F.col(f"{b}_funding"), F.col(f"{b}_remaining")
        gap = F.bround(F.coalesce(f, F.lit(0)) - F.coalesce(r, F.lit(0)), 0)
        entries.append(F.when(gap < 0, F.struct(F.lit(b).alias("bucket"), f.alias("funding"),
                                                 r.alias("remaining"))))
    return (rows.select("project_id", "board_number", F.filter(F.array(*entries), lambda x: x.isNotNull()).alias("_b"))
            .select("project_id", "board_number", F.inline("_b")))


def violation_report(report: DataFrame, boards: DataFrame) -> DataFrame:
    """One worded line per failed check and per overdrawn bucket, with the board's analyst."""
    flags = qa_flags(report)
    failed = [F.when(v == F.lit(False), F.struct(F.lit(k).alias("flag"),
                                                  F.lit(FLAG_MESSAGES[k]).alias("text")))
              for k, v in flags.items()]
    fails = (period_rows(report)
             .select("project_id", "board_number", F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("_f"))
             .select("project_id", "board_number", F.inline("_f")))
    over = overdrawn_buckets(report).select(
        "project_id", "board_number", F.concat(F.lit("overdrawn_"), F.col("bucket")).alias("flag"),
        F.concat(F.upper("bucket"), F.lit(" remaining is more than its funding")).alias("text"))
    lines = fails.unionByName(over)
    owners = boards.select("board_number", "analyst")
    return (lines.join(owners, "board_number", "left")
            .select("analyst", "board_number", "project_id", "flag",
                    F.concat(F.col("project_id"), F.lit(": "), F.col("text")).alias("message")))


# Rules held as data: name, Spark SQL boolean expression over report columns, message, polarity.
DEFAULT_RULES = [
    ("fdk_within_funding", "fdk_remaining <= fdk_funding", "FDK remaining exceeds FDK funding", "pass"),
    ("cost_over_funding", "total_cost > total_funding", "total cost exceeds total funding", "fail"),
    ("opening_after_construction", "opening_date >= construction_date",
     "opening date is before construction date", "pass"),
    ("negative_savings", "project_savings < 0", "project savings are negative", "fail"),
]
RULE_FIELDS = ("name", "expression", "message", "polarity")


def validate_rules(df: DataFrame, rules) -> list[tuple]:
    """Reject rules that lack a field, have an unknown polarity or name an unknown column.

    Each expression is resolved against the report's schema without running
    anything, so a bad rule fails the job before any output.
    """
    checked = []
    for rule in rules:
        if len(rule) != len(RULE_FIELDS) or any(v is None or str(v).strip() == "" for v in rule):
            raise ValueError(f"incomplete rule: {rule!r}")
        name, expr, message, polarity = rule
        if polarity not in ("pass", "fail"):
            raise ValueError(f"rule {name}: polarity must be 'pass' or 'fail'")
        try:
            df.select(F.expr(expr).cast("boolean")).schema
        except AnalysisException as err:
            raise ValueError(f"rule {name}: {err}") from err
        checked.append((name, expr, message, polarity))
    return checked


def qa_rules(report: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per (current-period row, rule) in violation; NULL never violates."""
    rows = period_rows(report)
    checked = validate_rules(rows, rules)
    hits = []
    for name, expr, message, polarity in checked:
        value = F.expr(expr).cast("boolean")
        bad = (value == F.lit(False)) if polarity == "pass" else (value == F.lit(True))
        hits.append(F.when(bad, F.struct(F.lit(name).alias("rule"), F.lit(message).alias("message"))))
    return (rows.select("project_id", F.filter(F.array(*hits), lambda x: x.isNotNull()).alias("_v"))
            .select("project_id", F.inline("_v")))


# Where each flag's comment goes: the report sheet, the column it annotates, and who writes it.
FLAG_CELLS = {
    "ori_not_earliest": ("Report", "ori_date"),
    "status_present": ("Report", "construction_status"),
    "atp_date_given": ("Report", "atp_date"),
    "dates_present": ("Report", "construction_date"),
    "construction_earliest": ("Report", "construction_date"),
    "completion_latest": ("Report", "completion_date"),
    "includes_cost": ("Report", "total_cost"),
    "fdk_remaining_ok": ("Funding", "fdk_remaining"),
    "other_remaining_ok": ("Funding", "other_remaining"),
    "savings_positive": ("Funding", "project_savings"),
    "remaining_perc_entered": ("Funding", "spending_total_perc"),
    "savings_within_remaining": ("Funding", "project_savings"),
    "atp_in_future": ("Report", "atp_anticipated_date"),
    "savings_tab_correct": ("Funding", "total_savings"),
    **{f"overdrawn_{b}": ("Funding", f"{b}_remaining") for b in CHECKED_BUCKETS},
}


def cell_annotations(report: DataFrame, boards: DataFrame, first_data_row: int = 8,
                     author: str = "qa") -> DataFrame:
    """Comment text and cell position for each project, sheet and column with failed checks or overdrawn funding.

    Messages of one cell are joined with ``; `` in flag order.  The row is
    the project's position within its board (by project_id) plus
    ``first_data_row`` less 1; the column is the annotated column's place in
    ``report``, from 1.
    """
    violations = violation_report(report, boards)
    order = {k: i for i, k in enumerate(FLAG_CELLS)}
    place = F.create_map(*[F.lit(x) for k, (s, col) in FLAG_CELLS.items() for x in (k, f"{s}|{col}")])
    rank = F.create_map(*[F.lit(x) for k, i in order.items() for x in (k, i)])
    tagged = violations.select(
        "board_number", "project_id", "message",
        F.split(F.try_element_at(place, F.col("flag")), r"\|").alias("_cell"),
        F.try_element_at(rank, F.col("flag")).alias("_rank"))
    tagged = tagged.select("board_number", "project_id", "message", "_rank",
                           F.col("_cell")[0].alias("sheet"), F.col("_cell")[1].alias("column_name"),
                           F.lit(author).alias("author"))
    notes = (tagged.groupBy("board_number", "project_id", "sheet", "column_name", "author")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "message"))),
                                           lambda x: x["message"]), "; ").alias("comment")))
    positions = number_rows_spread(period_rows(report).select("board_number", "project_id").distinct(),
                                   ["board_number"], [F.col("project_id")], "_idx").withColumnsRenamed({"board_number": "_board", "project_id": "_project"})
    col_pos = F.create_map(*[F.lit(x) for i, c in enumerate(report.columns) for x in (c, i + 1)])
    same = F.col("board_number").eqNullSafe(F.col("_board")) & F.col("project_id").eqNullSafe(F.col("_project"))
    return (notes.join(positions, same, "left")
            .select("board_number", "project_id", "sheet", "column_name", "author", "comment",
                    (F.col("_idx") + first_data_row - 1).alias("row"),
                    F.try_element_at(col_pos, F.col("column_name")).alias("col")))


def reconcile_lists(report: DataFrame, projects: DataFrame, boards: DataFrame) -> DataFrame:
    """Follow-up lists: zero-cost report rows, and funded projects that did not report.

    Zero-cost rows belong to the board of the report row (the smallest, if a
    project's rows differ), the others to the project's.  ``not_reported``
    leaves out projects whose previous-period status mentions ``With`` (with
    the ministry).
    """
    cur = period_rows(report)
    prev = period_rows(report, PREVIOUS)
    owners = boards.select("board_number", "analyst")
    zero = (cur.where(F.col("total_cost") == 0).groupBy("project_id")
            .agg(F.min("board_number").alias("board_number"))
            .select(F.lit("zero_cost").alias("kind"), "project_id", "board_number"))
    with_ministry = prev.where(F.col("construction_status").contains("With")).select("project_id")
    missing = (projects.where(F.col("funding_total") > 0)
               .join(cur.select("project_id"), "project_id", "left_anti")
               .join(with_ministry, "project_id", "left_anti")
               .select(F.lit("not_reported").alias("kind"), "project_id", "board_number"))
    return (zero.unionByName(missing).join(owners, "board_number", "left")
            .select("kind", "project_id", "analyst"))
