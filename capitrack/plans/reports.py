"""Management reports: meeting recency per board and analyst, manager matrices, history
reports, mailing lists, notices and flat report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capitrack.functions.text import clean_email, first_word, html_entities, matches_ci
from capitrack.operators.windows import flag_group_max
from capitrack.plans.history import critical_changes

# A board is current when its last reported meeting is fewer than this many days old.
RECENT_DAYS = 31


def meeting_recency(snapshot: DataFrame, boards: DataFrame, as_of) -> DataFrame:
    """Days since each board's reported meeting and per-analyst counts.

    The meeting is taken from the board's first snapshot row by project_id
    (``min_by`` aggregates, so a large board is reduced before the shuffle).
    Boards with a NULL analyst form one group.
    """
    day = F.lit(as_of).cast("date")
    first = snapshot.groupBy("board_number").agg(F.min_by("date_meeting", "project_id").alias("date_meeting"))
    rec = (first.join(boards.select("board_number", "analyst"), "board_number", "left")
           .withColumn("days_since", F.datediff(day, F.col("date_meeting")).cast("int"))
           .withColumn("recent", F.col("days_since") < RECENT_DAYS))
    of_analyst = Window.partitionBy("analyst")  # a row per board by now
    return rec.select("board_number", "analyst", "date_meeting", "days_since", "recent",
                      F.count(F.lit(1)).over(of_analyst).alias("analyst_boards"),
                      F.count(F.when(F.col("recent"), 1)).over(of_analyst).alias("analyst_recent"))


def manager_matrix(recency: DataFrame, boards: DataFrame, contacts: DataFrame) -> DataFrame:
    """Two lines per analyst and board position: the board's name and days since its meeting."""
    managers = contacts.select(F.col("name").alias("analyst"), "manager")
    names = boards.select("board_number", "board_name")
    w = Window.partitionBy("analyst").orderBy("board_number")
    rows = (recency.where(F.col("analyst").isNotNull())
            .join(names, "board_number", "left").join(managers, "analyst", "left")
            .withColumn("position", F.row_number().over(w).cast("int")))
    lines = F.array(
        F.struct(F.lit("School Board:").alias("line"), F.col("board_name").alias("value")),
        F.struct(F.lit("Days Since Last Meeting:").alias("line"), F.col("days_since").cast("string").alias("value")))
    return rows.select("manager", "analyst", "position", F.inline(lines)).select(
        "manager", "analyst", "line", "position", "value")



def history_report(history: DataFrame, residual: DataFrame) -> DataFrame:
    """All history rows with residual funding, board name and a most-recent-meeting flag (ties included)."""
    flagged = flag_group_max(history, ["project_id"], "date_meeting", "is_most_recent")
    r = residual.select("project_id", "board_name", "funding_other")
    return flagged.join(r, "project_id", "left")


def recipient_lists(contacts: DataFrame) -> DataFrame:
    """Mailing lists by role: ``data`` (data but not financial) and ``management`` (manager or director)."""
    base = contacts.where(F.col("email").isNotNull()).select(
        "name", clean_email("email").alias("email"), first_word("name").alias("first_name"), "role")
    role = F.col("role")
    data = base.where(matches_ci(role, "data") & ~matches_ci(role, "financial"))
    mgmt = base.where(matches_ci(role, "manager") | matches_ci(role, "director"))
    cols = ["list", "name", "email", "first_name"]
    return (data.withColumn("list", F.lit("data")).select(*cols)
            .unionByName(mgmt.withColumn("list", F.lit("management")).select(*cols)))


def notification_outbox(recency: DataFrame, boards: DataFrame, contacts: DataFrame, history: DataFrame,
                        removals: DataFrame, audit: DataFrame, report_dir: str,
                        test_recipient: str | None = None) -> DataFrame:
    """Outgoing notices as rows: one per analyst, one per manager, one critical-changes notice per
    analyst with changed projects, one per project newly marked for removal (``removals``) and one
    folder alert if the one-row ``audit`` of the submission folder found changes.

    Bodies list an analyst's boards (bounded by the boards they look after);
    changed projects are counted in the body and listed in the attached
    report rather than inlined, so no notice grows with the data.
    ``message_id`` is a hash of the notice, so a rerun adds nothing new.
    With ``test_recipient`` every notice goes there instead.
    """
    emails = contacts.select(F.col("name").alias("_who"), clean_email("email").alias("_email"), "manager")
    mgr_emails = contacts.select(F.col("name").alias("manager"), clean_email("email").alias("_mgr_email"))
    names = boards.select("board_number", "board_name")
    rec = recency.join(names, "board_number", "left")
    line = F.format_string("%s: %s days since the last reported meeting", F.col("board_name"),
                           F.col("days_since").cast("string"))
    analyst = (rec.where(F.col("analyst").isNotNull())
               .groupBy("analyst").agg(F.array_sort(F.collect_list(F.struct("board_number", line.alias("l")))).alias("_l"),
                                       F.count(F.when(~F.col("recent"), 1)).alias("_stale"))
               .join(emails, F.col("analyst") == F.col("_who"), "left")
               .join(mgr_emails, "manager", "left"))
    analyst_notes = analyst.select(
        F.lit("analyst").alias("kind"), F.col("_email").alias("to"), F.col("_mgr_email").alias("cc"),
        F.format_string("Board meeting recency: %d of your boards need follow-up", F.col("_stale")).alias("subject"),
        html_entities(F.array_join(F.transform("_l", lambda x: x["l"]), "\n")).alias("body"),
        F.array().cast("array<string>").alias("attachments"))
    manager = (rec.where(F.col("analyst").isNotNull())
               .join(emails.select(F.col("_who").alias("analyst"), "manager"), "analyst", "left")
               .where(F.col("manager").isNotNull())
               .groupBy("manager").agg(F.count(F.lit(1)).alias("_boards"),
                                       F.count(F.when(~F.col("recent"), 1)).alias("_stale"),
                                       F.array_sort(F.collect_set("analyst")).alias("_analysts"))
               .join(mgr_emails, "manager", "left"))
    manager_notes = manager.select(
        F.lit("manager").alias("kind"), F.col("_mgr_email").alias("to"), F.lit(None).cast("string").alias("cc"),
        F.lit("Board meeting recency across your analysts").alias("subject"),
        F.format_string("%d boards, %d without a meeting in the last %d days. Analysts: %s",
                        F.col("_boards"), F.col("_stale"), F.lit(RECENT_DAYS - 1),
                        F.array_join("_analysts", ", ")).alias("body"),
        F.array(F.lit(report_dir.rstrip("/") + "/manager_matrix")).alias("attachments"))
    changes = critical_changes(history).where(F.col("rank") == 1).select("project_id", "board_number")
    changed = (changes.join(boards.select("board_number", "analyst"), "board_number", "left")
               .where(F.col("analyst").isNotNull())
               .groupBy("analyst").agg(F.count(F.lit(1)).alias("_n"))
               .join(emails, F.col("analyst") == F.col("_who"), "left"))
    change_notes = changed.select(
        F.lit("critical_changes").alias("kind"), F.col("_email").alias("to"), F.lit(None).cast("string").alias("cc"),
        F.format_string("%d projects changed cost, status, area or milestone dates", F.col("_n")).alias("subject"),
        F.lit("The attached report lists each changed project with its two latest rows.").alias("body"),
        F.array(F.lit(report_dir.rstrip("/") + "/critical_changes")).alias("attachments"))
    out = (analyst_notes.unionByName(manager_notes).unionByName(change_notes)
           .unionByName(removal_notices(removals, contacts)).unionByName(folder_alert(audit, contacts)))
    if test_recipient:
        out = out.withColumn("to", F.lit(test_recipient)).withColumn("cc", F.lit(None).cast("string"))
    return out.withColumn("message_id", F.sha2(F.concat_ws("\u0001", "kind", "to", "subject", "body"), 256))


def folder_alert(audit: DataFrame, contacts: DataFrame) -> DataFrame:
    """One notice to all data staff with the files added and removed; none if there are no changes."""
    data_staff = recipient_lists(contacts).where(F.col("list") == "data").agg(
        F.array_join(F.array_sort(F.collect_set("email")), "; ")).scalar()
    return audit.where("alert").select(
        F.lit("folder_alert").alias("kind"), data_staff.alias("to"), F.lit(None).cast("string").alias("cc"),
        F.lit("The files of the submission folder changed").alias("subject"),
        html_entities(F.format_string("Added: %s\nRemoved: %s", "added", "removed")).alias("body"),
        F.array().cast("array<string>").alias("attachments"))


def removal_notices(transitions: DataFrame, contacts: DataFrame) -> DataFrame:
    """One removal notice per project newly marked for removal, to the board's analyst."""
    emails = contacts.select(F.col("name").alias("analyst"), clean_email("email").alias("to"))
    return transitions.join(emails, "analyst", "left").select(
        F.lit("removal").alias("kind"), "to", F.lit(None).cast("string").alias("cc"),
        F.format_string("Project %s marked for removal", F.col("project_id")).alias("subject"),
        html_entities(F.format_string("%s (%s, board %s) now reads: %s", F.col("project_name"),
                                      F.col("board_name"), F.col("board_number").cast("string"),
                                      F.col("record_status"))).alias("body"),
        F.array().cast("array<string>").alias("attachments"))


# CSV options under which text, NULLs and empty strings read back exactly: NULL is written as
# the marker \N, an empty string as "", quotes inside text are doubled and outer spaces stay.  Text that
# begins with a backslash gets a second one, so that it never reads as the marker.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\\N", "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if f.dataType.typeName() == "string"})


def write_report(df: DataFrame, path: str, header: bool = True) -> None:
    """Write one flat report (a folder of CSV parts written in parallel)."""
    marked = _each_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    w = marked.write.mode("overwrite").option("header", str(header).lower())
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            w = w.option(k, v)
    w.csv(path)


def read_report(spark, path: str, schema, header: bool = True) -> DataFrame:
    """Read a report written by :func:`write_report` back with its declared schema."""
    r = spark.read.schema(schema).option("header", str(header).lower())
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    return _each_text(r.csv(path), lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
