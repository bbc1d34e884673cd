"""Monthly project rows straight from the workbooks, whichever form a board filled in.

Current forms say in one cell which version they are, and a layout table tells where each version
keeps its fields.  Older forms have a sheet of their own with a fixed block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.functions.dates import folder_date, parse_form_date
from capitrack.functions.text import board_from_file
from capitrack.sources import workbooks

VERSION_CELL = ("Info", 1, 2)
OLDER_FORM = "older"
OLDER_SHEET = "^Monthly Project Updates$"
# The older form's block: columns A to AN, rows 8 to 80 (below seven header rows).
OLDER_BLOCK = (8, 80, 1, 40)
# Where the older block holds what the current forms name.
OLDER_POSITIONS = {"project_id": "x1", "construction_status": "x8", "date_construction": "x21", "date_opening": "x23",
                   "cost_total": "x37"}
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
WHOLE = r"^\s*[+-]?\d+(\.0*)?\s*$"


def _number(text: str, pattern: str) -> Column:
    return F.when(F.col(text).rlike(pattern), F.trim(text).try_cast("double"))


def monthly_rows(cells: DataFrame, layout: DataFrame, listing: DataFrame) -> DataFrame:
    """One typed row per project row of every workbook, keyed by ``path`` and sheet ``row``.

    Current forms that were never saved (no ``error_count``) and rows whose ID is missing or one
    character long are left out.  IDs and statuses stay as written; text that is no date or number is NULL.
    """
    broken = cells.where("error is not null").select("path")  # a damaged file can yield cells before its error
    cells = cells.join(broken, "path", "left_anti")
    current = workbooks.form_extract(cells, layout, VERSION_CELL, "monthly", ["date_meeting", "error_count"],
                                     list(OLDER_POSITIONS)).withColumnRenamed("form_version", "form")
    current = current.withColumn("error_count", _number("error_count", WHOLE).cast("int")).where("error_count is not null")
    older = workbooks.range_extract(cells, *OLDER_BLOCK, sheet_pattern=OLDER_SHEET).select(
        "path", "row", F.lit(OLDER_FORM).alias("form"), "date_meeting", F.lit(None).cast("int").alias("error_count"),
        *[F.col(at).alias(name) for name, at in OLDER_POSITIONS.items()])
    rows = current.unionByName(older).where(F.length("project_id") != 1)
    boards = listing.select("path", board_from_file(F.col("file")).alias("board_number"))
    return rows.join(boards, "path").select(
        "path", "row", "form", "board_number", parse_form_date("date_meeting").alias("date_meeting"), "error_count",
        "project_id", "construction_status", parse_form_date("date_construction").alias("date_construction"),
        parse_form_date("date_opening").alias("date_opening"), _number("cost_total", NUMBER).alias("cost_total"))


INFO_FIELDS = ["project_name_official", "location_address", "location_city", "location_postal_code", "sign_installed"]


def project_info(cells: DataFrame, layout: DataFrame) -> DataFrame:
    """Each project's basic information as its board entered it last, with the ``path`` and ``row`` it stands in.

    The latest folder counts, then the greatest path and the first row; earlier records never fill gaps.
    Addresses are upper-cased and postal codes lose their spaces.
    """
    broken = cells.where("error is not null").select("path")
    versions = workbooks.form_versions(cells, *VERSION_CELL)
    rows = workbooks.form_table(cells.join(broken, "path", "left_anti"), versions, layout, "basic_project_info", ["project_id", *INFO_FIELDS])
    newest = F.struct(folder_date("path"), F.col("path"), -F.col("row"))
    last = rows.where("length(project_id) != 1").groupBy("project_id").agg(F.max_by(F.struct("path", "row", *INFO_FIELDS), newest).alias("r"))
    return last.select("project_id", "r.*").withColumns({
        "location_address": F.upper("location_address"), "location_city": F.upper("location_city"),
        "location_postal_code": F.replace(F.upper("location_postal_code"), F.lit(" "), F.lit(""))})


def unread_files(cells: DataFrame, layout: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed files that give no rows because they are unreadable or of an unknown form: ``path`` and ``reason``."""
    sheet, row, col = VERSION_CELL
    at_version = (F.col("sheet") == sheet) & (F.col("row") == row) & (F.col("col") == col)
    found = cells.groupBy("path").agg(F.min("error").alias("error"), F.min(F.when(at_version, F.col("value"))).alias("form"),
                                      F.max(F.col("sheet").rlike(OLDER_SHEET)).alias("older"))
    known = layout.select("form").distinct().withColumn("known", F.lit(True))
    unknown = F.col("known").isNull() & ~F.coalesce("older", F.lit(False))
    reason = F.coalesce("error", F.when(unknown, F.concat(F.lit("unknown form: "), F.coalesce("form", F.lit("none named")))))
    return (listing.select("path").join(found, "path", "left").join(known, "form", "left")
            .select("path", reason.alias("reason")).where("reason is not null"))
