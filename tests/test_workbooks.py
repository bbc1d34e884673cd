"""Workbook decoding and extraction on small workbooks written by the test (all content is made up)."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from capitrack import jobs
from capitrack.functions.dates import parse_form_date
from capitrack.plans import history, tracker, workbook_rows
from capitrack.sources import workbooks, xlsx
from capitrack.sources.tables import Tables
from tests.conftest import data_root

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
      '<Default Extension="xml" ContentType="application/xml"/></Types>')
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def letters(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets: dict[str, dict[tuple[int, int], object]]) -> None:
    """A minimal workbook: text goes to shared strings, numbers stay numbers."""
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[str]] = {}
        for (r, c), v in sorted(cells.items()):
            ref = f"{letters(c)}{r}"
            if isinstance(v, str):
                shared.append(v)
                rows.setdefault(r, []).append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(v, bool):
                rows.setdefault(r, []).append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            else:
                rows.setdefault(r, []).append(f'<c r="{ref}"><v>{v}</v></c>')
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet {NS}><sheetData>{body}</sheetData></worksheet>'
    book = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)


# Made-up submissions: two boards' monthly sheets with a header block and a table below it.
BOARD_A = {"Monthly": {(1, 1): "05 - North Board", (2, 2): 45000, (8, 1): "05-001", (8, 2): "Open",
                       (8, 3): 1250000.5, (9, 2): "no id here", (10, 1): "05-002", (10, 4): True},
           "Notes": {(1, 1): "ignore me"}}
BOARD_B = {"Monthly": {(2, 2): "2024-03-01", (8, 1): "07-010", (8, 40): "far right", (81, 1): "07-011"}}


def _folder(scratch):
    a, b = os.path.join(scratch, "05 - North.xlsx"), os.path.join(scratch, "07 - South.xlsx")
    write_xlsx(a, BOARD_A)
    write_xlsx(b, BOARD_B)
    bad = os.path.join(scratch, "broken.xlsx")
    with open(bad, "wb") as f:
        f.write(b"this is not a zip file")
    return a, b, bad, os.path.join(scratch, "missing.xlsx")


def test_column_letters():
    assert [xlsx.column_number(x) for x in ["A", "Z", "AA", "AN"]] == [1, 26, 27, 40]
    assert [letters(n) for n in [1, 26, 27, 40]] == ["A", "Z", "AA", "AN"]


def test_cells_round_trip_and_error_rows(spark, scratch):
    a, b, bad, missing = _folder(scratch)
    paths = spark.createDataFrame([(a,), (b,), (bad,), (missing,)], "path string")
    cells = workbooks.workbook_cells(paths, partitions=3).collect()
    got = {(r.path, r.sheet, r.row, r.col): (r.value, r.kind) for r in cells if r.error is None}
    want = {}
    for path, book in [(a, BOARD_A), (b, BOARD_B)]:
        for sheet, cs in book.items():
            for (r, c), v in cs.items():
                kind = "s" if isinstance(v, str) else "b" if isinstance(v, bool) else "n"
                text = v if isinstance(v, str) else str(int(v)) if isinstance(v, bool) else str(v)
                want[(path, sheet, r, c)] = (text, kind)
    assert got == want
    errors = {r.path: r.error for r in cells if r.error is not None}
    assert set(errors) == {bad, missing}
    assert "BadZipFile" in errors[bad] and "FileNotFoundError" in errors[missing]


def test_sheet_filter(spark, scratch):
    a, *_ = _folder(scratch)
    paths = spark.createDataFrame([(a,)], "path string")
    sheets = {r.sheet for r in workbooks.workbook_cells(paths, sheet_pattern="^month").collect()}
    assert sheets == {"Monthly"}


def test_range_extract(spark, scratch):
    a, b, bad, missing = _folder(scratch)
    paths = spark.createDataFrame([(a,), (b,), (bad,), (missing,)], "path string")
    cells = workbooks.workbook_cells(paths)
    out = workbooks.range_extract(cells, 8, 80, 1, 40, sheet_pattern="monthly")
    rows = {(r.path, r.row): r for r in out.collect()}
    # Row 9 of board A has no ID; row 81 of board B is outside the block.
    assert set(rows) == {(a, 8), (a, 10), (b, 8)}
    assert rows[(a, 8)].date_meeting == "45000" and rows[(a, 8)].x2 == "Open" and rows[(a, 8)].x3 == "1250000.5"
    assert rows[(a, 10)].x4 == "1"
    assert rows[(b, 8)].date_meeting == "2024-03-01" and rows[(b, 8)].x40 == "far right"
    assert len(out.columns) == 4 + 40


def test_form_extract_by_version(spark):
    # Made-up cells of two workbooks written with different versions of one form.
    cells = spark.createDataFrame([
        ("p1", "meta", 1, 1, "v1"), ("p1", "S", 1, 1, "Board One"), ("p1", "S", 5, 1, "A-1"), ("p1", "S", 5, 2, "x"),
        ("p1", "S", 6, 1, "A-2"),
        ("p2", "meta", 1, 1, "v2"), ("p2", "S", 2, 3, "Board Two"), ("p2", "S", 9, 2, "B-1"), ("p2", "S", 9, 1, "y"),
        ("p3", "meta", 1, 1, "v9"), ("p3", "S", 1, 1, "unknown version"),
    ], "path string, sheet string, row int, col int, value string").withColumns(
        {"kind": F.lit("s"), "error": F.lit(None).cast("string")})
    layout = spark.createDataFrame([
        ("a", "v1", "header", "board", "S", 1, 1, 1), ("b", "v1", "t", "id", "S", 1, 5, 100),
        ("c", "v1", "t", "note", "S", 2, 5, None), ("d", "v2", "header", "board", "S", 3, 2, 2),
        ("e", "v2", "t", "id", "S", 2, 9, 100), ("f", "v2", "t", "note", "S", 1, 9, 100),
        ("g", "v1", "t", "note", "S", 1, 5, 100),  # a second place for the note, read only where the first is empty
    ], workbooks.LAYOUT_SCHEMA)
    out = workbooks.form_extract(cells, layout, ("meta", 1, 1), "t", ["board"], ["id", "note"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("p1", "v1", "Board One", 5, "A-1", "x"), ("p1", "v1", "Board One", 6, "A-2", "A-2"),
                   ("p2", "v2", "Board Two", 9, "B-1", "y")]
    fields = workbooks.form_fields(cells, workbooks.form_versions(cells, "meta", 1, 1), layout, ["board"])
    assert sorted(tuple(r) for r in fields.collect()) == [("p1", "v1", "Board One"), ("p2", "v2", "Board Two"),
                                                          ("p3", "v9", None)]


def test_monthly_rows_of_all_forms(spark, scratch):
    # Made-up workbooks: a current form, one never saved, one of an unknown form, and an older one.
    def form(version, errors, **table):
        info = {(1, 2): version, (4, 2): 45000} | ({(5, 2): errors} if errors is not None else {})
        return {"Info": info, "Monthly": {(6 + i, c): v for i, row in enumerate(table["rows"]) for c, v in row.items()}}

    books = {
        "05.1 - North.xlsx": form("f1", 0, rows=[{1: " 05-1 ", 2: "Open", 3: 1.5e6}, {1: "0"}, {2: "no id"}, {1: "05-1", 3: "1,000"}]),
        "06 - Unsaved.xlsx": form("f1", None, rows=[{1: "06-1"}]),
        "07 - New.xlsx": form("f9", 0, rows=[{1: "07-1"}]),
        "South.xlsx": {"Monthly Project Updates": {(2, 2): "Jan. 12 2025", (8, 1): "08-1", (8, 21): 45000.5, (8, 37): 7,
                                                   (82, 1): "Notes"}}}
    for name, sheets in books.items():
        write_xlsx(os.path.join(scratch, name), sheets)
    files = []
    for name in books:
        with open(os.path.join(scratch, name), "rb") as f:
            files.append((name, f.read()))
    files += [("cut.xlsx", files[0][1][:300]), ("empty.xlsx", None)]
    listing = spark.createDataFrame([(p, p) for p in [*dict(files), "lost.xlsx"]], "path string, file string")
    stored = spark.createDataFrame(files, "path string, content binary")
    places = [("header", "date_meeting", "Info", 2, 4, 4), ("header", "error_count", "Info", 2, 5, 5),
              ("monthly", "project_id", "Monthly", 1, 6, None), ("monthly", "construction_status", "Monthly", 2, 6, None),
              ("monthly", "cost_total", "Monthly", 3, 6, None)]
    layout = spark.createDataFrame([(p[1], "f1", *p) for p in places], workbooks.LAYOUT_SCHEMA)
    cells = workbooks.workbook_cells(workbooks.with_content(listing, stored))
    got = {(r.path, r.row): r for r in workbook_rows.monthly_rows(cells, layout, listing).collect()}
    assert set(got) == {("05.1 - North.xlsx", 6), ("05.1 - North.xlsx", 9), ("South.xlsx", 8)}
    first, older = got["05.1 - North.xlsx", 6], got["South.xlsx", 8]
    assert (first.form, str(first.board_number), first.error_count, first.project_id) == ("f1", "5.1", 0, " 05-1 ")
    assert first.cost_total == 1.5e6 and got["05.1 - North.xlsx", 9].cost_total is None
    assert str(first.date_meeting) == str(older.date_construction) == "2023-03-15" and str(older.date_meeting) == "2025-01-12"
    assert (older.form, older.board_number, older.error_count, older.cost_total) == ("older", None, None, 7)
    unread = {r.path: r.reason for r in workbook_rows.unread_files(cells, layout, listing).collect()}
    assert set(unread) == {"07 - New.xlsx", "cut.xlsx", "empty.xlsx", "lost.xlsx"}
    assert unread["07 - New.xlsx"] == "unknown form: f9"


def test_list_files_reads_no_content(spark, scratch):
    a, b, bad, _ = _folder(scratch)
    sub = os.path.join(scratch, "2024-01-05")
    os.makedirs(sub)
    write_xlsx(os.path.join(sub, "~$05 - North.xlsx"), BOARD_B)
    with open(os.path.join(sub, "notes.txt"), "w") as f:
        f.write("not a workbook")
    listing = workbooks.list_files(spark, scratch)
    assert listing.columns == ["path", "file", "mtime", "length"]
    got = {r.file: r.length for r in listing.collect()}
    assert set(got) == {"05 - North.xlsx", "07 - South.xlsx", "broken.xlsx", "~$05 - North.xlsx"}
    assert got["broken.xlsx"] == os.path.getsize(bad)
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString().split("ReadSchema:")[1][:200]


def test_archive_copies_bytes_per_run(spark, scratch):
    import hashlib
    a, b, bad, missing = _folder(scratch)
    listing = spark.createDataFrame([(p, os.path.basename(p)) for p in (a, b, bad, missing)],
                                    "path string, file string")
    table = os.path.join(scratch, "archive")
    kept = {r.path: r for r in workbooks.archive_copies(listing, table, "run1").collect()}
    with open(a, "rb") as f:
        assert kept[a].sha256 == hashlib.sha256(f.read()).hexdigest() and kept[a].bytes == os.path.getsize(a)
    assert kept[bad].error is None and kept[missing].error.startswith("FileNotFoundError")
    workbooks.archive_copies(listing, table, "run1")
    workbooks.archive_copies(listing.where(F.col("path") == a), table, "run2")
    stored = spark.read.parquet(table)
    assert stored.where("run_id = 'run1'").count() == 4 and stored.where("run_id = 'run2'").count() == 1
    with open(a, "rb") as f:
        assert stored.where(F.col("path") == a).where("run_id = 'run2'").first().content == f.read()


def test_new_workbooks_read_back_the_same_values(spark, scratch):
    """Every placed cell comes back from the written files; boards with many projects fill several workbooks."""
    root = os.path.join(data_root(), "sf0.001")
    layout = Tables(spark, root).form_layouts
    small = layout.withColumn("row_to", F.when(F.col("part") == "monthly", F.col("row_from") + 2).otherwise(F.col("row_to")))
    t = Tables(spark, root)
    rows = jobs.tracker_rows(spark, root)
    for form in ("monthly 2.0", "monthly 2.1"):
        folder = f"{scratch}/{form[-3:]}"
        records = tracker.workbook_records(rows, history.current_snapshot(t.history), t.projects, tracker.carry_forward_info(t.form_basic, rows))
        placed = workbooks.form_cells(records, tracker.workbook_headers(t.boards, rows), small, form)
        files = workbooks.write_workbooks(placed, folder, workbook_rows.VERSION_CELL, form)
        assert files.agg(F.max("workbook")).first()[0] > 1
        cells = workbooks.workbook_cells(workbooks.list_files(spark, folder))
        back = workbooks.form_extract(cells, small, workbook_rows.VERSION_CELL, "monthly", ["board_number_name"],
                                      ["project_id", "project_name", "record_status", "date_opening", "cost_total"])
        got = {r.project_id: (r.project_name, r.record_status, r.date_opening, r.cost_total and float(r.cost_total), r.board_number_name)
               for r in back.withColumn("date_opening", parse_form_date("date_opening")).collect()}
        cost = dict(history.current_snapshot(t.history).select("project_id", "cost_total").collect())
        names = dict(t.boards.select("board_number", "board_name").collect())
        want = {r.project_id: (r.project_name or None, "In Progress", r.date_opening, cost.get(r.project_id) and float(cost[r.project_id]),
                               f"{r.board_number.normalize():f} - {names[r.board_number]}") for r in rows.collect()}
        assert len(want) > 10 and got == want


def test_form_extract_agrees_with_the_monthly_rows(spark):
    root = os.path.join(data_root(), "sf0.001")
    got = jobs.form_extract(spark, root)
    assert {"path", "form_version", "row", "date_meeting", "error_count", "project_id", "cost_total"} <= set(got.columns)
    typed = jobs.workbook_harvest(spark, root).where("form != 'older'").select("path", "row", "project_id", "construction_status")
    saved = got.where("length(project_id) != 1").select(typed.columns)
    assert typed.count() > 0 and typed.exceptAll(saved).count() == 0
