"""Workbooks as tables: decode a folder of submissions into cells, then cut rectangles or forms out of them.

Files come as rows with their bytes (``with_content`` takes these from a table
of stored files) or as paths that each task reads itself.  ``workbook_cells``
decodes every file inside a task (Arrow batches through ``mapInPandas``), so a
folder of any size is read in parallel and no file passes through the driver.
A file that cannot be read becomes one error row instead of failing the job.  The
extractions are plain DataFrame work on the cell table: filters, a pivot
over a known list of columns, and joins on the workbook's path.
"""

from __future__ import annotations

import hashlib
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.operators.windows import number_rows_spread
from capitrack.sources import xlsx

CELL_SCHEMA = "path string, sheet string, row int, col int, value string, kind string, error string"
# Cells decoded per Arrow batch handed back to Spark.
BATCH_CELLS = 50_000


def list_files(spark, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """List the files under ``folder`` (recursively) as a manifest: ``path``, ``file``, ``mtime``, ``length``.

    Uses Spark's ``binaryFile`` source without selecting ``content``, so the
    listing reads no file bytes; the lock files the forms leave (``~$...``)
    are listed like any file and dropped by the submission listing.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder))
    return files.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file"),
                        F.col("modificationTime").alias("mtime"), "length")


def _located(path: str):
    """The file system and inner path of a URI that pyarrow knows (``hdfs://``, ``s3://``, ``file:``) or of a mounted path."""
    from pyarrow import fs
    if "://" not in path:  # Spark lists local files as file:/...
        path = "file://" + (path.removeprefix("file:") if path.startswith("file:") else quote(path))
    return fs.FileSystem.from_uri(path)


def _open_bytes(path: str) -> bytes:
    """Read a file from a URI or a mounted path."""
    if ":/" in path:
        filesystem, inner = _located(path)
        with filesystem.open_input_stream(inner) as f:
            return f.read()
    with open(path, "rb") as f:
        return f.read()


def with_content(listing: DataFrame, files: DataFrame) -> DataFrame:
    """``path``, ``file`` and ``content`` of every listed file, the bytes taken from ``files`` by path.

    The listing is the side that travels, never the bytes, while it is small.
    A file without stored bytes keeps a NULL ``content``.
    """
    wanted = listing.select("path", "file").dropDuplicates(["path"])
    absent = wanted.join(files.select("path"), "path", "left_anti").withColumn("content", F.lit(None).cast("binary"))
    return files.select("path", "content").join(wanted, "path").select("path", "file", "content").unionByName(absent)


def _readable(files: DataFrame, columns: list[str], partitions: int | None) -> DataFrame:
    """Files as tasks read them: with their bytes where they lie, or distinct paths spread over tasks.

    Paths use at most one task per file, and at most ``partitions`` (default
    the cluster's parallelism), so a small folder does not start thousands of empty tasks.
    """
    if "content" in files.columns:
        return files.select(*columns, "content")
    distinct = files.select(*columns).dropDuplicates(["path"])
    limit = partitions or files.sparkSession.sparkContext.defaultParallelism
    return distinct.repartition(max(1, min(limit, distinct.count())), "path")


def _read(files: pd.DataFrame, i: int) -> bytes:
    """Bytes of the ``i``-th file of a batch."""
    if "content" not in files:
        return _open_bytes(files["path"].iat[i])
    content = files["content"].iat[i]
    if content is None:
        raise ValueError("no content is stored for this file")
    return bytes(content)


def _decode(batches, sheet_pattern):
    cols = ["path", "sheet", "row", "col", "value", "kind", "error"]
    for pdf in batches:
        out = []
        for i, path in enumerate(pdf["path"]):
            try:
                for cell in xlsx.read_cells(_read(pdf, i), sheet_pattern):
                    out.append((path, *cell, None))
                    if len(out) >= BATCH_CELLS:
                        yield pd.DataFrame(out, columns=cols)
                        out = []
            except Exception as exc:  # any unreadable file is reported, not fatal
                out.append((path, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
        if out:
            yield pd.DataFrame(out, columns=cols)


def workbook_cells(files: DataFrame, sheet_pattern: str | None = None, partitions: int | None = None) -> DataFrame:
    """One row per non-empty cell of every workbook in ``files`` (``path``, and ``content`` if at hand).

    Without ``content``, paths are hashed over up to ``partitions`` tasks
    (default the cluster's parallelism, never more than the files), which read
    the files themselves.
    Unreadable files give one row with ``error`` set and the cell columns NULL,
    after the cells read before the fault.
    """
    return _readable(files, ["path"], partitions).mapInPandas(lambda it: _decode(it, sheet_pattern), CELL_SCHEMA)


ARCHIVE_SCHEMA = "path string, file string, content binary, sha256 string, bytes long, error string"
# Files whose bytes travel together in one Arrow batch when archiving.
ARCHIVE_BATCH_FILES = 16


def _copy(batches):
    cols = ["path", "file", "content", "sha256", "bytes", "error"]
    for pdf in batches:
        out = []
        for i, (path, file) in enumerate(zip(pdf["path"], pdf["file"], strict=True)):
            try:
                data = _read(pdf, i)
                out.append((path, file, data, hashlib.sha256(data).hexdigest(), len(data), None))
            except Exception as exc:  # an unreadable file is recorded, the others are still copied
                out.append((path, file, None, None, None, f"{type(exc).__name__}: {exc}"))
            if len(out) >= ARCHIVE_BATCH_FILES:
                yield pd.DataFrame(out, columns=cols)
                out = []
        if out:
            yield pd.DataFrame(out, columns=cols)


def archive_copies(files: DataFrame, archive_table: str, run_id: str, partitions: int | None = None) -> DataFrame:
    """Copy every file's bytes into ``archive_table`` under ``run_id`` and return what was kept.

    ``files`` has ``path`` and ``file``, and ``content`` if at hand; else tasks
    read the files by path.  Each row keeps
    the bytes with their SHA-256 and size, or the reason the file could not
    be read.  The table is partitioned by ``run_id`` and only this run's
    partition is replaced, so rerunning a run stamp keeps one copy per file.
    Returns the run's rows without the bytes.
    """
    spark = files.sparkSession
    kept = (_readable(files, ["path", "file"], partitions).mapInPandas(_copy, ARCHIVE_SCHEMA)
            .withColumn("run_id", F.lit(run_id)))
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(archive_table))
    back = spark.read.schema(kept.schema).parquet(archive_table).where(F.col("run_id") == run_id)
    return back.drop("content")


def range_extract(cells: DataFrame, first_row: int, last_row: int, first_col: int, last_col: int,
                  sheet_pattern: str | None = None, id_col: int = 1, header_row: int = 2,
                  header_col: int = 2, header_name: str = "date_meeting") -> DataFrame:
    """Cut a fixed rectangle out of every workbook.

    Columns are named by position inside the rectangle (``x1``, ``x2``, ...);
    rows whose ``id_col`` cell is empty are dropped; the header cell at
    (``header_row``, ``header_col``) is copied onto every row as
    ``header_name``.  Output: ``path``, ``sheet``, ``row``, the header, ``x1..xN``.
    """
    ok = cells.where(F.col("error").isNull())
    if sheet_pattern:
        ok = ok.where(F.col("sheet").rlike("(?i)" + sheet_pattern))
    box = ok.where(F.col("row").between(first_row, last_row) & F.col("col").between(first_col, last_col))
    positions = list(range(1, last_col - first_col + 2))
    wide = (box.withColumn("pos", F.col("col") - first_col + 1)
            .groupBy("path", "sheet", "row").pivot("pos", positions).agg(F.first("value")))
    wide = wide.withColumnsRenamed({str(p): f"x{p}" for p in positions})
    wide = wide.where(F.col(f"x{id_col - first_col + 1}").isNotNull())
    header = ok.where((F.col("row") == header_row) & (F.col("col") == header_col)).groupBy("path", "sheet").agg(
        F.first("value").alias(header_name))
    return wide.join(header, ["path", "sheet"], "left").select(
        "path", "sheet", "row", header_name, *[f"x{p}" for p in positions])


# Where each version of a form (``form``) keeps its fields; ``row_to`` is NULL for a table without an end.
LAYOUT_SCHEMA = ("field_id string, form string, part string, name string, sheet string, col int, row_from int, "
                 "row_to int")
HEADER = "header"  # the part that holds single fields instead of a table


def form_versions(cells: DataFrame, sheet: str, row: int, col: int) -> DataFrame:
    """Each workbook's form version: the text of the cell where the form records it."""
    return (cells.where((F.col("sheet") == sheet) & (F.col("row") == row) & (F.col("col") == col))
            .groupBy("path").agg(F.min("value").alias("form_version")))


def _placed(cells: DataFrame, versions: DataFrame, layout: DataFrame, part: str) -> DataFrame:
    """Cells at the places of ``part``, with ``place`` to choose by where a field has several values."""
    lay = layout.where(F.col("part") == part).select("field_id", "form", "name", F.col("sheet").alias("_sheet"),
                                                      "row_from", "row_to", F.col("col").alias("_col"))
    c = cells.where(F.col("error").isNull()).join(versions, "path")
    cond = ((c["form_version"] == lay["form"]) & (c["sheet"] == lay["_sheet"]) & (c["col"] == lay["_col"])
            & (c["row"] >= lay["row_from"]) & (lay["row_to"].isNull() | (c["row"] <= lay["row_to"])))
    return c.join(lay, cond).select("path", "form_version", "name", "row", "value",
                                    F.struct("field_id", "row").alias("place"))


def form_fields(cells: DataFrame, versions: DataFrame, layout: DataFrame, names) -> DataFrame:
    """Header fields of each workbook: one row per path, one column per field name in ``names``.

    ``layout`` rows of the part HEADER place each field in a form version.  A
    workbook whose version the layout lacks gets NULLs.
    """
    placed = _placed(cells, versions, layout, HEADER)
    wide = placed.groupBy("path").pivot("name", list(names)).agg(F.min_by("value", "place"))
    return versions.join(wide, "path", "left").select("path", "form_version", *names)


def form_table(cells: DataFrame, versions: DataFrame, layout: DataFrame, table: str, names) -> DataFrame:
    """Rows of a named table of each workbook, one column per table column in ``names``.

    ``layout`` rows with ``part = table`` give each column's sheet and
    column and the table's row span.  Blank rows (all columns empty) are
    not table rows.
    """
    placed = _placed(cells, versions, layout, table)
    return placed.groupBy("path", "form_version", "row").pivot("name", list(names)).agg(F.min_by("value", "place"))


def form_extract(cells: DataFrame, layout: DataFrame, version_cell: tuple[str, int, int], table: str,
                 fields, columns) -> DataFrame:
    """A named table of every workbook with the workbook's header fields on each row.

    ``version_cell`` is (sheet, row, col) of the cell holding the form
    version; ``layout`` (see ``LAYOUT_SCHEMA``) places fields and table
    columns per version.  Output: ``path``, ``form_version``, the fields,
    ``row`` and the table's columns.
    """
    versions = form_versions(cells, *version_cell)
    head = form_fields(cells, versions, layout, fields)
    body = form_table(cells, versions, layout, table, columns)
    return body.join(head.drop("form_version"), "path", "left").select(
        "path", "form_version", *fields, "row", *columns)


# ---------------------------------------------------------------- new workbooks

def _value_in_form(place, row: Column, value: Column, kind: str) -> Column:
    """One cell: where it stands, and its value in the column of its type."""
    number = kind not in ("string", "date")
    typed = {"value_text": ("string", kind == "string"), "value_number": ("double", number), "value_date": ("date", kind == "date")}
    return F.struct(F.lit(place.sheet).alias("sheet"), row.cast("int").alias("row"), F.lit(place.col).alias("col"), F.lit(place.name).alias("name"),
                    *[(value if own else F.lit(None)).cast(t).alias(name) for name, (t, own) in typed.items()])


def _cells_of(rows: DataFrame, places, row_of, *keys: str) -> DataFrame:
    """Filled cells of all ``places`` whose field ``rows`` has, in a struct column named like the place's part."""
    cells = []
    for p in places:
        fields = {f.name: f.dataType.typeName() for f in rows.schema[p.part].dataType.fields}
        if p.name in fields:
            cells.append(_value_in_form(p, row_of(p), F.col(f"{p.part}.`{p.name}`"), fields[p.name]))
    return rows.select(*keys, F.inline(F.array(*cells))).where("value_text != '' or value_number is not null or value_date is not null")


def form_cells(rows: DataFrame, headers: DataFrame, layout: DataFrame, form: str, main: str = "monthly") -> DataFrame:
    """Place records in new workbooks of a ``form``: the inverse of :func:`form_extract`.

    ``rows`` has ``board_number``, ``project_id`` and a struct per table of the form, named like the ``part`` in
    ``layout``, with its fields; ``headers`` has ``board_number`` and a struct ``header``.  A board's records stand in order of
    ``project_id``, one per row.  What the table ``main`` has no room for goes on in workbook 2, 3
    and so on, each with its own header.  Fields that the form or the records lack stay empty.
    """
    places = layout.where(F.col("form") == form).collect()  # as many as the form has fields
    if not places:
        raise ValueError(f"the layout has no form {form!r}")
    room = min([p.row_to - p.row_from + 1 for p in places if p.part == main and p.row_to is not None], default=1 << 30)
    numbered = number_rows_spread(rows, ["board_number"], [F.col("project_id")], "n")
    placed = numbered.withColumns({"workbook": (F.floor((F.col("n") - 1) / room) + 1).cast("int"), "at": (F.col("n") - 1) % room})
    body = _cells_of(placed, [p for p in places if p.part != HEADER], lambda p: F.col("at") + p.row_from,
                     "board_number", "workbook", "project_id")
    books = placed.select("board_number", "workbook").distinct().join(headers, "board_number").withColumn("project_id", F.lit(None).cast("string"))
    head = _cells_of(books, [p for p in places if p.part == HEADER], lambda p: F.lit(p.row_from), "board_number", "workbook", "project_id")
    return head.union(body).select("board_number", "workbook", "sheet", "row", "col", "project_id", "name", "value_text",
                                   "value_number", "value_date")


def _save_bytes(path: str, data: bytes) -> None:
    """Write a file to a URI or a mounted path; a repeated task writes the same file again."""
    filesystem, inner = _located(path)
    filesystem.create_dir(inner.rpartition("/")[0], recursive=True)
    with filesystem.open_output_stream(inner) as f:
        f.write(data)


def write_workbooks(cells: DataFrame, folder: str, version_cell: tuple[str, int, int], form: str) -> DataFrame:
    """Write the cells of :func:`form_cells` as ``<folder>/<board>-<workbook>.xlsx``; returns each file's path and size.

    Each task writes its own workbooks, whose size the form bounds.  The form's name goes into ``version_cell``.
    """
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        values = [(*version_cell, form)]
        for r in pdf.itertuples():
            number = None if pd.isna(r.value_number) else int(r.value_number) if r.value_number.is_integer() else r.value_number
            values.append((r.sheet, r.row, r.col, r.value_text if r.value_text is not None else number if number is not None else r.value_date))
        board, workbook = pdf["board_number"].iat[0], int(pdf["workbook"].iat[0])
        path, data = f"{folder}/{board}-{workbook}.xlsx", xlsx.write_cells(values)
        _save_bytes(path, data)
        return pd.DataFrame({"board_number": [board], "workbook": [workbook], "path": [path], "bytes": [len(data)]})

    board = cells.schema["board_number"].dataType.simpleString()
    return cells.groupBy("board_number", "workbook").applyInPandas(write, f"board_number {board}, workbook int, path string, bytes long")
