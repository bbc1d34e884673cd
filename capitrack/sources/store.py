"""Stored tables as versioned Parquet folders below a shared location.

A table is a folder; every write adds a version ``v=<stamp>-<id>`` and never
changes an older one, so a reader holding a version keeps a consistent view
and a failed write leaves only an unused folder.  A small ``latest`` table
lists the complete versions and only grows, so a run lost while adding to it
leaves the newest complete version in force.  Keys are checked on the written
rows before a version is listed, so a result is computed once.

A table can also be kept in parts, such as one per board or per hash of the
project.  Its versions then have an index: the folder of every part, and the
columns.  A write stores only the parts it changes and takes the others over
from the version before; a part without rows leaves the index, and a new column changes
nothing but the index.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from capitrack.operators.columns import add_columns
from capitrack.operators.relational import require_unique, upsert

INDEX_SCHEMA = "columns string, parts map<string,string>"
INDEXED = ".parts"  # ends the name of a version with an index
WHOLE = "~whole"  # the one part of a table that lies in a single folder
PART = "stored_part"  # names the part folders, not a column of the table
PROJECT_PARTS = 32


def project_part(column: str = "project_id") -> Column:
    """The part that holds a project's rows."""
    return F.pmod(F.xxhash64(column), F.lit(PROJECT_PARTS)).cast("string")


def parts_of(rows: DataFrame) -> set[str]:
    """The parts that hold the projects of ``rows``."""
    return {r[0] for r in rows.select(project_part()).distinct().collect()}


PROJECT_TASK = "_project_task"


def gather_projects(rows: DataFrame) -> DataFrame:
    """Deal ``rows`` out so that each task holds whole projects, all of the same part.

    Windows by project need no further shuffle if ``PROJECT_TASK``, the column added here, is the first of their keys,
    and the parts can be written as the rows then lie.  There is a task for each of the session's shuffle
    partitions, rounded up to a multiple of ``PROJECT_PARTS``.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = math.ceil(partitions / PROJECT_PARTS) * PROJECT_PARTS
    task = F.pmod(F.xxhash64("project_id"), F.lit(tasks)).cast("int")
    return rows.withColumn(PROJECT_TASK, task).repartitionById(tasks, F.col(PROJECT_TASK))


def value_part(column: str) -> Column:
    """A part per value of ``column``, named like the value where a folder can be."""
    text = F.col(column).cast("string")
    return (F.when(text.isNull(), "~none").when(text.rlike(r"^[\p{L}\p{N}][\p{L}\p{N} ,._-]*$"), text)
            .otherwise(F.concat(F.lit("~"), F.sha2(text, 256))))


def _version_name(suffix: str = "") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}{suffix}"


def _latest_name(spark: SparkSession, table: str) -> str | None:
    try:
        versions = spark.read.schema("version string").parquet(f"{table}/latest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # an unreadable table is no missing table
            raise
        return None
    return versions.agg(F.max("version")).first()[0]  # names begin with the time of writing


def _one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A table of one row, made and written by a single task."""
    return spark.range(1, numPartitions=1).select(*[value.alias(name) for name, value in columns.items()])


def _list(spark: SparkSession, table: str, name: str) -> None:
    _one_row(spark, version=F.lit(name)).write.mode("append").parquet(f"{table}/latest")


def _index(spark: SparkSession, table: str) -> tuple[StructType | None, dict[str, str]] | None:
    """Columns and part folders of the newest version; None when there is none.

    A version without an index is one part, and its files tell the columns.
    """
    name = _latest_name(spark, table)
    if name is None:
        return None
    if not name.endswith(INDEXED):
        return None, {WHOLE: f"{table}/{name}"}
    row = spark.read.schema(INDEX_SCHEMA).parquet(f"{table}/index/{name}").first()
    return StructType.fromJson(json.loads(row["columns"])), row["parts"]


def _write_index(spark: SparkSession, table: str, name: str, schema: StructType, parts: dict[str, str]) -> None:
    folders = F.from_json(F.lit(json.dumps(parts)), "map<string,string>")
    _one_row(spark, columns=F.lit(schema.json()), parts=folders).write.parquet(f"{table}/index/{name}")
    _list(spark, table, name)


def stored_parts(spark: SparkSession, table: str) -> set[str] | None:
    """Names of the parts that hold rows; None when the table has no version or lies in one piece."""
    found = _index(spark, table.rstrip("/"))
    return None if found is None or WHOLE in found[1] else set(found[1])


def read_latest(spark: SparkSession, table: str, schema=None, parts=None) -> DataFrame | None:
    """The newest version of ``table``, or only its ``parts``; None when the table has none yet.

    Rows stored before a column was added show NULL there.
    """
    found = _index(spark, table.rstrip("/"))
    if found is None:
        return None
    schema = schema or found[0]
    paths = sorted({folder for part, folder in found[1].items() if parts is None or part in parts})
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)


def write_version(df: DataFrame, table: str, key=None) -> str:
    """Store ``df`` as the table's new version and return its path.

    With ``key`` the written rows are checked (no repeats, no NULL); a failing
    check raises and the version is never listed.
    """
    spark, table, name = df.sparkSession, table.rstrip("/"), _version_name()
    df.write.parquet(f"{table}/{name}")
    if key:
        require_unique(spark.read.schema(df.schema).parquet(f"{table}/{name}"), list(key))
    _list(spark, table, name)
    return f"{table}/{name}"


def write_parts(df: DataFrame, table: str, part: Column, key=None, replaced=None, gathered=False) -> DataFrame:
    """Store ``df`` by ``part`` as a new version and return the rows just written.

    ``replaced`` names the parts whose rows ``df`` holds in full; those without rows end up empty and all
    others stay as they are.  By default the whole table is replaced.  ``key`` is checked as in
    :func:`write_version`; equal keys must share a part.  Rows of a part are gathered for
    writing, and a part too large for one task is split into several files; ``gathered`` says that they lie
    together already, as :func:`gather_projects` deals them out.
    """
    spark, table, name = df.sparkSession, table.rstrip("/"), _version_name(INDEXED)
    before = _index(spark, table) if replaced is not None else None
    kept = {p: folder for p, folder in before[1].items() if p not in set(replaced)} if before else {}
    if WHOLE in kept:
        raise ValueError(f"{table} is not kept in parts; replace it as a whole first")
    rows = df.withColumn(PART, part)
    (rows if gathered else rows.hint("rebalance", PART)).write.partitionBy(PART).parquet(f"{table}/{name}")
    written = spark.read.schema(StructType([*df.schema.fields]).add(PART, "string")).parquet(f"{table}/{name}")
    # One pass finds the parts with rows and the most rows that share a key.
    null_key = F.max(F.greatest(F.lit(0), *[F.col(k).isNull().cast("int") for k in key or ()], F.lit(0)))
    facts = (written.groupBy(PART, *(key or ())).agg(F.count(F.lit(1)).alias("n")).groupBy(PART)
             .agg(F.max("n").alias("most"), null_key.alias("null_key")).collect())
    if key and any(f["most"] > 1 or f["null_key"] for f in facts):
        require_unique(written, list(key))  # names the keys
    filled = {f[0]: f"{table}/{name}/{PART}={f[0]}" for f in facts}
    _write_index(spark, table, name, df.schema, kept | filled)
    return written.drop(PART)


def link_version(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Make existing Parquet data the table's new version without copying it."""
    _write_index(spark, table.rstrip("/"), _version_name(INDEXED), schema, {WHOLE: path})


def widen(spark: SparkSession, table: str, new_columns) -> DataFrame:
    """Add typed columns to the newest version by changing its index alone; returns the table as it reads now.

    A column that is there already with the same type stays; another type is an error.
    """
    table = table.rstrip("/")
    parts = _index(spark, table)[1]
    schema = read_latest(spark, table).schema
    wider = add_columns(spark.createDataFrame([], schema), new_columns).schema
    if wider != schema:
        _write_index(spark, table, _version_name(INDEXED), wider, parts)
    return read_latest(spark, table)


def upsert_version(df: DataFrame, table: str, key) -> str:
    """Insert new keys and replace matched rows of the table's newest version, as a new version."""
    spark = df.sparkSession
    current = read_latest(spark, table, df.schema)
    merged = df if current is None else upsert(current, df, list(key))
    return write_version(merged, table, key)
