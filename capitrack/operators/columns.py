"""Column-level operators: conforming schemas, lenient casts, profiles and type inference."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from capitrack.functions.dates import strip_outer


def select_matching(df: DataFrame, pattern: str, exclude: str | None = None) -> list[str]:
    """Column names matching ``pattern`` (ignoring case), less those matching ``exclude``."""
    rx = re.compile(pattern, re.I)
    ex = re.compile(exclude, re.I) if exclude else None
    return [c for c in df.columns if rx.search(c) and not (ex and ex.search(c))]


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select ``schema``'s columns in order, casting present ones and adding absent ones as typed NULLs."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def add_columns(df: DataFrame, new_columns) -> DataFrame:
    """Add typed NULL columns ``[(name, type), ...]``.

    A name already present with the same type is left as is; with another
    type it is an error.  Adding twice equals adding once.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    added = {}
    for name, type_text in new_columns:
        dtype = DataType.fromDDL(type_text) if isinstance(type_text, str) else type_text
        if name in current:
            if current[name] != dtype:
                raise ValueError(f"column {name} exists as {current[name].simpleString()}, "
                                 f"not {dtype.simpleString()}")
            continue
        added[name] = F.lit(None).cast(dtype)
    return df.withColumns(added) if added else df


def map_catalog(df: DataFrame, catalog) -> DataFrame:
    """Rename and leniently cast columns by a catalog of ``(from, to, type)``.

    Columns not in the catalog keep their names and types.  A failed cast is
    NULL.  The inverse catalog maps the names back.
    """
    by_name = {src: (dst, typ) for src, dst, typ in catalog}
    cols = []
    for c in df.columns:
        if c in by_name:
            dst, typ = by_name[c]
            cols.append(F.col(c).try_cast(typ).alias(dst))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def invert_catalog(catalog, schema: StructType):
    """The catalog mapping storage names back, with the original types from ``schema``."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return [(dst, src, types.get(src, typ)) for src, dst, typ in catalog]


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: position, column_name, nulls, rows.

    A single aggregate pass counts NULLs of every column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]
    return (wide.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))
            .select("position", "column_name", "nulls", "rows"))


INT_TEXT = r"^[+-]?\d+$"
DOUBLE_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def infer_types(df: DataFrame) -> DataFrame:
    """The narrowest type fitting every value of each text column.

    Values are taken with outer white space ignored; empty values and NULLs
    are skipped.  Types are tried in order int, bigint, double, date; a
    column with no value, or one that fits none, is string.  The text
    columns are unpivoted into (column, value) pairs, each value is
    classified once, and one small grouped aggregate counts per column the
    values each type rejects (partial aggregation keeps the shuffle to a
    few rows per column and task).
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in names])
    long = df.select(F.inline(pairs)).select("column_name", strip_outer("value").alias("v"))
    v = F.col("v")
    present = v.isNotNull() & (v != "")
    is_int = v.rlike(INT_TEXT) & v.try_cast("int").isNotNull()
    is_big = v.rlike(INT_TEXT) & v.try_cast("bigint").isNotNull()
    is_dbl = v.rlike(DOUBLE_TEXT) & v.try_cast("double").isNotNull()
    is_date = v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    counts = long.where(present).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("p"),
        F.count(F.when(~is_int, 1)).alias("i"),
        F.count(F.when(~is_big, 1)).alias("b"),
        F.count(F.when(~is_dbl, 1)).alias("d"),
        F.count(F.when(~is_date, 1)).alias("t"))
    all_names = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    j = all_names.join(counts, "column_name", "left")
    kind = (F.when(F.coalesce(F.col("p"), F.lit(0)) == 0, "string")
            .when(F.col("i") == 0, "int")
            .when(F.col("b") == 0, "bigint")
            .when(F.col("d") == 0, "double")
            .when(F.col("t") == 0, "date")
            .otherwise("string"))
    return j.select("column_name", kind.alias("inferred_type"))


def apply_inferred(df: DataFrame, inferred: dict[str, str]) -> DataFrame:
    """Cast text columns to the types found by :func:`infer_types` (collected as a dict)."""
    out = []
    for c in df.columns:
        t = inferred.get(c)
        if t in (None, "string"):
            out.append(F.col(c))
        elif t == "date":
            out.append(F.try_to_date(strip_outer(F.col(c)), "yyyy-MM-dd").alias(c))
        else:
            out.append(strip_outer(F.col(c)).try_cast(t).alias(c))
    return df.select(*out)


def select_columns(df: DataFrame, *, names=(), starts_with=(), ends_with=(), contains=(), matches=(),
                   of_type=(), all_of=(), any_of=(), between=None, exclude=()) -> DataFrame:
    """Select columns by name, prefix, suffix, substring, regex, type, range or overlap, in table order.

    Patterns ignore case.  ``all_of`` names must all exist; ``any_of`` names
    that are absent are skipped.  ``between=(first, last)`` takes that
    inclusive span of positions.  ``exclude`` removes names last.
    """
    fields = df.schema.fields
    missing = [n for n in list(names) + list(all_of) if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    lower = [f.name.lower() for f in fields]
    picked = set(names) | set(all_of) | {n for n in any_of if n in df.columns}
    for i, f in enumerate(fields):
        if (any(lower[i].startswith(p.lower()) for p in starts_with)
                or any(lower[i].endswith(s.lower()) for s in ends_with)
                or any(s.lower() in lower[i] for s in contains)
                or any(re.search(m, f.name, re.I) for m in matches)
                or any(f.dataType.simpleString() == t or f.dataType.typeName() == t for t in of_type)):
            picked.add(f.name)
    if between:
        a, b = df.columns.index(between[0]), df.columns.index(between[1])
        picked.update(df.columns[a:b + 1])
    picked -= set(exclude)
    return df.select(*[f"`{c}`" for c in df.columns if c in picked])


def clean_name(name: str) -> str:
    """A column name as lower-case snake case: ``Board Number (Name)`` -> ``board_number_name``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "x"


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, fn=None) -> DataFrame:
    """Rename by ``mapping`` (old -> new), then by ``fn`` applied to every name; positions stay."""
    out = df.withColumnsRenamed(mapping) if mapping else df
    if fn is not None:
        out = out.withColumnsRenamed({c: fn(c) for c in out.columns if fn(c) != c})
    return out


def map_columns(df: DataFrame, columns, fn) -> DataFrame:
    """Apply one Column function to many columns in a single projection."""
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in columns})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient casts: each named column to its type, a value that does not convert becoming NULL."""
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items()})


def recode_values(df: DataFrame, column: str, mapping) -> DataFrame:
    """Replace exact matches of ``column`` by their new value; other values, NULL included, pass through.

    ``mapping`` is a dict (compiled into the plan as a literal map) or a
    DataFrame of ``(from_value, to_value)`` with one row per ``from_value``.
    Spark joins a mapping table by broadcast or shuffle, by its measured size.
    """
    c = F.col(f"`{column}`")
    if isinstance(mapping, dict):
        if not mapping:
            return df
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return df.withColumn(column, F.coalesce(F.try_element_at(lookup, c), c))
    table = mapping.select(F.col("from_value").alias("_from"), F.col("to_value").alias("_to"))
    out = df.join(table, c == F.col("_from"), "left")
    return out.withColumn(column, F.coalesce(F.col("_to"), c)).drop("_from", "_to")
