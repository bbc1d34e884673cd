"""Reshaping: nesting rows for export in bounded pieces, unpivoting, total rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capitrack.operators.windows import number_rows_spread


def nest_in_chunks(df: DataFrame, keys, order, name: str, chunk_rows: int = 1000,
                   spread: bool = False) -> DataFrame:
    """Pack the rows of each key into arrays of at most ``chunk_rows`` rows.

    Output: ``keys``, ``chunk`` (0, 1, ...) and ``name`` (an array of row
    structs in ``order``).  A large key becomes several records rather than
    one unbounded record, so no task has to hold a whole key in one row.
    With ``spread`` the rows are numbered by :func:`number_rows_spread`, for
    keys (such as a board) that can hold a large share of the rows.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if spread:
        numbered = number_rows_spread(df, keys, order, "_i").withColumn("_i", F.col("_i") - 1)
    else:
        w = Window.partitionBy(*keys).orderBy(*order)
        numbered = df.withColumn("_i", F.row_number().over(w) - 1)
    chunked = numbered.withColumn("chunk", (F.col("_i") / chunk_rows).cast("int"))
    return (chunked.groupBy(*keys, "chunk")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_i"), *payload))).alias("_rows"))
            .select(*keys, "chunk", F.transform("_rows", lambda r: r.dropFields("_i")).alias(name)))


def null_row_if_empty(arr: Column, element_ddl: str) -> Column:
    """An empty or NULL array becomes one all-NULL element of the declared struct type."""
    null_elem = F.lit(None).cast(element_ddl)
    return F.when((arr.isNull()) | (F.size(arr) == 0), F.array(null_elem)).otherwise(arr)


def unpivot_values(df: DataFrame, ids, columns, name_col: str, value_col: str,
                   value_type: str = "string") -> DataFrame:
    """Wide to long, keeping NULL values; values are cast to one type."""
    entries = [F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col)) for c in columns]
    return df.select(*ids, F.inline(F.array(*entries)))


def with_total_row(df: DataFrame, group: str, sums: dict[str, Column], count_name: str | None = None) -> DataFrame:
    """Per-group aggregates plus a grand-total row (group NULL, ``is_total`` TRUE), via ROLLUP."""
    aggs = [e.alias(n) for n, e in sums.items()]
    if count_name:
        aggs = [F.count(F.lit(1)).alias(count_name)] + aggs
    return (df.rollup(group).agg(F.grouping(group).alias("_g"), *aggs)
            .withColumn("is_total", F.col("_g") == 1).drop("_g"))


def pivot_wider(df: DataFrame, keys, names_from: str, names, values: dict[str, Column]) -> DataFrame:
    """Long to wide: one column per (name, value) as ``<value>_<name>``, over the listed ``names``.

    ``values`` maps an output stem to its aggregate.  Listing the names up
    front spares Spark the extra job that finds them and fixes the schema.
    """
    wide = df.groupBy(*keys).pivot(names_from, list(names)).agg(*[e.alias(s) for s, e in values.items()])
    if len(values) == 1:
        (stem,) = values
        return wide.withColumnsRenamed({str(n): f"{stem}_{n}" for n in names})
    return wide.withColumnsRenamed({f"{n}_{s}": f"{s}_{n}" for n in names for s in values})


def repivot_names(df: DataFrame, ids, prefixes, suffixes, name_col: str, sep: str = "_",
                  value_type: str | None = None) -> DataFrame:
    """Split two-part column names ``<prefix><sep><suffix>``: prefixes become rows, suffixes columns.

    A row-local ``inline`` of an array of structs, so no shuffle is needed.
    A missing column reads as NULL.
    """
    have = set(df.columns)

    def cell(p, s):
        c = F.col(f"{p}{sep}{s}") if f"{p}{sep}{s}" in have else F.lit(None)
        return (c.cast(value_type) if value_type else c).alias(s)

    entries = [F.struct(F.lit(p).alias(name_col), *[cell(p, s) for s in suffixes]) for p in prefixes]
    return df.select(*ids, F.inline(F.array(*entries)))


def unnest(df: DataFrame, column: str, keep_empty: bool = False) -> DataFrame:
    """Flatten an array-of-structs column into rows; with ``keep_empty`` a parent without rows stays once."""
    others = [c for c in df.columns if c != column]
    fn = F.inline_outer if keep_empty else F.inline
    return df.select(*others, fn(F.col(column)))
