"""Choosing labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part kept out of training: CRC-32 of its id as text, modulo ``folds``.

    A missing id belongs to no fold and is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def label_per_document(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1): rows without either are left out, repeated ids take the greatest."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All of ``rows``, or about ``most`` of them chosen by a hash of ``key`` when there are more."""
    total = rows.count()
    if total <= most:
        return rows
    scale = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(scale)) < int(scale * most / total))
