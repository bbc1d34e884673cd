"""From raw documents to a training mix in shards: five stages, each on all that the one before kept.

``run(spark, root)`` applies them to the ``documents`` table under ``root``.  Every stage's result is
written below the session's shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from capitrack.llm.decontaminate import benchmark_overlap
from capitrack.llm.jobs import ACCEPT, SHARDS
from capitrack.llm.mixing import mix_documents
from capitrack.llm.near_dedup import drop_near_duplicates
from capitrack.llm.sharding import assign_shards
from capitrack.llm.toxicity import score_toxicity
from capitrack.session import shared_dir


def _free(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has such a column."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels under ``root``, stays below the threshold."""
    name = _free(docs, "toxicity")
    scored = score_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), name)
    return scored.where(scored[name]["score"] < ACCEPT).drop(name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group whose five-word shingles are at least 80 % alike."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no ten-word passage of the benchmark under ``root``."""
    name = _free(docs, "overlap")
    found = benchmark_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet"), name=name)
    return found.where(found[name]["n_hit"] == 0).drop(name)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every row with its ``region``, ``rack`` and ``shard``; copies of a document share a shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the last one's rows."""
    folder = f"{shared_dir(spark)}/capitrack/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
