"""One job per corpus operator: ``job(spark, root)`` applies it to the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capitrack.llm.collocations import collocations
from capitrack.llm.decontaminate import benchmark_overlap
from capitrack.llm.examples import held_out
from capitrack.llm.language import identify_language
from capitrack.llm.line_dedup import drop_repeated_lines
from capitrack.llm.merkle import folded, merkle_trees, proof_digest, prove, record_digest
from capitrack.llm.mixing import copy_counts, word_count
from capitrack.llm.near_dedup import near_duplicates
from capitrack.llm.quality import score_quality
from capitrack.llm.repeated_passages import drop_repeated_passages
from capitrack.llm.secret_scan import find_secrets, spans_text
from capitrack.llm.sharding import shard_layout
from capitrack.llm.toxicity import score_toxicity
from capitrack.llm.winnowing import digest, fingerprint, hashes, likeness, with_next_row

SHARDS = 40
PHRASES = 2000  # listed per language
ACCEPT = 0.7  # least score that counts as label 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    found = near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = _table(spark, root, "documents")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = copy_counts(rows, ["doc_id", "source", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, and where it would go with one more shard."""
    return shard_layout(_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark, and the items concerned."""
    found = benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    return found.select("doc_id", "overlap.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by form, a digest of the basic forms, and all positions."""
    docs = _table(spark, root, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(spans_text(basic), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out third."""
    docs, held = _table(spark, root, "documents"), held_out(F.col("doc_id"), 3, 1)
    scored = score_toxicity(docs.select("doc_id", "text"), _table(spark, root, "labels").where(~held))
    return scored.select("doc_id", held.alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= ACCEPT).cast("int").alias("predicted"),
                         F.col("toxicity.evidence").alias("evidence"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out quarter."""
    docs, held = _table(spark, root, "documents"), held_out(F.col("doc_id"), 4, 2)
    scored = score_quality(docs.select("doc_id", "text"), _table(spark, root, "labels").where(~held))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    docs, held = _table(spark, root, "documents"), held_out(F.col("doc_id"), 5, 0)
    learned = docs.where(F.col("doc_id").isNotNull() & ~held)
    found = identify_language(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", held.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to its edited text and to the next document.

    The edited text has its second half replaced by the beginning of the next document.
    """
    rows = with_next_row(_table(spark, root, "documents")).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    both = (rows.select("doc_id", "n_chars", "prints", "next_prints", edited.alias("edited"))
            .withColumn("edited_prints", fingerprint(F.col("edited"))))
    own = hashes(F.col("prints"))
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       digest(F.col("prints")).alias("fingerprint"), digest(F.col("edited_prints")).alias("edited_fingerprint"),
                       likeness(own, hashes(F.col("edited_prints"))).alias("near_edited"),
                       likeness(own, hashes(F.col("next_prints"))).alias("near_next"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one already has."""
    return drop_repeated_lines(_table(spark, root, "documents"))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against copies that lost their line breaks.

    Half of the documents (by a checksum of the id) are altered, so that a check of every proof shows
    whether changes are found and untouched rows accepted.
    """
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                     F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    head = ["doc_id", "source", "lang", "n_chars"]
    rows = _table(spark, root, "documents").select("doc_id", "source", record_digest(*head, "text").alias("leaf"),
                                                   record_digest(*head, altered).alias("held"))
    proved = prove(*merkle_trees(rows, "leaf", "source", ["doc_id"]))
    again = folded(F.col("row.held"), F.col("proof"))
    return proved.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         again.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat 13-word passages of earlier ones, and a digest of the rest."""
    found = drop_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    found = collocations(_table(spark, root, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PHRASES).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
