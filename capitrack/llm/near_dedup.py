"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

Two documents are linked when their word-shingle sets have a Jaccard similarity of at least the
threshold; a group is everything reachable over links.

1. One pass over the texts gives every document its shingle count, a 128-bit key of its shingle
   set, and the hashes of 48 bands of 8 signature slots.  Copies (equal sets) are one node from
   here on, however many there are.
2. Nodes that share a band with the band's least node are tied together; connected components of
   these ties are clusters of candidates.  Two sets with similarity 0.85 share no band with a
   chance of 2e-7 (0.8: 2e-4).
3. A cluster's texts meet in one task, which searches it breadth-first on the full shingle sets:
   each document reached is compared with those not yet reached, so a family of copies costs about
   as many comparisons as it has members and yields one row each, never all its pairs.  A cluster
   above a size bound is cut into blocks, and every two blocks meet in a task of their own.
4. Components of the confirmed links are the groups.

Missing, empty and blank texts have no shingles and are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capitrack.llm.components import connected_components
from capitrack.llm.shingles import U64, mix, shingle_sets, superminhash, text_slices, word_hashes
from capitrack.session import cut_lineage

BANDS, BAND_SLOTS = 48, 8
SLOTS = 389  # the first prime that holds all bands
BLOCK_SHINGLES = 2_000_000  # of one block of a cluster: 16 MB of hashes


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per document and band; the band's number is part of it."""
    bands = signature[:, :BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), bands.shape[:2])
    for i in range(BAND_SLOTS):
        out = mix(out * U64(3) + bands[:, :, i])
    return out


def _set_keys(items: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """16 bytes for each shingle set: two independent hashes of it; None for an empty set."""
    full = np.diff(bounds) > 0
    starts = bounds[:-1][full]
    keys = np.zeros((len(full), 2), U64)
    if len(starts):
        keys[full, 0] = np.add.reduceat(items, starts)
        keys[full, 1] = np.add.reduceat(mix(items + U64(1)), starts)
    keys = mix(keys)
    return [k.tobytes() if f else None for k, f in zip(keys, full.tolist(), strict=True)]


def _sketch(shingle_words: int):
    def run(batches):
        for batch in batches:
            counts, keys, bands = [], [], []
            for _, data, offsets in text_slices(batch["text"]):
                items, bounds = shingle_sets(*word_hashes(data, offsets), shingle_words)
                counts.append(np.diff(bounds))
                keys += _set_keys(items, bounds)
                bands.append(_band_hashes(superminhash(items, bounds, SLOTS)))
            if not counts:
                continue
            flat = pa.array(np.concatenate(bands).ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(np.concatenate(counts)), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), flat)],
                ["doc_id", "text_hash", "n_shingles", "set_key", "bands"])
    return run


def reached_roots(items: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Index of the first set that each set reaches over links of at least ``percent`` similarity.

    ``items`` numbers the shingles from 0.  Every set reached is held against those still alone.
    """
    sizes = np.diff(bounds)
    sets = [items[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    root = np.full(len(sizes), -1)
    alone = np.arange(len(sizes))
    marked = np.zeros(int(items.max(initial=-1)) + 1, bool)
    for first in range(len(sizes)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        alone = alone[alone != first]
        while queue and len(alone):
            i = queue.pop()
            # Sets that differ too much in size cannot be linked.
            fits = (100 * np.minimum(sizes[alone], sizes[i]) >= percent * np.maximum(sizes[alone], sizes[i]))
            near = alone[fits]
            if not len(near):
                continue
            marked[sets[i]] = True
            lengths = sizes[near]
            starts = np.cumsum(lengths) - lengths
            common = np.add.reduceat(marked[np.concatenate([sets[j] for j in near])].astype(np.int64), starts)
            marked[sets[i]] = False
            linked = near[100 * common >= percent * (lengths + sizes[i] - common)]
            root[linked] = first
            queue += linked.tolist()
            alone = alone[root[alone] < 0]
    return root


def _links(shingle_words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets, keys = [], []
        for chunk in table["text"].chunks:
            for _, data, offsets in text_slices(chunk):
                items, bounds = shingle_sets(*word_hashes(data, offsets), shingle_words)
                keys += _set_keys(items, bounds)
                sets += np.split(items, bounds[1:-1])
        order = np.argsort(np.array([k or b"" for k in keys], dtype="S16"), kind="stable")
        sets, keys = [sets[i] for i in order], [keys[i] for i in order]
        bounds = np.cumsum([0, *map(len, sets)])
        _, items = np.unique(np.concatenate(sets), return_inverse=True)
        root = reached_roots(items, bounds, percent)
        joined = np.flatnonzero(root != np.arange(len(root))).tolist()
        return pa.table({"a": pa.array([keys[i] for i in joined], pa.binary()),
                         "b": pa.array([keys[root[i]] for i in joined], pa.binary())})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are linked at ``percent`` similarity or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row of
    ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``component`` (key of the group, also where ids
    are missing or shared; NULL without shingles), ``component_id`` (least ``doc_id`` of the
    group, its own for a document without links) and ``kept`` (its ``doc_id`` is that one).
    Rows without ``doc_id`` count as documents, but never name a group that has another.
    Repeated rows share one answer.
    """
    texts = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = cut_lineage(texts.mapInArrow(
        _sketch(shingle_words),
        f"doc_id {id_type}, text_hash long, n_shingles long, set_key binary, bands array<long>"))

    nodes = (sketches.where("set_key is not null").groupBy("set_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"),
                  F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")))
    banded = nodes.select(F.xxhash64("set_key").alias("a"), F.explode("bands").alias("band"))
    centres = (banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last"))
               .where("b != last").select("band", "b"))
    clusters = connected_components(banded.join(centres, "band").select("a", "b"))

    members = cut_lineage(nodes.withColumn("node", F.xxhash64("set_key")).join(clusters, "node")
                          .select("component", "n_shingles", "first.doc_id", "first.text_hash"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(blocks, "component")
              .withColumn("block", F.pmod(F.col("text_hash"), F.col("blocks")).cast("int"))
              .withColumn("partner", partner)
              .select("component", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
                      F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    found = texts.join(placed, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")))
    links = (found.select("component", "low", "high", "text").groupBy("component", "low", "high")
             .applyInArrow(_links(shingle_words, percent), "a binary, b binary"))
    groups = connected_components(links).withColumnRenamed("node", "set_key")

    rows = sketches.drop("bands").join(groups, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    names = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(names, "component", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "text_hash", "n_shingles", "component", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of every group of near duplicates, with all its columns.

    The kept row is the one that names the group; of repeated rows with one ``doc_id``, one stays.
    Documents without words are in no group and all stay.
    """
    marks = near_duplicates(docs, shingle_words, percent).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    stay = (marks.where("kept").groupBy("component").agg(first)
            .select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    # All columns travel in one struct, whatever their names.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    one = rows.where("worded").join(stay, same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return one.unionByName(rows.where("not worded")).select("row.*")
