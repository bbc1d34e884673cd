"""Merkle manifest of a dataset: one digest that stands for every row, and short proofs for any of them.

Rows are the leaves of one tree per group (such as a source); the trees' tops are the leaves of a last
tree, whose top is the dataset's root.  Every run of ARITY neighbours is hashed into the node above, up
to the one node that remains.  A row's proof lists, level by level, its neighbours' digests: who holds
the row and its proof can recompute the root with SHA-256 alone (``folded``).

Rows travel in blocks of neighbours, each a subtree.  To prove any choice of rows, a block works out
which nodes it lacks for all of them together, fetches each once, derives the nodes they share and only
then writes out the single proofs.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capitrack.operators.windows import number_rows_spread
from capitrack.session import cut_lineage

ARITY = 3
BLOCK_LEVELS = 6  # a block holds ARITY ** BLOCK_LEVELS leaves: 729
TOP = -1  # the tree over the groups' trees; these count from 0
NODES = "tree long, level int, at long, size long, digest string"


def record_digest(*columns) -> Column:
    """SHA-256 of a record as lowercase hex: each value as byte count, ``:`` and text, a missing one as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _width(size, level: int):
    """How many nodes a tree of ``size`` leaves has at ``level``."""
    return -(-size // ARITY ** level)


def _hash_runs(at: np.ndarray, digests: list[str]) -> tuple[np.ndarray, list[str]]:
    """The nodes above the complete runs of nodes at the ascending positions ``at``."""
    runs, starts = np.unique(at // ARITY, return_index=True)
    edges = [*starts.tolist(), len(digests)]
    return runs, [sha256("".join(digests[a:b]).encode()).hexdigest() for a, b in zip(edges, edges[1:])]


def _climb(leaves: pa.Table) -> pa.Table:
    """All nodes above one block of neighbouring nodes, up to the block's or the tree's top."""
    leaves = leaves.sort_by("at")
    tree, size, level = (leaves[c][0].as_py() for c in ("tree", "size", "level"))
    at, digests = leaves["at"].to_numpy(), leaves["digest"].to_pylist()
    made = {"tree": [], "level": [], "at": [], "size": [], "digest": []}
    for above in range(level + 1, level + BLOCK_LEVELS + 1):
        if _width(size, above - 1) == 1:
            break
        at, digests = _hash_runs(at, digests)
        made["at"] += at.tolist()
        made["digest"] += digests
        made["level"] += [above] * len(digests)
    made["tree"], made["size"] = [tree] * len(made["at"]), [size] * len(made["at"])
    return pa.table(made, schema=pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("at", pa.int64()),
                                            ("size", pa.int64()), ("digest", pa.string())]))


def _nodes(leaves: DataFrame) -> DataFrame:
    """Every node of the trees over ``leaves`` (columns of NODES, level 0), the leaves included.

    A turn climbs BLOCK_LEVELS levels in blocks, so even 10**12 leaves take five turns.
    """
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    parts, level = leaves, 0
    while _width(tallest, level) > 1:
        block = F.floor(F.col("at") / ARITY ** BLOCK_LEVELS)
        made = cut_lineage(leaves.groupBy("tree", block).applyInArrow(_climb, NODES))
        parts, level = parts.union(made), level + BLOCK_LEVELS
        leaves = made.where((F.col("level") == level) & (F.col("size") > ARITY ** level))
    return parts


def _tops(nodes: DataFrame) -> DataFrame:
    """The highest node of every tree."""
    span = F.pow(F.lit(float(ARITY)), F.col("level"))
    return nodes.where((F.col("size") <= span) & ((F.col("level") == 0) | (F.col("size") > span / ARITY)))


def merkle_trees(rows: DataFrame, digest: str, group: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves and all nodes of a dataset's trees.

    ``rows`` has one row per leaf: its ``digest``, its ``group`` (trees follow each other by group, missing
    first, bytewise) and the columns that order a group's leaves, missing first.  Rows that tie in all of them are
    ordered by digest.  Leaves have the columns ``row`` (a struct of all columns of ``rows``), ``tree``,
    ``at`` (from 0), ``size`` (leaves of the tree), ``trees`` and ``digest``.  A group of any size is numbered
    by many tasks.  No rows give no leaves and no nodes.
    """
    rows = cut_lineage(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest")))
    places = [F.col(f"row.`{c}`").asc_nulls_first() for c in order] + [F.col("digest")]
    numbered = number_rows_spread(rows, ["group"], places, "at")
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).withColumn("top", F.lit(TOP))
    trees = cut_lineage(number_rows_spread(sizes, ["top"], [F.col("group").asc_nulls_first()], "tree"))
    known = trees.select(F.col("group").alias("known"), (F.col("tree") - 1).alias("tree"), "size",
                         F.lit(trees.count()).cast("long").alias("trees"))
    leaves = cut_lineage(numbered.join(known, F.col("group").eqNullSafe(F.col("known")))
                         .select("row", "tree", (F.col("at") - 1).alias("at"), "size", "trees", "digest"))
    columns = [F.lit(0).alias("level"), "at", "size", "digest"]
    inner = _nodes(leaves.select("tree", *columns))
    heads = _tops(inner).select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"),
                                F.lit(trees.count()).cast("long").alias("size"), "digest")
    return leaves, inner.union(_nodes(cut_lineage(heads)))


def root(nodes: DataFrame) -> str | None:
    """The dataset's digest; None without rows."""
    top = _tops(nodes.where(F.col("tree") == TOP)).first()
    return top and top["digest"]


def _lacking(at: np.ndarray, size: int) -> list[np.ndarray]:
    """Per level of a tree: positions that a proof of the leaves ``at`` needs and that do not follow from them."""
    levels = []
    while size > 1:
        runs = np.unique(at // ARITY)
        members = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        levels.append(np.setdiff1d(members[members < size], at))
        at, size = runs, _width(size, 1)
    return levels


def _requests(rows: pa.Table) -> pa.Table:
    """Coordinates of the nodes that a block lacks, in its own tree and in the one above all trees."""
    tree, block, size, trees = (rows[c][0].as_py() for c in ("tree", "block", "size", "trees"))
    found = [(t, level, p) for t, levels in ((tree, _lacking(np.unique(rows["at"].to_numpy()), size)),
                                             (TOP, _lacking(np.array([tree]), trees)))
             for level, missing in enumerate(levels) for p in missing.tolist()]
    t, level, at = zip(*found) if found else ((), (), ())
    return pa.table({"tree": pa.array([tree] * len(t), pa.int64()), "block": pa.array([block] * len(t), pa.int64()),
                     "node_tree": pa.array(t, pa.int64()), "level": pa.array(level, pa.int32()), "at": pa.array(at, pa.int64())})


class _Proofs:
    """Neighbours of every chosen leaf, level by level, as places in one list of digests."""

    def __init__(self, leaves: int):
        self.digests: list[str] = []
        self.places, self.neighbours = [], np.zeros((leaves, 0), np.int64)

    def climb(self, own: np.ndarray, at: np.ndarray, digests: list[str], size: int, fetched: dict) -> str:
        """Go from the known nodes to the tree's top; ``own`` is each leaf's place among its tree's leaves."""
        level = 0
        while size > 1:
            more = fetched.get(level, {})
            order = np.argsort(joined := np.concatenate([at, np.array(list(more), np.int64)]), kind="stable")
            at, digests = joined[order], [*digests, *more.values()]
            digests = [digests[i] for i in order.tolist()]
            base, start = len(self.digests), np.searchsorted(at, own // ARITY * ARITY)
            self.digests += digests
            others = np.arange(ARITY - 1)[None, :]
            others = others + (others >= (own % ARITY)[:, None])  # the run without the leaf's own node
            beyond = own[:, None] // ARITY * ARITY + others >= size
            self.neighbours = np.hstack([self.neighbours, np.where(beyond, -1, base + start[:, None] + others)])
            self.places.append(own % ARITY)
            at, digests = _hash_runs(at, digests)
            own, size, level = own // ARITY, _width(size, 1), level + 1
        return digests[0]

    def column(self) -> pa.Array:
        """One list of (place, neighbours) per leaf."""
        leaves, levels = len(self.neighbours), len(self.places)
        chosen = self.neighbours >= 0
        counts = chosen.reshape(leaves * levels, ARITY - 1).sum(axis=1) if levels else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                         pa.array(self.digests, pa.string()).take(pa.array(self.neighbours[chosen])))
        places = np.array(self.places, np.int32).reshape(levels, leaves).T.ravel()
        steps = pa.StructArray.from_arrays([pa.array(places, pa.int32()), lists], ["place", "neighbours"])
        return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * levels, pa.int32()), steps)


def _prove(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    """Proofs of one block's chosen leaves, from these and the nodes fetched for them."""
    fetched: dict = {}
    for tree, level, at, digest in zip(*(nodes[c].to_pylist() for c in ("node_tree", "level", "at", "digest")), strict=True):
        fetched.setdefault(tree == TOP, {}).setdefault(level, {})[at] = digest
    tree, size, trees = (rows[c][0].as_py() for c in ("tree", "size", "trees"))
    own = rows["at"].to_numpy()
    at, first = np.unique(own, return_index=True)
    proofs = _Proofs(len(own))
    subroot = proofs.climb(own, at, rows["digest"].take(pa.array(first)).to_pylist(), size, fetched.get(False, {}))
    top = proofs.climb(np.full(len(own), tree), np.array([tree]), [subroot], trees, fetched.get(True, {}))
    return pa.table([rows["row"], rows["digest"], pa.array([subroot] * len(own)), pa.array([top] * len(own)), proofs.column()],
                    ["row", "digest", "subroot", "root", "proof"])


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``row``, ``digest``, ``subroot``, ``root`` and ``proof`` of every chosen leaf.

    ``leaves`` are all or any of those that ``merkle_trees`` gave, ``nodes`` all its nodes.  A proof has one
    step per level, from the leaf to the root: the node's ``place`` in its run and its ``neighbours``.
    """
    blocks = leaves.withColumn("block", F.floor(F.col("at") / ARITY ** BLOCK_LEVELS))
    wanted = blocks.select("tree", "block", "at", "size", "trees").groupBy("tree", "block").applyInArrow(
        _requests, "tree long, block long, node_tree long, level int, at long")
    known = nodes.select(F.col("tree").alias("node_tree"), "level", "at", "digest")
    fetched = wanted.join(known, ["node_tree", "level", "at"]).select("tree", "block", "node_tree", "level", "at", "digest")
    schema = (f"row {leaves.schema['row'].dataType.simpleString()}, digest string, subroot string, root string, "
              "proof array<struct<place:int,neighbours:array<string>>>")
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_prove, schema)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours of a proof, from the leaf to the root and left to right."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(proof, lambda step: step["neighbours"]))), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its proof; another row gives another root."""
    def up(below: Column, step: Column) -> Column:
        near, place = step["neighbours"], step["place"]
        return F.sha2(F.concat(F.concat_ws("", F.slice(near, F.lit(1), place)), below,
                               F.concat_ws("", F.slice(near, place + 1, F.size(near)))), 256)
    return F.aggregate(proof, digest, up)
