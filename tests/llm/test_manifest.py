"""Merkle trees against a plain level-by-level build, on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from capitrack.llm.merkle import folded, merkle_trees, proof_digest, prove, record_digest, root

SCHEMA = "doc_id long, source string, text string, row int, digest int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(level: list[str]) -> tuple[str, list[list]]:
    """The top, and per leaf the neighbours before and after it on every level."""
    steps, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, own in enumerate(at):
            start = own // 3 * 3
            steps[i].append((level[start:own], level[own + 1:start + 3]))
            at[i] = own // 3
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], steps


def plain(rows: list[tuple]) -> tuple[str, dict]:
    groups: dict = {}
    for doc_id, source, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, record(*r[:3]))):
        groups.setdefault(source, []).append(record(doc_id, source, text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    made = [tree(groups[n]) for n in names]
    top, upper = tree([m[0] for m in made])
    return top, {leaf: (subroot, h(*[d for before, after in own + up for d in before + after]))
                 for name, (subroot, steps), up in zip(names, made, upper) for leaf, own in zip(groups[name], steps)}


def proved(spark, rows, keep="true"):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", record_digest("doc_id", "source", "text"))
    leaves, nodes = merkle_trees(docs, "leaf", "source", ["doc_id"])
    return prove(leaves.where(keep), nodes), nodes


ROWS = ([(i, "large", f"text {i}", 0, 0) for i in range(1600)] + [(5000 + i, f"s{i}", None, 0, 0) for i in range(11)]
        + [(None, None, "é", 0, 0), (None, "large", "", None, None), (7, "large", "another text of id 7", 1, 1)])


@pytest.mark.parametrize("keep", ["true", "row.doc_id in (3, 4, 1599) or row.source = 's3' or row.source is null"])
def test_proofs_of_all_or_some_rows(spark, keep):
    """One group spans several blocks; others have one row; ids and sources can be missing or repeat."""
    found, nodes = proved(spark, ROWS, keep)
    top, want = plain(ROWS)
    assert root(nodes) == top
    rows = found.select("row.leaf", "subroot", "root", proof_digest(F.col("proof")), folded(F.col("digest"), F.col("proof")),
                        folded(F.sha2(F.lit("other"), 256), F.col("proof"))).collect()
    assert len(rows) == (len(ROWS) if keep == "true" else 5)
    for leaf, subroot, given, proof, again, other in rows:
        assert (subroot, proof) == want[leaf] and given == again == top != other


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    found, nodes = proved(spark, ROWS[:1])
    row = found.first()
    assert row["root"] == row["subroot"] == row["digest"] == root(nodes) and row["proof"] == []
    found, nodes = proved(spark, [])
    assert found.count() == 0 and root(nodes) is None
