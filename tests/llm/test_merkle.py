"""Hash trees and their proofs against a plain-Python tree, for sizes around whole blocks."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tickerscope.llm import merkle


def digest(*hashes: str) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def proven(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and for each node its siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i - i % 3
            proof += [n for k, n in enumerate(nodes[first:first + 3], first) if k != i]
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("block", [3, 9])
def test_proofs_equal_those_of_one_tree_in_memory(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    # Made-up rows: sources of many sizes, a null source, repeated and null ids, a column named like a new one.
    sizes = {None: 7, "": 1, "a": 2, "b": 3, "c": 10, "d": 28, "é": 64, "z": 95}
    rows = [(s, i // 2 if s == "c" else i, digest(str(s), str(i)), "x") for s, n in sizes.items() for i in range(n)]
    rows += [("a", None, digest("none"), "x")]
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, root string").repartition(5)
    found = {r.leaf: r for r in merkle.with_proofs(df).select(
        "*", merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.siblings_digest(F.col("proof")).alias("siblings")).collect()}
    assert len(found) == len(rows)

    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted([(r[1] is not None, r[1] or 0, r[2]) for r in rows if r[0] == s]) for s in names}
    own = {s: proven([leaf for *_, leaf in t]) for s, t in trees.items()}
    root, tops = proven([own[s][0] for s in names])
    for s, top in zip(names, tops):
        for (*_, leaf), proof in zip(trees[s], own[s][1]):
            r = found[leaf]
            assert (r.subroot, r.root, r.folded, r.siblings) == (own[s][0], root, root, digest(*proof, *top))


def test_a_changed_leaf_gives_another_root(spark):
    df = spark.createDataFrame([("s", i, digest(str(i))) for i in range(5)], "source string, doc_id long, leaf string")
    out = merkle.with_proofs(df).select((merkle.folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).alias("same"))
    assert [r.same for r in out.collect()] == [False] * 5
    assert merkle.with_proofs(df.limit(0)).count() == 0


def test_leaves_tell_null_from_text(spark):
    row = spark.createDataFrame([(None, "", "-", "é", 12)], "a string, b string, c string, d string, e long")
    got = row.select(merkle.leaf_digest(*[F.col(c) for c in "abcde"]).alias("h")).first().h
    assert got == digest("-0:1:-2:é2:12")
