"""A manifest of a dataset: hash trees whose proofs show that a row belongs to the dataset unchanged.

Every source has a tree over its rows, and one more tree stands over the roots of the sources. A tree
is cut into blocks of equal size. Each block hashes its own rows; then, round by round, blocks at the
same offset in neighbouring subtrees exchange the roots of these subtrees, and each hashes the next
ancestor itself. After the last round every block has its whole proof, so nothing is sent back down.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.llm.tables import stored

FANOUT = 3
#: Rows of a block; a power of the fanout, so that blocks are whole subtrees.
BLOCK = FANOUT ** 7
#: For each level the place of the proven node among those hashed together, and the hashes of the others.
PROOF = T.ArrayType(T.StructType().add("place", T.IntegerType()).add("others", T.ArrayType(T.StringType())))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of ``values`` in order, each with its length in bytes in front; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joint_digest(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives together with the hashes in ``proof``."""
    def above(below: Column, level: Column) -> Column:
        before = F.slice(level.others, F.lit(1), level.place)
        after = F.slice(level.others, level.place + 1, F.lit(FANOUT))
        return F.sha2(F.concat(F.array_join(before, ""), below, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, above)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all hashes in ``proof``, from the leaf's level up and left to right."""
    return joint_digest(F.flatten(F.transform(proof, lambda level: level.others)))


def levels(leaves: list[str], width: int) -> list[list[str]]:
    """The nodes of the subtree that has room for ``width`` leaves and holds these, leaves first."""
    nodes = [leaves]
    while width > 1:
        below = nodes[-1]
        nodes.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        width = -(-width // FANOUT)
    return nodes


@F.arrow_udf(T.StringType())
def block_root(leaves: pa.Array, width: pa.Array) -> pa.Array:
    return pa.array([levels(own, n)[-1][0] for own, n in zip(leaves.to_pylist(), width.to_pylist())], pa.string())


@F.arrow_udf(T.ArrayType(PROOF))
def block_proofs(leaves: pa.Array, width: pa.Array) -> pa.Array:
    """For each leaf of a block its proof up to the block's root."""
    level = pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))])

    def proofs(own: list[str], n: int) -> list[list[dict]]:
        nodes = levels(own, n)[:-1]
        above: list[list[dict]] = [[]]
        for below in reversed(nodes):
            runs = [below[i - i % FANOUT:i - i % FANOUT + FANOUT] for i in range(len(below))]
            above = [[{"place": i % FANOUT, "others": run[:i % FANOUT] + run[i % FANOUT + 1:]}, *above[i // FANOUT]]
                     for i, run in enumerate(runs)]
        return above

    return pa.array([proofs(own, n) for own, n in zip(leaves.to_pylist(), width.to_pylist())], pa.list_(pa.list_(level)))


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` (``tree`` and others) with ``place``, from 0 in ``order`` within the tree, and the tree's ``size``.

    Rows are sorted in ranges. Only the rows of each tree in each range are counted, so a tree may
    hold any share of all rows.
    """
    lines = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.select("*", F.spark_partition_id().alias("range"), lines.alias("line")), "merkle/ranges")
    pieces = rows.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    pieces = pieces.select("tree", "range", F.expr("sum(rows) over (partition by tree order by range) - rows - first").alias("shift"),
                           F.expr("sum(rows) over (partition by tree)").alias("size"))
    return rows.join(pieces, ["tree", "range"]).withColumn("place", F.col("line") + F.col("shift")).drop("range", "line", "shift")


def exchanged(blocks: DataFrame, step: int) -> DataFrame:
    """``blocks`` after a round: roots and proofs of subtrees of ``step`` blocks become those of their parents.

    In a group, blocks with the same offset in each subtree meet. Where the last subtree has fewer
    blocks, these send copies of its root to the offsets that it lacks.
    """
    at = blocks.select("*", F.expr(f"block div {step}").alias("subtree"), (F.col("block") % step).alias("offset"))
    width = F.least(F.lit(step), F.col("blocks") - F.col("subtree") * step)
    offsets = F.when(F.col("subtree") % FANOUT > 0, F.sequence("offset", F.lit(step - 1).cast("long"), width)).otherwise(F.array("offset"))
    sent = at.select("*", F.explode_outer(offsets).alias("to"))
    own = F.when(F.col("to") == F.col("offset"), F.struct("block", "blocks", "proof"))
    node = F.struct((F.col("subtree") % FANOUT).cast("int").alias("place"), "root", own.alias("own"))
    met = sent.groupBy("tree", F.expr(f"subtree div {FANOUT}").alias("group"), "to").agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    each = met.select("tree", "nodes", F.explode_outer("nodes").alias("node")).where("node.own is not null")
    others = F.transform(F.filter("nodes", lambda n: n.place != F.col("node.place")), lambda n: n.root)
    level = F.struct(F.col("node.place").alias("place"), others.alias("others"))
    joins = F.col("node.own.blocks") > step
    return each.select(
        "tree", "node.own.block", "node.own.blocks",
        F.when(joins, joint_digest(F.col("nodes.root"))).otherwise(F.col("node.root")).alias("root"),
        F.when(joins, F.concat("node.own.proof", F.array(level))).otherwise(F.col("node.own.proof")).alias("proof"))


def planted(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes`` (``tree, hash, row``): blocks of rows, and each block's root and proof in its tree."""
    leaf = F.struct("place", "hash", "row")
    blocks = stored(placed(nodes, order).groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
                    .agg(F.first("size").alias("size"), F.first(F.least("size", F.lit(BLOCK))).alias("width"), F.sort_array(F.collect_list(leaf)).alias("leaves")), "merkle/blocks")
    roots = stored(blocks.select(
        "tree", "block", F.ceil(F.col("size") / BLOCK).alias("blocks"), block_root("leaves.hash", "width").alias("root"),
        F.array().cast(PROOF).alias("proof")), "merkle/roots")
    most, step = roots.agg(F.max("blocks")).first()[0] or 0, 1
    while step < most:
        roots, step = exchanged(roots, step), step * FANOUT
    return blocks, stored(roots.drop("blocks"), "merkle/proofs")


def with_proof_of_each(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows in ``blocks``, each with the columns of its block in ``roots`` and its whole ``proof``."""
    kept = [c for c in roots.columns if c not in ("tree", "block", "proof")]
    found = blocks.join(roots, ["tree", "block"]).withColumn("below", block_proofs("leaves.hash", "width"))
    each = found.select("proof", *kept, F.explode_outer(F.arrays_zip("leaves", "below")).alias("at"))
    return each.select("at.leaves.row", *kept, F.concat("at.below", "proof").alias("proof"))


def with_proofs(rows: DataFrame) -> DataFrame:
    """``rows`` (``source, doc_id, leaf`` and any others) with ``subroot``, ``root`` and the ``proof`` of each leaf.

    Leaves stand by source, null first, and doc_id, null first; rows that share both stand by leaf, and
    each has a leaf of its own. Columns of the three new names are replaced. No rows give no rows.
    """
    named = rows.drop("subroot", "root", "proof")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    nodes = named.select(source.alias("tree"), "doc_id", F.col("leaf").alias("hash"), F.struct(*named.columns).alias("row"))
    blocks, roots = planted(nodes, ["doc_id", "hash"])
    sources = roots.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("hash"),
                                              F.struct(F.col("tree").alias("name"), F.col("root").alias("subroot")).alias("row"))
    tops = with_proof_of_each(*planted(sources, ["name"])).select(
        F.col("row.name").alias("tree"), "row.subroot", "root", F.col("proof").alias("top"))
    whole = roots.drop("root").join(tops, "tree").withColumn("proof", F.concat("proof", "top")).drop("top")
    return with_proof_of_each(blocks, whole).select("row.*", "subroot", "root", "proof")
