"""Merkle trees over a dataset, so that one row can be proven to belong to a known version of it.

Rows are leaves, in order; every two neighbours become the digest of their two digests, until one is
left. A tree is cut into aligned subtrees of ``HEIGHT`` levels. Each is one row of a table, built by one
task, and its root is a leaf of the next table, so any number of rows takes a few rounds.

Inside a subtree, nodes lie in van Emde Boas order: the upper half of the levels first, then each subtree
below it, all laid out the same way. A path from leaf to root then touches few distant places, whatever
the sizes of cache lines and pages. Both building and looking up siblings use :func:`addresses`.

A row's proof lists, from the leaf up, the digest next to it: ``<`` and the digest if it stands on the
left, ``>`` if on the right, and an empty string where a node has no neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.numbering import numbered
from eventide.session import stored

HEIGHT = 12
SUBTREE = "tree string, block long, size long, root string, nodes binary"
PROOF = "array<string>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of the values: each ``-`` if null, else its UTF-8 length, a colon and its text."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.when(text.isNull(), F.lit("-"))
                     .otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Per level, from the root down, where a complete tree's nodes lie in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, "i8"),)
    top, bottom = addresses(levels // 2), addresses(levels - levels // 2)
    count = 1 << len(top)
    starts = count - 1 + np.arange(count) * ((1 << len(bottom)) - 1)
    return top + tuple((starts[:, None] + part[None, :]).ravel() for part in bottom)


def height_of(size: int) -> int:
    """Levels above the leaves of a subtree in a tree with ``size`` nodes on the leaves' level."""
    return min(HEIGHT, (size - 1).bit_length())


def subtree(leaves: Sequence[str], height: int) -> bytes:
    """Digests of all nodes above and at ``leaves``; places without a node hold zeros."""
    places = addresses(height + 1)
    nodes = np.zeros(((2 << height) - 1, 32), "u1")
    row = list(leaves)
    for level in range(height, -1, -1):
        nodes[places[level][:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), "u1").reshape(-1, 32)
        row = [hashlib.sha256("".join(row[i:i + 2]).encode()).hexdigest() for i in range(0, len(row), 2)]
    return nodes.tobytes()


def siblings(nodes: bytes, height: int, leaves: int) -> list[list[str]]:
    """The proof inside the subtree for each of its first ``leaves`` leaves."""
    places = addresses(height + 1)
    at = np.arange(leaves)
    steps = []
    for level in range(height, 0, -1):
        count, other = int(at[-1]) + 1, at ^ 1
        sides = np.where(other < at, "<", ">")
        steps.append(["" if o >= count else s + nodes[32 * p:32 * p + 32].hex() for o, s, p in
                      zip(other.tolist(), sides.tolist(), places[level][other].tolist())])
        at = at >> 1
    return [list(proof) for proof in zip(*steps)] if steps else [[] for _ in range(leaves)]


def _build(key, rows):
    rows = rows.sort_by("position")
    size = rows.column("size")[0].as_py()
    nodes = subtree(rows.column("digest").to_pylist(), height_of(size))
    return pa.table({"tree": [key[0].as_py()], "block": pa.array([key[1].as_py()], pa.int64()),
                     "size": pa.array([size], pa.int64()), "root": [nodes[:32].hex()],
                     "nodes": pa.array([nodes], pa.binary())})


class Forest:
    """Trees over ``leaves`` (tree, position, size, digest), stored in the new folder ``folder``.

    ``position`` counts a tree's leaves from 0, ``size`` is their number. Subtrees of one round are a table.
    """

    def __init__(self, leaves: DataFrame, folder: str):
        self.leaves = leaves
        self.rounds: list[DataFrame] = []
        nodes = leaves.select("tree", "position", "size", "digest")
        largest = leaves.agg(F.max("size")).first()[0] or 0
        roots = nodes
        while largest > 1:
            blocks = (nodes.filter("size > 1").withColumn("block", F.shiftright("position", HEIGHT))
                      .groupBy("tree", "block").applyInArrow(_build, SUBTREE))
            self.rounds.append(stored(blocks, f"{folder}/round_{len(self.rounds)}"))
            nodes = self.rounds[-1].select("tree", F.col("block").alias("position"),
                                           self._above().alias("size"), F.col("root").alias("digest"))
            roots = roots.unionByName(nodes)
            largest = -(-largest >> HEIGHT)
        self.roots = roots.filter("size = 1").select("tree", F.col("digest").alias("root"))

    @staticmethod
    def _above() -> Column:
        return F.shiftright(F.col("size") + F.lit((1 << HEIGHT) - 1), HEIGHT)

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with ``proof``: their siblings up to the root, then the tree's ``proof`` in ``above``."""
        over = None
        for blocks in reversed(self.rounds):
            topmost = blocks.filter(self._above() == 1).join(above, "tree")
            below = topmost if over is None else topmost.unionByName(blocks.join(over, ["tree", "block"]))
            over = below.mapInArrow(_children, f"tree string, block long, proof {PROOF}")
        single = self.leaves.filter("size = 1").join(above, "tree")
        if over is None:
            return single
        first = below.select("tree", "block", "size", "nodes", "proof")
        columns = [*self.leaves.columns, "proof"]
        grown = self.leaves.filter("size > 1").withColumn("block", F.shiftright("position", HEIGHT))
        proven = (grown.groupBy("tree", "block").cogroup(first.groupBy("tree", "block"))
                  .applyInArrow(_prove, grown.withColumn("proof", F.lit(None).cast(PROOF)).schema))
        return proven.select(*columns).unionByName(single.select(*columns))


def _block_proofs(block: dict) -> list[list[str]]:
    leaves = min(block["size"] - (block["block"] << HEIGHT), 1 << HEIGHT)
    return [proof + block["proof"] for proof in siblings(block["nodes"], height_of(block["size"]), leaves)]


def _children(batches):
    for batch in batches:
        for block in batch.to_pylist():
            proofs = _block_proofs(block)
            first = block["block"] << HEIGHT
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([block["tree"]] * len(proofs), pa.string()),
                "block": pa.array(range(first, first + len(proofs)), pa.int64()),
                "proof": pa.array(proofs, pa.list_(pa.string()))})


def _prove(leaves, blocks):
    block = blocks.to_pylist()[0]
    proofs = _block_proofs(block)
    first = block["block"] << HEIGHT
    own = [proofs[p - first] for p in leaves.column("position").to_pylist()]
    return leaves.append_column("proof", pa.array(own, pa.list_(pa.string())))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with this proof."""
    def step(node: Column, other: Column) -> Column:
        digest = F.substr(other, F.lit(2))
        return F.sha2(F.when(F.startswith(other, F.lit("<")), F.concat(digest, node)).otherwise(F.concat(node, digest)),
                      256)
    return F.aggregate(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of the proof's digests, one after the other."""
    return F.sha2(F.array_join(F.transform(proof, lambda other: F.substr(other, F.lit(2))), ""), 256)


def manifest(rows: DataFrame, digest: str, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    Rows of one ``group`` form a tree in ``order``, and the groups' roots, ordered by group, form the tree
    above them. Nulls come first in both orders and are a group of their own. Rows equal in ``order`` are
    ordered by their digest; repeated rows are leaves each. Columns of the three new names are replaced, and
    a table without rows gives none. Everything is stored in the new folder ``folder``.
    """
    carried = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string"))).alias("tree"),
        F.col(digest).alias("digest"), F.struct(*[F.col(c) for c in carried]).alias("row"))
    ordered = numbered(leaves, ["tree"], [*[F.col(f"row.{c}") for c in order], "digest"], f"{folder}/leaves",
                       "position", "size")
    forest = Forest(ordered, f"{folder}/groups")
    tops = numbered(forest.roots, [], ["tree"], f"{folder}/roots", "position", "size")
    top = Forest(tops.select(F.lit("").alias("tree"), "position", "size", F.col("root").alias("digest"),
                             F.col("tree").alias("name")), f"{folder}/top")
    nothing = top.roots.select("tree", F.array().cast(PROOF).alias("proof"))
    above = top.proofs(nothing).join(top.roots, "tree")
    above = stored(above.select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root"),
                   f"{folder}/proofs")
    return (forest.proofs(above.select("tree", "proof")).join(above.drop("proof"), "tree")
            .select("row.*", "subroot", "root", "proof"))
