from __future__ import annotations

import hashlib
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest as M


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, level by level."""
    proofs = [[] for _ in leaves]
    owners = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i in range(len(leaves)):
            if (i ^ 1) < len(leaves):
                for leaf in owners[i]:
                    proofs[leaf].append(leaves[i ^ 1])
        leaves = [digest("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
        owners = [sum(owners[i:i + 2], []) for i in range(0, len(owners), 2)]
    return leaves[0], proofs


def plain_manifest(rows):
    """Per row: leaf, subroot, root, digest of the proof."""
    groups = defaultdict(list)
    for i, row in enumerate(rows):
        field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        groups[row[1]].append((row[0] is not None, row[0] or 0, digest("".join(map(field, row))), i))
    order = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = [plain_tree([leaf[2] for leaf in sorted(groups[g])]) for g in order]
    root, above = plain_tree([t[0] for t in trees])
    found = {}
    for g, (subroot, proofs), up in zip(order, trees, above):
        for (_, _, leaf, i), proof in zip(sorted(groups[g]), proofs):
            found[i] = (leaf, subroot, root, digest("".join(proof + up)))
    return found


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 13])
def test_each_node_has_one_place(levels):
    places = M.addresses(levels)
    assert [len(p) for p in places] == [1 << k for k in range(levels)]
    assert sorted(x for p in places for x in p.tolist()) == list(range((1 << levels) - 1))


def check(spark, rows):
    df = spark.createDataFrame([(*r, i, "kept") for i, r in enumerate(rows)],
                               "id long, lang string, text string, n int, root string")
    leaf = M.record_digest("id", "lang", "text")
    changed = M.record_digest(F.col("id") + 1, "lang", "text")
    proven = M.manifest(df.withColumn("leaf", leaf).withColumn("changed", changed), "leaf", "lang", ["id"],
                        tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")) + "/run")
    got = proven.select("n", "leaf", "subroot", "root", M.proof_digest(F.col("proof")),
                        M.folded(F.col("leaf"), F.col("proof")) == F.col("root"),
                        F.col("id").isNull() | (M.folded(F.col("changed"), F.col("proof")) != F.col("root"))).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:5]) for r in got} == (plain_manifest(rows) if rows else {})
    assert all(r[5] and r[6] for r in got)


def test_small_trees_with_odd_rows(spark):
    check(spark, [(5, "en", "a"), (3, "en", "é\n"), (9, None, None), (None, None, ""), (4, "", "x" * 100_000),
                  (1, "é", "b"), (1, "é", "b"), (1, "é", "c"), (-7, "z", "d"), (2, "en", None)])


def test_one_row_and_none(spark):
    check(spark, [(1, None, "alone")])
    check(spark, [])


def test_tree_of_several_rounds(spark):
    check(spark, [(i * 37 % 9001, "en" if i % 10 else "fr", str(i)) for i in range(9001)])
