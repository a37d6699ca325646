"""Numbers and sums along long orders, compared with plain Python."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from eventide.operators.numbering import numbered
from eventide.operators.scans import running_sum


def test_rows_are_numbered_within_their_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(50), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, t int, i int").repartition(7)
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")) + "/run"
    got = {r.i: (r.n, r.size) for r in numbered(df, ["g"], ["t", F.col("i").desc()], folder, "n", "size").collect()}
    for group in {r[0] for r in rows}:
        members = sorted((t, -i) for g, t, i in rows if g == group)
        assert [got[-i] for _, i in members] == [(n, len(members)) for n in range(len(members))]
    assert len(got) == len(rows)


def test_sums_before_each_row(spark):
    df = spark.createDataFrame([("a", i, i % 7) for i in range(1000)] + [("b", 3, 5)], "g string, i long, v long")
    got = {(r.g, r.i): r.s for r in running_sum(df, ["g"], "i", "v", "s", block_size=64).collect()}
    assert got == {**{("a", i): sum(k % 7 for k in range(i)) for i in range(1000)}, ("b", 3): 0}
