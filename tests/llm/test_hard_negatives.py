from __future__ import annotations

import itertools
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, every: int, positives: int = 5, negatives: int = 5) -> set[tuple]:
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, va, la in usable:
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in usable if i != a)
        for ps, p, _ in [s for s in scores if s[2] == la][:positives]:
            near = [s for s in scores if s[2] != la and 80 * -ps <= 100 * -s[0] <= 100 * -ps][:negatives]
            found |= {(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(near, 1)}
    return found


def check(spark, rows, every: int) -> int:
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")) + "/run"
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, folder).collect()
    want = plain(rows, every)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    return len(want)


def test_clustered_vectors_in_many_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 48))
    points = centres[rng.integers(0, 12, 5000)] + rng.normal(size=(5000, 48)) * 0.4
    points /= np.linalg.norm(points, axis=1)[:, None]
    assert check(spark, [(i, p.tolist(), i * 7 % 5, "kept") for i, p in enumerate(points)], 250) > 100


def test_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(3)], rng.choice([0, 1, 2, None]), None) for i in range(300)]
    rows += [(1000, None, 1, None), (1001, [1.0, None, 0.0], 1, None), (1002, [1.0, float("nan"), 0.0], 1, None),
             (1003, [float("inf"), 0.0, 0.0], 1, None), (1010, [1.0], 1, None), (1020, [], 2, None), (1030, [0.0] * 3, 9, None),
             (None, [1.0, 0.0, 0.0], 1, None)]
    assert check(spark, rows, 10) > 50


def test_no_rows(spark):
    assert check(spark, [], 10) == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2)])
def test_curve_goes_from_neighbour_to_neighbour(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = [k.tobytes() for k in H.hilbert_keys(points, bits)]
    assert len(set(keys)) == len(keys)
    path = points[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    rng = np.random.default_rng(3)
    block, anchors = rng.integers(-300, 300, (50, 8)), rng.integers(-300, 300, (20, 8))
    under, over = H.bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (under <= scores).all() and (scores <= over).all()
