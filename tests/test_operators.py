"""Changelog, window, scan and as-of operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from eventide.operators.changelog import latest_by_key
from eventide.operators.joins import asof_join
from eventide.operators.scans import running_count, running_max
from eventide.operators.windows import is_late, running_window_max, tumbling_max, with_stream_time, with_window
from eventide.plans import alerts as A

T0 = dt.datetime(2026, 3, 1)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_latest_by_key_tombstone_and_ties(spark):
    rows = [("a", 20, ts(1), 0, 1), ("a", None, ts(2), 0, 2), ("b", 20, ts(1), 0, 3), ("b", 35, ts(2), 0, 4),
            ("c", 5, ts(3), 1, 1), ("c", 6, ts(3), 0, 9), ("c", 6, ts(3), 0, 9)]
    df = spark.createDataFrame(rows, "key STRING, v INT, timestamp TIMESTAMP, partition INT, offset BIGINT")
    out = {r.key: r.v for r in latest_by_key(df, ["key"]).collect()}
    assert out == {"a": None, "b": 35, "c": 5}


def test_seeded_and_running_max(spark):
    df = spark.createDataFrame([("k", -5, ts(1), 0, 1), ("k", -2, ts(2), 0, 2), ("j", 20, ts(1), 0, 3),
                                ("j", 18, ts(2), 0, 4), ("j", 25, ts(3), 0, 5)],
                               "key STRING, t INT, timestamp TIMESTAMP, partition INT, offset BIGINT")
    w = with_window(df, "timestamp", "1 minute")
    seeded = {r.key: r.m for r in tumbling_max(w, ["key"], "t", out="m").collect()}
    unseeded = {r.key: r.m for r in tumbling_max(w, ["key"], "t", seed=None, out="m").collect()}
    assert seeded == {"k": 0, "j": 25} and unseeded == {"k": -2, "j": 25}
    running = running_window_max(w.filter("key = 'j'"), ["key"], "t", ["timestamp", "partition", "offset"])
    assert [r.running_max for r in running.orderBy("offset").collect()] == [20, 20, 25]


def test_window_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 59, 999000),), (dt.datetime(2026, 3, 1, 0, 1),)],
                               "timestamp TIMESTAMP")
    starts = [r.window_start for r in with_window(df, "timestamp", "1 minute").orderBy("timestamp").collect()]
    assert starts[0] != starts[1]


def test_running_scans_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for p in range(3):
        offsets = rng.sample(range(0, 5000), 400)
        rows += [(p, o, rng.randint(-100, 10_000)) for o in offsets]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, v BIGINT")
    got = {(r.partition, r.offset): (r.m, r.n) for r in
           running_count(running_max(df, ["partition"], "offset", "v", "m", block_size=97),
                         ["partition"], "offset", "n", block_size=53).collect()}
    for p in range(3):
        mine = sorted((o, v) for q, o, v in rows if q == p)
        best = None
        for i, (o, v) in enumerate(mine):
            best = v if best is None else max(best, v)
            assert got[(p, o)] == (best, i)


def test_late_rule_uses_partition_stream_time(spark):
    rows = [(0, 1, ts(0)), (0, 2, ts(86400 * 2)), (0, 3, ts(60)), (0, 4, ts(86400 * 2 - 3600)),
            (1, 1, ts(30))]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP")
    timed = with_stream_time(with_window(df, "timestamp", "1 minute")).withColumn("late", is_late())
    late = {(r.partition, r.offset) for r in timed.filter("late").collect()}
    assert late == {(0, 3)}


def _changes(spark, rows):
    return spark.createDataFrame(rows, "key STRING, timestamp TIMESTAMP, partition INT, offset BIGINT, "
                                       "deleted BOOLEAN, temperature_threshold INT")


def test_asof_history(spark):
    changes = _changes(spark, [("1", ts(10), 0, 1, False, 35), ("1", ts(20), 0, 2, False, 39),
                               ("1", ts(30), 0, 3, True, None)])
    readings = spark.createDataFrame([("1", 0, o, ts(t), 1, 40, "t") for o, t in [(1, 5), (2, 10), (3, 25), (4, 35)]],
                                     "key STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, id INT, "
                                     "temperature INT, topic STRING")
    for bucket in (3600, 7):
        with_state = asof_join(readings, changes, "key", ["deleted", "temperature_threshold"], bucket_seconds=bucket)
        alerts = {r.offset: r.alert_level for r in A.alerts_asof(with_state).collect()}
        assert alerts == {2: "HIGH", 3: "WARNING"}


def test_asof_matches_brute_force(spark):
    rng = random.Random(5)
    change_rows, reading_rows = [], []
    for k in ["1", "2", "7"]:
        for i in range(rng.randint(0, 12)):
            change_rows.append((k, ts(rng.randint(0, 400)), rng.randint(0, 2), 100 + i, rng.random() < 0.2,
                                rng.randint(35, 39)))
        for i in range(60 if k == "7" else 15):
            reading_rows.append((k, rng.randint(0, 2), 1000 * int(k) + i, ts(rng.randint(0, 400)), 1,
                                 rng.randint(30, 45), "t"))
    changes = _changes(spark, change_rows)
    readings = spark.createDataFrame(reading_rows, "key STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                                                   "id INT, temperature INT, topic STRING")
    got = {(r.partition, r.offset): (None if r.state is None else tuple(r.state))
           for r in asof_join(readings, changes, "key", ["deleted", "temperature_threshold"],
                              bucket_seconds=37).collect()}
    for key, p, o, t, _, _, _ in reading_rows:
        before = [c for c in change_rows if c[0] == key and c[1] <= t]
        want = None
        if before:
            c = max(before, key=lambda c: (c[1], c[2], c[3]))
            want = (c[4], c[5])
        assert got[(p, o)] == want


def test_utc_wall_millis(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 1, 2, 3, 456789),)], "timestamp TIMESTAMP")
    assert str(df.select(A.utc_wall_millis().alias("w")).first().w) == "2026-03-01 01:02:03.456000"
