"""Incidents, threshold proposals and firmware effects, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from eventide.plans import alerts, calibration, devices, telemetry

T0 = dt.datetime(2026, 3, 1)


def place(row) -> tuple:
    return row.timestamp, row.partition, row.offset


def by_key(rows) -> dict:
    out = defaultdict(list)
    for row in sorted(rows, key=place):
        out[row.key].append(row)
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def logs(request, spark, data_root):
    """The folder, its keyed readings, and its applicable device changes, by key and in order."""
    folder = str(data_root / request.param)
    readings = by_key(telemetry.keyed_readings(spark, folder).select("key", *calibration.PLACE, "temperature").collect())
    parsed = devices.device_changes_parsed(spark, folder).dropDuplicates(["topic", "partition", "offset"])
    return folder, readings, by_key(devices.applicable_changes(parsed).collect())


def state_at(changes: list, reading) -> int | None:
    """Index of the change in force, None without a live device."""
    known = [i for i, c in enumerate(changes) if c.timestamp <= reading.timestamp]
    return known[-1] if known and changes[known[-1]].status == devices.VALID else None


def test_incidents(spark, logs):
    folder, readings, changes = logs
    expected = []
    for key, rows in readings.items():
        run = None
        for r in rows:
            if (at := state_at(changes[key], r)) is None:
                continue
            excess = r.temperature - changes[key][at].temperature_threshold
            if excess > 0:
                run = run or [key, r.partition, r.offset, r.timestamp, None, None, 0, 0]
                run[4], run[6], run[7] = r.timestamp, run[6] + 1, max(run[7], excess)
            elif run:
                run[5] = r.timestamp
                expected.append(run)
                run = None
        if run:
            expected.append(run)
    expected = [(*e, "HIGH" if e[7] >= 5 else "WARNING") for e in expected]
    got = calibration.alert_incidents(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1:3]) == sorted(expected, key=lambda r: r[1:3])
    assert sum(r.alerts for r in got) == alerts.history_alerts(spark, folder).count() > 0


def test_firmware_effect(spark, logs):
    folder, readings, changes = logs
    expected = defaultdict(lambda: [0, [], []])
    for key, rows in changes.items():
        periods, period_of = [], []
        for i, c in enumerate(rows):
            if not (i and c.status == rows[i - 1].status == devices.VALID and c.firmware == rows[i - 1].firmware):
                periods.append((c.status, c.firmware, []))
            period_of.append(periods[-1])
        for r in readings.get(key, ()):
            if (at := state_at(rows, r)) is not None:
                period_of[at][2].append((r.temperature, r.temperature > rows[at].temperature_threshold))
        for old, new in zip(periods, periods[1:]):
            if old[0] == new[0] == devices.VALID:
                entry = expected[old[1], new[1]]
                entry[0] += 1
                entry[1] += old[2]
                entry[2] += new[2]
    side = lambda found: (len(found), sum(hot for _, hot in found), pytest.approx(sum(t for t, _ in found) / len(found)) if found else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in calibration.firmware_update_effect(spark, folder).collect()}
    assert got == {k: (n, *side(before), *side(after)) for k, (n, before, after) in expected.items()}
    assert got


def test_proposals(spark, logs):
    folder, readings, _ = logs
    snapshot = {r.key: r.temperature_threshold for r in devices.device_snapshot(spark, folder).collect()}
    expected = {}
    for key in snapshot.keys() & readings.keys():
        found = sorted(r.temperature for r in readings[key])
        above = lambda limit: sum(t > limit for t in found)
        best = next(t for t in found if 100 * above(t) <= len(found))
        expected[key] = (snapshot[key], len(found), above(snapshot[key]), best, above(best))
    got = {r.key: tuple(r)[1:] for r in calibration.threshold_proposals(spark, folder).collect()}
    assert got == expected and got


def test_shares_of_exactly_the_limit(spark):
    rows = [("a", t) for t in range(200)] + [("b", -5)] * 3 + [("c", 1)]
    readings = spark.createDataFrame(rows, "key string, temperature int")
    snapshot = spark.createDataFrame([("a", 150), ("b", None), ("d", 1)], "key string, temperature_threshold int")
    got = {tuple(r) for r in calibration.proposals_of(readings, snapshot).collect()}
    assert got == {("a", 150, 200, 49, 197, 2), ("b", None, 3, 0, -5, 0)}


def test_firmware_periods(spark, tmp_path):
    # made-up changes: a repeated version, an unknown one, a deletion, and a registration anew
    steps = ["1.0", "1.0", None, None, "2.0", "deleted", "3.0", "3.0"]
    rows = [("t", "k", 0, i, T0 + dt.timedelta(hours=i // 2), "tombstone" if f == "deleted" else "valid",
             None if f == "deleted" else f, 30) for i, f in enumerate(steps)]
    parsed = spark.createDataFrame(rows, "topic string, key string, partition int, offset long, timestamp timestamp, status string, "
                                         "firmware string, temperature_threshold int")
    got = calibration.firmware_periods(parsed, str(tmp_path / "run")).orderBy("offset").collect()
    assert [r.period for r in got] == [1, 1, 2, 2, 3, 4, 5, 5]
    assert [(r.offset, r.updated_from.firmware) for r in got if r.updated_from] == [(2, "1.0"), (4, None)]
