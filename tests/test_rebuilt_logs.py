"""Rewritten logs, rebuilt topics and fleet reports over the odd tables, compared with plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventide.functions.keyhash import key_partition, murmur2
from eventide.plans import alerts, devices, fleet, generate, log, rebuild, telemetry, windows
from eventide.sources.tables import BINARY_LOG_SCHEMA
from eventide.streaming import queries


def test_larger_number_of_partitions(spark, odd, tmp_path):
    records = {(r.partition, r.offset): r for r in log.telemetry_log(spark, odd).collect()}
    places = {r.key: r.p for r in spark.createDataFrame([(r.key,) for r in records.values()], "key binary")
              .select("key", key_partition(murmur2("key"), 6).alias("p")).collect()}
    want = defaultdict(list)
    for (partition, offset), r in sorted(records.items(), key=lambda i: (i[1].timestamp, i[0])):
        want[partition % 6 if r.key is None else places[r.key]].append((partition, offset, r.key))
    moved = log.telemetry_repartition(spark, odd).collect()
    assert len(moved) == len(records)
    for r in moved:
        assert want[r.new_partition][r.new_offset] == (r.partition, r.offset, r.key)


def test_rebuilt_topics_hold_each_record_once(spark, odd, tmp_path, monkeypatch):
    root = str(tmp_path)
    first = Counter(map(tuple, rebuild.rebuild_derived_topics(spark, odd, root).collect()))
    monkeypatch.setattr(rebuild.alerts, "send_alerts", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # three of the topics are written by then
        rebuild.rebuild_derived_topics(spark, odd, root)
    monkeypatch.undo()
    assert Counter(map(tuple, rebuild.current_topics(spark, root).select("topic", "key", "value").collect())) == first
    assert Counter(map(tuple, rebuild.rebuild_derived_topics(spark, odd, root).collect())) == first
    values = {(r.partition, r.offset): (r.key, r.value) for r in log.telemetry_log(spark, odd).collect()}
    want = Counter()
    for topic, job in ((telemetry.HOT_TOPIC, telemetry.hot_readings), (telemetry.COOL_TOPIC, telemetry.cool_updates)):
        want.update((topic, *values[r.partition, r.offset]) for r in job(spark, odd).collect())
    want.update((windows.MAX_TOPIC, r.key.encode(), str(r.max_temperature).encode()) for r in windows.window_max(spark, odd).collect())
    assert sum(n for (topic, *_), n in first.items() if topic == alerts.ALERT_TOPIC) == alerts.threshold_alerts_asof(spark, odd).count()
    assert Counter({k: n for k, n in first.items() if k[0] != alerts.ALERT_TOPIC}) == want


def test_outages(spark, odd):
    times = defaultdict(set)
    for r in telemetry.keyed_readings(spark, odd).collect():
        times[r.key].add(r.timestamp)
    end, day, want = max(max(t) for t in times.values()), dt.timedelta(days=1), set()
    for key, moments in times.items():
        moments = sorted(moments)
        for a, b in zip(moments, [*moments[1:], None]):
            if (b or end) - a >= day:
                want.add((key, a, b, int(((b or end) - a).total_seconds())))
    got = fleet.device_outages(spark, odd).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_fleet_status(spark, odd):
    snapshot = {r.key: r for r in devices.device_snapshot(spark, odd).collect()}
    readings = defaultdict(list)
    for r in telemetry.keyed_readings(spark, odd).collect():
        readings[r.key].append((r.timestamp, r.partition, r.offset, r.temperature))
    count = lambda df: Counter(r.key for r in df.collect())
    raised, lost = count(alerts.threshold_alerts_asof(spark, odd)), count(alerts.missing_device_readings(spark, odd))
    got = {r.key: tuple(r)[1:] for r in fleet.device_fleet_status(spark, odd).collect()}
    assert set(got) == set(snapshot) | set(readings)
    for key, row in got.items():
        device, last = snapshot.get(key), max(readings[key], default=(None, 0, 0, None))
        assert row == (device is not None, device and device.model, device and device.temperature_threshold,
                       len(readings[key]), last[0], last[3], raised[key], lost[key])


@pytest.mark.parametrize("job,topic", [(generate.generate_telemetry, generate.TELEMETRY_TOPIC), (generate.generate_sales, "_transactions"),
                                       (generate.generate_users, "users"), (generate.generate_devices, "devices")])
def test_generated_rows_go_to_their_log(spark, small, tmp_path, job, topic):
    for _ in range(2):
        rows = job(spark, small, n=250, logs=str(tmp_path))
    held = spark.read.parquet(f"{tmp_path}/{topic}")
    assert held.select("topic", "partition").distinct().collect() == [(topic, 0)]
    keys = [r.key for r in held.orderBy("offset").collect()]
    if topic == "devices":  # one row of each id a run
        assert Counter(keys) == {str(i): 2 for i in range(1, 101)}
        return
    assert [r.offset for r in held.orderBy("offset").select("offset").collect()] == list(range(500))
    text = [k.decode() if isinstance(k, (bytes, bytearray)) else k for k in keys]
    assert text == 2 * [r.key for r in rows.orderBy("row_id").collect()]
    if topic == generate.TELEMETRY_TOPIC:
        decoded = telemetry.decode_records(held, telemetry.telemetry_versions(spark, small)).filter("offset < 250")
        assert ([(r.id, r.temperature) for r in decoded.orderBy("offset").collect()]
                == [(r.id, r.temperature) for r in rows.orderBy("row_id").collect()])


def test_paced_generator_goes_on_after_a_stop(spark, small, tmp_path):
    folder = str(tmp_path)
    query = queries.start_generator(spark, small, folder, 2500, 500)
    while not query.lastProgress:
        query.awaitTermination(0.2)
    query.stop()
    before = spark.read.parquet(f"{folder}/rows").count()
    assert 0 < before < 2500
    got = queries.generate_telemetry_stream(spark, small, 2500, 500, folder)
    want = generate.generate_telemetry(spark, small, n=2500)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    held = spark.read.schema(BINARY_LOG_SCHEMA).parquet(f"{folder}/log")
    assert sorted(r.offset for r in held.collect()) == list(range(2500))
