"""Jobs over a few readings and devices made up for the test: exact results, and what they write."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventide.plans import alerts, telemetry, windows
from eventide.sources.tables import SCHEMAS, read_table, table_path

T0 = dt.datetime(2026, 3, 1)
HEADERS = [("client", bytearray(b"java"))]


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def varint(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def framed(schema_id: int, *numbers: int) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + b"".join(map(varint, numbers))


V1, V2, V3 = 1001, 1002, 1003
READ_AT = 1772323200123
# partition, offset, key, seconds, value; a nullable field is its branch index and its number
RECORDS = [
    (0, 0, b"7", 10, framed(V1, 7, 41)), (0, 0, b"7", 10, framed(V1, 7, 41)), (0, 1, b"7", 70, framed(V2, 7, 36, 1, 50)),
    (1, 0, b"8", 20, framed(V3, 8, 29, 0, 1, READ_AT)), (1, 1, None, 30, framed(V1, 9, 30)), (1, 2, b"8", 40, None),
    (1, 3, b"9", 50, b"\1bad"), (1, 4, b"9", 60, framed(V1, 9, -3)),
]


def write_log(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, SCHEMAS["telemetry_records"]).write.parquet(table_path(folder, "telemetry_records"))


@pytest.fixture(scope="module")
def data(spark, small, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("made-up"))
    read_table(spark, small, "schema_versions").write.parquet(table_path(folder, "schema_versions"))
    write_log(spark, folder, [(k, v, "t", p, o, at(s), 0, HEADERS) for p, o, k, s, v in RECORDS])
    device = lambda threshold: json.dumps({"id": 7, "temperature_threshold": threshold})
    changes = [("7", device(35), "devices", 0, 0, at(-100)), ("7", device(38), "devices", 0, 1, at(65))]
    spark.createDataFrame(changes, SCHEMAS["device_changes"]).write.parquet(table_path(folder, "device_changes"))
    return folder


def topic(spark, topics, name: str) -> list[tuple]:
    rows = spark.read.schema(SCHEMAS["telemetry_records"]).parquet(f"{topics}/{name}").collect()
    assert {r.topic for r in rows} == {name}
    for p in {r.partition for r in rows}:
        assert sorted(r.offset for r in rows if r.partition == p) == list(range(sum(r.partition == p for r in rows)))
    return sorted(((r.key and bytes(r.key), bytes(r.value), r.timestamp) for r in rows), key=repr)


def test_forwarded_readings(spark, data, tmp_path):
    for job, name, want in ((telemetry.hot_readings, telemetry.HOT_TOPIC, [(0, 0, 41), (0, 1, 36), (1, 1, 30)]),
                            (telemetry.cool_updates, telemetry.COOL_TOPIC, [(1, 0, 29), (1, 4, -3)])):
        got = job(spark, data, str(tmp_path))
        assert sorted((r.partition, r.offset, r.temperature) for r in got.collect()) == want
        places = {w[:2] for w in want}
        assert topic(spark, tmp_path, name) == sorted({(k, v, at(s)) for p, o, k, s, v in RECORDS if (p, o) in places}, key=repr)


def test_a_second_run_appends_after_the_first(spark, data, tmp_path):
    for _ in range(2):
        telemetry.hot_readings(spark, data, str(tmp_path))
    assert len(topic(spark, tmp_path, telemetry.HOT_TOPIC)) == 6


def test_alerts_by_snapshot_and_by_history(spark, data, tmp_path):
    columns = ["partition", "offset", "temperature_threshold", "excess", "alert_level"]
    now = alerts.threshold_alerts(spark, data, f"{tmp_path}/now")
    then = alerts.threshold_alerts_asof(spark, data, f"{tmp_path}/then")
    assert [tuple(r) for r in now.select(columns).collect()] == [(0, 0, 38, 3, "WARNING")]
    assert [tuple(r) for r in then.select(columns).collect()] == [(0, 0, 35, 6, "HIGH")]
    encoded = alerts.alert_records_encode(spark, data).first()
    assert topic(spark, f"{tmp_path}/now", alerts.ALERT_TOPIC) == [(b"7", bytes(encoded.value), at(10))]
    assert len(topic(spark, f"{tmp_path}/then", alerts.ALERT_TOPIC)) == 1
    assert [tuple(r) for r in alerts.alert_rollup_hourly(spark, data).collect()] == [("7", T0, 1, 0, 1, 6)]
    assert json.loads(alerts.alert_documents(spark, data).first().document) == {
        "id": 7, "temperature": 41, "temperature_threshold": 38, "excess": 3, "alert_level": "WARNING",
        "alert_timestamp": "2026-03-01T00:00:10.000"}
    missing = alerts.missing_device_readings(spark, data).collect()
    assert sorted((r.key, r.offset, r.reason) for r in missing) == [("8", 0, "never_registered"), ("9", 4, "never_registered")]


def test_a_hot_device_is_joined_in_pieces(spark, data, monkeypatch):
    monkeypatch.setattr(alerts, "PIECE_OFFSETS", 1)
    assert [(r.offset, r.excess) for r in alerts.history_alerts(spark, data).collect()] == [(0, 6)]


def test_window_maxima(spark, data, tmp_path):
    got = windows.window_max(spark, data, str(tmp_path)).collect()
    want = [("7", 0, 41), ("7", 60, 36), ("8", 0, 29), ("9", 60, 0)]
    assert sorted((r.key, r.window_start, r.max_temperature) for r in got) == [(k, at(s), m) for k, s, m in want]
    assert topic(spark, tmp_path, windows.MAX_TOPIC) == sorted(((k.encode(), str(m).encode(), at(s)) for k, s, m in want), key=repr)


def test_json_lines(spark, data, tmp_path):
    got = {(r.partition, r.offset): json.loads(r.json) for r in telemetry.telemetry_json_lines(spark, data, str(tmp_path)).collect()}
    assert got == {(0, 0): {"id": 7, "temperature": 41}, (0, 1): {"id": 7, "temperature": 36, "humidity": 50},
                   (1, 0): {"id": 8, "temperature": 29, "read_at": "2026-03-01T00:00:00.123"},
                   (1, 1): {"id": 9, "temperature": 30}, (1, 4): {"id": 9, "temperature": -3}}
    assert sorted(map(repr, got.values())) == sorted(repr(json.loads(v)) for _, v, _ in topic(spark, tmp_path, telemetry.JSON_TOPIC))


def test_a_table_grows_with_the_schema(spark, data, tmp_path):
    read_at = dt.datetime(2026, 3, 1, 0, 0, 0, 123000)
    want = [(7, 36, 50, None), (7, 41, None, None), (8, 29, None, read_at), (9, -3, None, None), (9, 30, None, None)]
    table = telemetry.telemetry_table_load(spark, data)
    assert table.columns == ["id", "temperature", "humidity", "read_at"] and sorted(map(tuple, table.collect()), key=repr) == want
    versions, rows = telemetry.telemetry_versions(spark, data), telemetry.readings(spark, data)
    grown = [telemetry.load_readings(spark, rows, versions[n:n + 1], str(tmp_path)).columns for n in range(3)]
    assert grown == [table.columns[:2], table.columns[:3], table.columns]


def test_log_upgrade(spark, data, small, tmp_path):
    upgraded = telemetry.telemetry_log_upgrade(spark, data)
    got = {(r.partition, r.offset): r.value and bytes(r.value) for r in upgraded.collect()}
    assert got == {(0, 0): framed(V3, 7, 41, 0, 0), (0, 1): framed(V3, 7, 36, 1, 50, 0), (1, 0): framed(V3, 8, 29, 0, 1, READ_AT),
                   (1, 1): framed(V3, 9, 30, 0, 0), (1, 2): None, (1, 4): framed(V3, 9, -3, 0, 0)}
    again = str(tmp_path)
    upgraded.write.parquet(table_path(again, "telemetry_records"))
    read_table(spark, small, "schema_versions").write.parquet(table_path(again, "schema_versions"))
    same = lambda a, b: sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert same(telemetry.telemetry_log_upgrade(spark, again), upgraded)
    assert same(telemetry.telemetry_read_v3(spark, again), telemetry.telemetry_read_v3(spark, data))
