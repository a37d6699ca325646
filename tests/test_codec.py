"""Avro framing and key hashing against independent plain-Python implementations."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
from pyspark.sql import functions as F

from eventide.functions.avro import decode_values, encode_framed
from eventide.functions.keyhash import key_partition, murmur2, murmur2_of
from eventide.operators.contracts import decode_framed
from eventide.sources.registry import RecordSchema, parse_record

V1 = ('{"type": "record", "name": "T", "fields": [{"name": "id", "type": "int"}, '
      '{"name": "temperature", "type": "int"}]}')
V2 = ('{"type": "record", "name": "T", "fields": [{"name": "id", "type": "int"}, '
      '{"name": "temperature", "type": "int"}, {"name": "humidity", "type": ["null", "int"], "default": null}]}')
V3 = ('{"type": "record", "name": "T", "fields": [{"name": "id", "type": "int"}, '
      '{"name": "temperature", "type": "int"}, {"name": "humidity", "type": ["null", "int"], "default": null}, '
      '{"name": "read_at", "type": ["null", {"type": "long", "logicalType": "local-timestamp-millis"}], '
      '"default": null}]}')
ALERT = ('{"type": "record", "name": "A", "fields": [{"name": "id", "type": "int"}, '
         '{"name": "level", "type": "string"}, {"name": "at", "type": {"type": "long", '
         '"logicalType": "local-timestamp-millis"}}]}')


def schema(sid, version, text):
    name, fields = parse_record(text)
    return RecordSchema(sid, "s", version, name, fields)


VERSIONS = [schema(1001, 1, V1), schema(1002, 2, V2), schema(1003, 3, V3)]


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def frame(sid: int, body: bytes) -> bytes:
    return b"\x00" + struct.pack(">I", sid) + body


def murmur2_py(data: bytes) -> int:
    m, r = 0x5BD1E995, 24
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = (h * m) & 0xFFFFFFFF
        h ^= k
    rest = len(data) % 4
    base = len(data) - rest
    if rest == 3:
        h ^= data[base + 2] << 16
    if rest >= 2:
        h ^= data[base + 1] << 8
    if rest >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value BINARY")
    rows = decode_framed(df, VERSIONS).orderBy("i").collect()
    return rows


def test_known_bodies(spark):
    values = [frame(1001, bytes.fromhex("021e")), frame(1001, bytes.fromhex("142e")),
              frame(1002, bytes.fromhex("142e00")), frame(1002, bytes.fromhex("0628029e01")),
              frame(1003, bytes.fromhex("0628029e010280d08fa59863"))]
    rows = decode(spark, values)
    assert [(r.id, r.temperature, r.humidity) for r in rows] == [
        (1, 15, None), (10, 23, None), (10, 23, None), (3, 20, 79), (3, 20, 79)]
    assert str(rows[4].read_at) == "2024-01-01 00:00:00"
    assert [r.version for r in rows] == [1, 1, 2, 2, 3]
    assert {r.status for r in rows} == {"reading"}


def test_bad_input(spark):
    values = [b"\x01" + frame(1001, b"\x02\x1e")[1:], frame(9999, b"\x02\x1e"),
              frame(1002, bytes.fromhex("0628")), None, b"\x00\x00", frame(1001, b"\x02\x1e\x00")]
    rows = decode(spark, values)
    assert [r.status for r in rows] == ["bad_frame", "unknown_schema", "bad_body", "tombstone",
                                        "bad_frame", "bad_body"]
    assert rows[0].schema_id is None and rows[1].schema_id == 9999


def test_random_bodies_round_trip(spark):
    rng = random.Random(7)
    values, expected = [], []
    for _ in range(300):
        ident, temp = rng.randint(-2**31, 2**31 - 1), rng.choice([-5, 0, 127, 999, rng.randint(-10**6, 10**6)])
        hum = rng.choice([None, rng.randint(-2**31, 2**31 - 1)])
        body = zigzag_varint(ident) + zigzag_varint(temp)
        body += b"\x00" if hum is None else b"\x02" + zigzag_varint(hum)
        values.append(frame(1002, body))
        expected.append((ident, temp, hum))
    rows = decode(spark, values)
    assert [(r.id, r.temperature, r.humidity) for r in rows] == expected


def test_encode_matches_python(spark):
    alert = schema(1041, 1, ALERT)
    df = spark.createDataFrame([(5, "HIGH", "2026-03-01 00:00:01.250"), (-300, "WARNING ñ", "1969-12-31 23:59:59")],
                               "id INT, level STRING, at STRING").withColumn("at", F.to_timestamp_ntz("at"))
    got = [r.v for r in df.select(encode_framed(alert).alias("v")).collect()]
    want = []
    for ident, level, millis in [(5, "HIGH", 1772323201250), (-300, "WARNING ñ", -1000)]:
        text = level.encode("utf-8")
        want.append(frame(1041, zigzag_varint(ident) + zigzag_varint(len(text)) + text + zigzag_varint(millis)))
    assert [bytes(g) for g in got] == want


def test_murmur2_known_and_random(spark):
    rng = random.Random(3)
    keys = [b"21", b"foobar", b"abc", b"", b"1"] + [bytes(rng.randrange(256) for _ in range(rng.randrange(12)))
                                                   for _ in range(200)]
    df = spark.createDataFrame([(k,) for k in keys], "key BINARY")
    rows = df.select("key", murmur2("key").alias("h"), key_partition(murmur2("key"), 3).alias("p")).collect()
    got = {bytes(r.key): (r.h, r.p) for r in rows}
    assert got[b"21"][0] == -973932308 and got[b"foobar"][0] == -790332482
    assert got[b"abc"][0] == 479470107 and got[b""][0] == 275646681 and got[b"1"][0] == -1993445489
    for k in keys:
        assert got[k][0] == murmur2_py(k)
        assert got[k][1] == (murmur2_py(k) & 0x7FFFFFFF) % 3
    parts = spark.createDataFrame([(str(i).encode(),) for i in range(1, 11)], "key BINARY")
    placed = {bytes(r.key).decode(): r.p for r in parts.select("key", key_partition(murmur2("key"), 3).alias("p")).collect()}
    assert [placed[str(i)] for i in range(1, 11)] == [0, 2, 2, 1, 0, 1, 0, 0, 2, 1]


def test_decodes_parts_of_a_batch():
    cut = frame(1003, zigzag_varint(5) + b"\x80")
    values = [frame(1001, b"\x02\x04"), None, frame(1002, zigzag_varint(-3) + zigzag_varint(1 << 30) + b"\x00"), cut,
              frame(1003, b"\x02\x04\x00\x02" + zigzag_varint(-(1 << 63))), frame(7, b""), b"", frame(1001, b"\x02")]
    rows = decode_values(pa.array(values, pa.binary()), VERSIONS).to_pylist()
    assert [r["match"] for r in rows] == [True, False, True, False, True, False, False, False]
    assert rows[2] == {"schema_id": 1002, "match": True, "field_id": -3, "field_temperature": 1 << 30,
                       "field_humidity": None, "field_read_at": None}
    assert rows[4]["field_read_at"] == -(1 << 63)
    for a in range(len(values)):
        assert decode_values(pa.array(values, pa.binary())[a:a + 2], VERSIONS).to_pylist() == rows[a:a + 2]
    assert decode_values(pa.array([None, None], pa.binary()), VERSIONS).field("schema_id").null_count == 2
    assert len(decode_values(pa.array([], pa.binary()), VERSIONS)) == 0


def test_hashes_keys_of_all_lengths_together():
    keys = [bytes(range(200, 200 + n)) for n in (3, 0, 17, 4, 1, 8, 2, 5, 16)]
    assert murmur2_of(keys).tolist() == [murmur2_py(k) for k in keys]
    assert murmur2_of([]).tolist() == []
