"""Small jobs over rows made up for the test, with their exact results."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.functions.headers import append_header, last_header_text
from eventide.plans import alerts, console, generate, log, registry, sales, telemetry
from eventide.sources.registry import subject_versions
from eventide.sources.tables import SCHEMAS, read_table, table_path
from eventide.streaming import queries

T0 = dt.datetime(2026, 3, 1)


def rule(spark, *parts, kind: str = "string", n: int = 600) -> list:
    column = generate.rule_column(parts, 42, "field", F.col("id"), kind)
    return [r.v for r in spark.range(n).select("id", column.alias("v")).orderBy("id").collect()]


def test_generation_rules(spark):
    assert rule(spark, "sequence", 5, 2, 10, kind="int", n=7) == [5, 7, 9, 5, 7, 9, 5]
    assert set(rule(spark, "range", 10, 14, kind="int")) == {10, 11, 12, 13}
    prices = rule(spark, "range", 1.0, 1.05, kind="float")
    assert {round(p, 2) for p in prices} == {1.0, 1.01, 1.02, 1.03, 1.04}
    assert set(rule(spark, "options", ["a", "b", "c"])) == {"a", "b", "c"}
    texts = rule(spark, "pattern", "SN[A-C1]{3}-x[9]")
    assert all(re.fullmatch("SN[A-C1]{3}-x9", t) for t in texts) and len(set(texts)) == 64
    assert rule(spark, "pattern", "SN[A-C1]{3}-x[9]") == texts


def test_records_are_dealt_in_turn(spark):
    at = lambda p, o: (b"k", b"v", "t", p, o, T0, 0, None)
    rows = [at(1, 7), at(0, 4), at(0, 4), at(0, 2), at(1, 1), at(3, 0)]
    got = log.round_robin_of(spark.createDataFrame(rows, SCHEMAS["telemetry_records"])).orderBy("seq").collect()
    assert [(r.partition, r.offset, r.seq, r.placed_partition) for r in got] == [
        (0, 2, 0, 0), (0, 4, 1, 1), (1, 1, 2, 2), (1, 7, 3, 0), (3, 0, 4, 1)]


def test_client_headers(spark):
    pair = lambda k, v: (k, v)
    rows = [(0, [pair("client", b"a"), pair("x", b"y"), pair("client", b"b")]), (1, []), (2, None)]
    df = spark.createDataFrame(rows, "n int, headers array<struct<key string, value binary>>")
    got = df.select("n", last_header_text("client").alias("last"), append_header("client", "new").alias("all")).orderBy("n").collect()
    assert [r.last for r in got] == ["b", None, None]
    assert [[(h.key, bytes(h.value)) for h in r["all"]] for r in got] == [
        [("client", b"a"), ("x", b"y"), ("client", b"b"), ("client", b"new")], [("client", b"new")], [("client", b"new")]]


def test_sensor_bounds(spark):
    df = spark.createDataFrame([("7", 0, 1, T0, 41, 10), ("8", 0, 2, T0, 40, None), ("9", 0, 3, T0, 4, 20)],
                               "key string, partition int, offset long, timestamp timestamp, temperature int, humidity int")
    got = alerts.sensor_alerts_of(df, alerts.DEFAULT_SENSOR_RULES).orderBy("offset", "rule").collect()
    assert [(r.key, r.rule, r.value, r.bound) for r in got] == [
        ("7", "humidity_low", 10.0, 20.0), ("7", "temperature_high", 41.0, 40.0), ("9", "temperature_low", 4.0, 5.0)]
    assert json.loads(got[1].document) == {"key": "7", "rule": "temperature_high", "metric": "temperature", "value": 41.0,
                                           "bound": 40.0, "timestamp": "2026-03-01T00:00:00.000"}


def test_sensor_documents_are_written(spark, small, tmp_path):
    rows = alerts.sensor_alerts(spark, small, str(tmp_path)).collect()
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/documents").collect()) == sorted(r.document for r in rows)
    assert rows


def test_sales_by_hour(spark):
    sale = lambda category, minute, quantity, price: ("t", "p", category, quantity, Decimal(price), T0 + dt.timedelta(minutes=minute))
    df = spark.createDataFrame([sale("soil", 0, 2, "1.10"), sale("soil", 59, 1, "0.05"), sale("soil", 60, 3, "2.00"),
                                sale("seeds", 1, -1, "5.00")], "transaction_id string, product_id string, category string, "
                               "quantity int, price decimal(10,2), timestamp timestamp")
    got = sales.summary_of(df).orderBy("category", "window_start").collect()
    hour = dt.timedelta(hours=1)
    assert [tuple(r) for r in got] == [("seeds", T0, T0 + hour, 1, -1, Decimal("-5.00")), ("soil", T0, T0 + hour, 2, 3, Decimal("2.25")),
                                       ("soil", T0 + hour, T0 + 2 * hour, 1, 3, Decimal("6.00"))]


def test_candidate_schema_against_stored_versions(spark, small):
    versions = subject_versions(read_table(spark, small, "schema_versions"), telemetry.SUBJECT)
    stored = spark.createDataFrame([(versions[0].schema_id,)] * 3 + [(versions[1].schema_id,)], "schema_id long")
    got = registry.audit(spark, versions, stored, registry.CANDIDATE_SCHEMA).orderBy("version").collect()
    assert [(r.version, r.records, r.readable, r.reason) for r in got] == [
        (1, 3, False, "READER_FIELD_MISSING_DEFAULT_VALUE"), (2, 1, False, "TYPE_MISMATCH"), (3, 0, False, "TYPE_MISMATCH")]


@pytest.fixture(scope="module")
def few(spark, small, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("few"))
    read_table(spark, small, "schema_versions").write.parquet(table_path(folder, "schema_versions"))
    framed = b"\0" + (1001).to_bytes(4, "big") + bytes([14, 40])  # id 7, temperature 20
    rows = [(b"7", framed, "t", 0, 0, T0, 0, None), (None, None, "t", 0, 1, T0, 0, None)]
    spark.createDataFrame(rows, SCHEMAS["telemetry_records"]).write.parquet(table_path(folder, "telemetry_records"))
    lines = [(1, '8,{"id": 8, "temperature": 5}'), (2, "8")]
    spark.createDataFrame(lines, SCHEMAS["console_lines"]).write.parquet(table_path(folder, "console_lines"))
    return folder


def test_readings_of_all_producers(spark, few):
    assert sorted(map(tuple, console.telemetry_fan_in(spark, few).collect())) == [
        ("console", None, None, 1, "8", 8, 5, None, None), ("log", 0, 0, None, "7", 7, 20, None, None)]


def test_bounded_read_returns_and_prints_what_arrived(spark, few, capsys):
    got = queries.bounded_read(spark, few, 15.0).collect()
    assert sorted(r.offset for r in got) == [0, 1]
    assert "partition 0: 2 records, offsets 0 to 1" in capsys.readouterr().out
