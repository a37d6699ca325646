"""Lines published under a new schema, and the gate's two outputs; lines are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventide.plans import console, publish, telemetry
from eventide.sources.registry import subject_versions
from eventide.sources.tables import BINARY_LOG_SCHEMA, SCHEMAS, read_table, table_path

LINES = {
    '7,{"id": 7, "temperature": 20, "note": "é"}': None,
    ' 8 ,{"id": 8, "temperature": -3, "humidity": 40, "read_at": "2026-03-01T00:00:00.123"}': None,
    '9,{"id": 1, "temperature": 2, "id": 9, "note": null}': None,
    '9,{"id": 1, "id": "9", "temperature": 2}': "wrong_type",
    '7;{"id": 7}': "no_key", "7,[1]": "not_json", '7,{"id": 7} {}': "not_json", '7,{"id": 7': "not_json",
    '7,{"id": 7, "temperature": null}': "missing_required", '7,{"id": 7, "note": 5}': "missing_required",
    '7,{"id": 7, "temperature": 2.5}': "wrong_type", '7,{"id": 7, "temperature": 2, "note": 5}': "wrong_type",
    '7,{"id": 7, "temperature": 2, "read_at": "yesterday", "x": 1}': "wrong_type",
    '7,{"id": 3000000000, "temperature": 2}': "wrong_type", '7,{"id": 7, "temperature": 2, "x": 1}': "unregistered_fields",
}


def folder_with_lines(spark, small, tmp_path) -> str:
    data = str(tmp_path / "data")
    read_table(spark, small, "schema_versions").write.parquet(table_path(data, "schema_versions"))
    spark.createDataFrame(list(enumerate(LINES)), SCHEMAS["console_lines"]).write.parquet(table_path(data, "console_lines"))
    return data


def test_compatible_schema_is_registered_and_used(spark, small, tmp_path):
    data, topics = folder_with_lines(spark, small, tmp_path), str(tmp_path / "topics")
    got = publish.publish_new_version(spark, data, topics=topics).orderBy("line_no").collect()
    assert [r.reason for r in got] == list(LINES.values())
    assert [bytes(r.key) for r in got if r.accepted] == [b"7", b" 8 ", b"9"]
    assert all(r.accepted == (r.reason is None) == (r.key is not None) == (r.value is not None) for r in got)
    newest = read_table(spark, data, "schema_versions").agg(F.max("schema_id")).first()[0]
    head = b"\0" + (newest + 1).to_bytes(4, "big")
    # id 7, temperature 20, no humidity, no time, and the note's two bytes
    assert bytes(got[0].value) == head + bytes([14, 40, 0, 0, 2, 4]) + "é".encode()
    assert bytes(got[2].value) == head + bytes([18, 4, 0, 0, 0])
    sent = spark.read.schema(BINARY_LOG_SCHEMA).parquet(f"{topics}/temperature-telemetry")
    assert {bytes(r.value) for r in sent.collect()} == {bytes(r.value) for r in got if r.accepted}


def test_known_and_incompatible_schemas(spark, small, tmp_path):
    registry = read_table(spark, small, "schema_versions")
    newest = registry.filter(F.col("subject") == telemetry.SUBJECT).orderBy(F.desc("version")).first()
    schema, same = publish.register(registry, telemetry.SUBJECT, newest.schema_json)
    assert schema.schema_id == newest.schema_id and same is registry
    doc = json.loads(newest.schema_json)
    added = json.dumps({**doc, "fields": [*doc["fields"], {"name": "note", "type": ["null", "string"], "default": None}]})
    schema, grown = publish.register(registry, telemetry.SUBJECT, added)
    assert schema.version == newest.version + 1 == subject_versions(grown, telemetry.SUBJECT)[-1].version
    required = json.dumps({**doc, "fields": [*doc["fields"], {"name": "note", "type": "string"}]})
    assert publish.register(registry, telemetry.SUBJECT, required)[0] is None
    data = folder_with_lines(spark, small, tmp_path)
    got = publish.publish_new_version(spark, data, required).collect()
    assert {(r.accepted, r.reason, r.key) for r in got} == {(False, "incompatible_schema", None)} and len(got) == len(LINES)


def test_gate_returns_two_tables(spark, small, tmp_path):
    folder = str(tmp_path / "gate")
    got = {r.line_no: (r.version, r.reason) for r in
           console.contract_gate(spark, folder_with_lines(spark, small, tmp_path), folder).collect()}
    admitted = {r.line_no: r.version for r in spark.read.parquet(f"{folder}/admitted").collect()}
    rejected = {r.line_no: r.reason for r in spark.read.parquet(f"{folder}/rejected").collect()}
    assert admitted == {n: v for n, (v, reason) in got.items() if reason is None} == {1: 3}
    assert rejected == {n: reason for n, (_, reason) in got.items() if reason}
    assert rejected[0] == rejected[14] == "unregistered_fields" and rejected[4] == "no_key"
