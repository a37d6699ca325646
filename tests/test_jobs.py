"""Batch jobs over the landed tables: schemas, laws between jobs, and reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.plans import alerts, console, devices, log, registry, sales, telemetry, users, windows
from eventide.sources.tables import SCHEMAS, table_path

JOBS = {
    "telemetry_decode": telemetry.telemetry_decode, "telemetry_rejects": telemetry.telemetry_rejects,
    "hot_readings": telemetry.hot_readings, "cool_updates": telemetry.cool_updates,
    "cool_snapshot": telemetry.cool_snapshot, "last_cool_reading": telemetry.last_cool_reading,
    "telemetry_latest": telemetry.telemetry_latest, "telemetry_read_v1": telemetry.telemetry_read_v1,
    "telemetry_read_v3": telemetry.telemetry_read_v3, "telemetry_json_lines": telemetry.telemetry_json_lines,
    "client_header_audit": telemetry.client_header_audit, "device_json_parse": devices.device_json_parse,
    "device_snapshot": devices.device_snapshot, "device_versions": devices.device_versions,
    "compact_devices": devices.compact_devices, "threshold_alerts": alerts.threshold_alerts,
    "threshold_alerts_asof": alerts.threshold_alerts_asof,
    "missing_device_readings": alerts.missing_device_readings,
    "alert_counts_by_device": alerts.alert_counts_by_device, "alert_documents": alerts.alert_documents,
    "alert_records_encode": alerts.alert_records_encode, "window_max": windows.window_max,
    "window_running_max": windows.window_running_max, "late_records": windows.late_records,
    "partition_offsets": log.partition_offsets, "log_replay": log.log_replay,
    "key_partitions": log.key_partitions, "deduplicate_deliveries": log.deduplicate_deliveries,
    "tag_client_header": log.tag_client_header, "compact_log": log.compact_log,
    "keyed_lines": console.keyed_lines, "console_latest_by_key": console.console_latest_by_key,
    "contract_gate": console.contract_gate, "telemetry_fan_in": console.telemetry_fan_in,
    "schema_to_ddl": registry.schema_to_ddl, "compat_audit": registry.compat_audit,
    "users_load": users.users_load, "users_v2_load": users.users_v2_load, "newest_users": users.newest_users,
    "users_latest": users.users_latest, "topic_routing": users.topic_routing, "sales_load": sales.sales_load,
    "sales_load_rejects": sales.sales_load_rejects, "sales_summary": sales.sales_summary,
}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_job_runs(spark, request, folder):
    data = request.getfixturevalue(folder)
    for name, job in JOBS.items():
        df = job(spark, data)
        assert df.count() > 0, name


def _count(df):
    return df.count()


def test_decode_laws(spark, odd):
    log_df = spark.read.schema(SCHEMAS["telemetry_records"]).parquet(table_path(odd, "telemetry_records"))
    distinct = log_df.dropDuplicates(["topic", "partition", "offset"])
    tombstones = distinct.filter(F.col("value").isNull()).count()
    readings = _count(telemetry.telemetry_decode(spark, odd))
    rejects = _count(telemetry.telemetry_rejects(spark, odd))
    assert tombstones + readings + rejects == distinct.count()
    keyed = telemetry.telemetry_decode(spark, odd).filter("key IS NOT NULL").count()
    hot_keyed = telemetry.hot_readings(spark, odd).filter("key IS NOT NULL").count()
    assert hot_keyed + _count(telemetry.cool_updates(spark, odd)) == keyed
    v1 = telemetry.telemetry_read_v1(spark, odd)
    assert v1.columns == ["partition", "offset", "key", "id", "temperature"] and v1.count() == readings


def test_alert_laws(spark, odd):
    asof = alerts.threshold_alerts_asof(spark, odd)
    counts = alerts.alert_counts_by_device(spark, odd)
    assert counts.agg(F.sum("alerts")).first()[0] in (asof.count(), None)
    keyed = telemetry.keyed_readings(spark, odd)
    parsed = devices.device_changes_parsed(spark, odd)
    with_state = alerts.readings_with_state(keyed, parsed)
    found = with_state.filter(F.col("state").isNotNull() & ~F.col("state.deleted")).count()
    assert alerts.missing_device_readings(spark, odd).count() + found == keyed.count()
    assert set(r.alert_level for r in asof.select("alert_level").distinct().collect()) <= {"HIGH", "WARNING"}
    assert asof.filter("excess <= 0").count() == 0


def test_window_laws(spark, odd):
    kept = windows.windowed_readings(telemetry.keyed_readings(spark, odd)).filter(~F.col("late"))
    brute = (kept.groupBy("key", "window_start").agg(F.greatest(F.lit(0), F.max("temperature")).alias("m")))
    got = windows.window_max(spark, odd).select("key", "window_start", F.col("max_temperature").alias("m"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, brute.collect()))
    late = windows.late_records(spark, odd).count()
    assert late + kept.count() == telemetry.keyed_readings(spark, odd).count()


def test_compaction_is_idempotent(spark, odd):
    once = log.compact_log(spark, odd)
    twice = log.compact_log_of(once)
    assert Counter(repr(tuple(r)) for r in once.collect()) == Counter(repr(tuple(r)) for r in twice.collect())
    assert once.groupBy("partition", "key").count().filter("count > 1").count() == 0


def test_dedup_copies_sum(spark, odd):
    distinct = log.telemetry_log(spark, odd).dropDuplicates(["topic", "partition", "offset"]).count()
    assert log.deduplicate_deliveries(spark, odd).agg(F.sum("copies")).first()[0] == distinct


def test_sales_edge_rules(spark):
    # Made-up sales records for the test: a repeated key, a null category, a 51-character id.
    t = dt.datetime(2026, 3, 1, 0, 0, 0, 400000)
    rows = [("tx1", "p", "seeds", 1, 10.005, "_t", 0, 1, t), ("tx1", "p", "seeds", 2, 11.0, "_t", 0, 2,
                                                              t + dt.timedelta(milliseconds=300)),
            ("tx2", "p", None, 1, 10.0, "_t", 0, 3, t), ("x" * 51, "p", "seeds", 1, 10.0, "_t", 0, 4, t),
            ("tx3", "p", "seeds", 1, float("nan"), "_t", 0, 5, t), ("tx4", "p", "seeds", 1, 1e9, "_t", 0, 6, t)]
    df = spark.createDataFrame(rows, "transaction_id STRING, product_id STRING, category STRING, quantity INT, "
                                     "price FLOAT, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    marked = {r.offset: r.reason for r in sales.resolve_keys(sales.checked_sales(df)).collect()}
    assert marked == {1: None, 2: "duplicate_key", 3: "null_field", 4: "too_long", 5: "bad_price", 6: "bad_price"}


def test_keyed_lines_golden(spark):
    # The seven keyed lines typed into a console producer in the walkthrough.
    pairs = [(1, 15), (2, 20), (1, 16), (3, 18), (4, 18), (5, 17), (4, 21)]
    lines = [(i + 1, f'{k},{{"id": {k}, "temperature": {t}}}') for i, (k, t) in enumerate(pairs)]
    lines += [(8, ""), (9, "no separator"), (10, ' 12 , {"id": 12, "temperature": "30"}'), (11, '6,{"id": 6')]
    df = spark.createDataFrame(lines, "line_no BIGINT, line STRING")
    parsed = console.keyed_lines_of(df)
    valid = parsed.filter("valid")
    latest = {r.key: r.temperature for r in
              console.latest_by_key(valid, ["key"], order=["line_no"], columns=["temperature"]).collect()}
    assert latest == {"1": 16, "2": 20, "3": 18, "4": 21, "5": 17}
    bad = {r.line_no: (r.key, r.valid) for r in parsed.filter("line_no > 7").collect()}
    assert bad == {8: (None, False), 9: (None, False), 10: (" 12 ", False), 11: ("6", False)}


def _duck(data_dir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name,job,sql", [
    ("partition_offsets", log.partition_offsets, log.PARTITION_OFFSETS_SQL),
    ("compact_devices", devices.compact_devices, devices.COMPACT_DEVICES_SQL),
    ("users_load", users.users_load, users.USERS_LOAD_SQL),
    ("users_latest", users.users_latest, users.USERS_LATEST_SQL),
    ("topic_routing", users.topic_routing, users.TOPIC_ROUTING_SQL),
    ("newest_users", users.newest_users, users.NEWEST_USERS_SQL),
])
def test_matches_reference_sql(spark, medium, name, job, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, medium).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(medium).execute(sql).fetchall()), key=repr)
    assert got == want, name
