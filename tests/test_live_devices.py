"""Device history and alerts kept up to date by streams that are stopped and go on, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from eventide.plans import alerts, devices
from eventide.sources.tables import SCHEMAS, read_table, table_path
from eventide.streaming import queries
from eventide.streaming.intervals import IntervalTable

T0 = dt.datetime(2026, 3, 1)


def rows(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.collect())


def split_table(spark, source: str, target: str, name: str, parts: int):
    """The table's rows dealt over files that land one after the other."""
    table = read_table(spark, source, name).collect()
    random.Random(parts).shuffle(table)
    size = -(-len(table) // parts)
    for at in range(0, len(table), size):
        yield lambda part=table[at:at + size]: (spark.createDataFrame(part, SCHEMAS[name]).coalesce(1)
                                                .write.mode("append").parquet(table_path(target, name)))


def test_intervals_for_any_order_of_changes(spark, small, tmp_path):
    folder, work = str(tmp_path / "data"), str(tmp_path / "run")
    for land in split_table(spark, small, folder, "device_changes", 3):
        land()
        got = queries.stream_device_versions(spark, folder, work)  # goes on after a stop
        assert rows(got) == rows(devices.device_versions(spark, folder))
    assert len({r.batch_id for r in spark.read.parquet(f"{work}/table/changed").collect()}) == 3


def test_late_change_and_repeated_batch(spark, tmp_path):
    table = IntervalTable(spark, str(tmp_path), batches_per_base=2)
    at = lambda s: T0 + dt.timedelta(seconds=s)
    change = lambda offset, s, threshold: ("7", 0, offset, at(s), threshold is None, threshold)
    schema = "key string, partition int, offset long, timestamp timestamp, deleted boolean, temperature_threshold int"
    batches = [[change(0, 0, 35), change(2, 200_000, None)], [change(1, 100, 36)], [change(1, 100, 36)], [change(3, 200_000, 37)]]
    for number, batch in enumerate(batches):
        for _ in range(2):  # every batch is tried twice
            table.apply(spark.createDataFrame(batch, schema), number)
    assert [tuple(r)[2:] for r in table.read().orderBy("offset").collect()] == [
        (0, at(0), at(100), False, 35), (1, at(100), at(200_000), False, 36), (2, at(200_000), at(200_000), True, None),
        (3, at(200_000), None, False, 37)]
    changed = spark.read.parquet(f"{tmp_path}/changed")
    assert sorted(r.offset for r in changed.filter("batch_id = 1").collect()) == [0, 1]
    assert changed.filter("batch_id = 2").count() == 0


@pytest.fixture(scope="module")
def made_up(spark, small, tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("live"))


def test_live_alerts_after_a_stop(spark, small, made_up, tmp_path):
    read_table(spark, small, "schema_versions").write.parquet(table_path(made_up, "schema_versions"))
    # All device changes land first; a made-up one keeps the second batch from being readings only.
    read_table(spark, small, "device_changes").coalesce(1).write.parquet(table_path(made_up, "device_changes"))
    work = str(tmp_path / "run")
    for part, land in enumerate(split_table(spark, small, made_up, "telemetry_records", 2)):
        land()
        if part == 1:
            late = [("no such device", json.dumps({"id": 1, "temperature_threshold": 30}), "devices", 9, 0, T0)]
            spark.createDataFrame(late, SCHEMAS["device_changes"]).write.mode("append").parquet(table_path(made_up, "device_changes"))
        got = queries.stream_threshold_alerts(spark, made_up, work)
    want = alerts.threshold_alerts_asof(spark, made_up)
    assert rows(got) == rows(want) and want.count() > 0
    sent = spark.read.parquet(f"{work}/topics/{alerts.ALERT_TOPIC}").collect()
    assert len(sent) == want.count() == len({(r.partition, r.offset) for r in sent})
    assert len({r.batch_id for r in sent}) == 2
