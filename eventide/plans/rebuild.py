"""Rebuilding the topics that are derived from telemetry, all in one step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import alerts, devices, telemetry, windows
from eventide.session import run_dir, stored
from eventide.sinks.commits import CommitLog
from eventide.sources.registry import version_number
from eventide.sources.tables import BINARY_LOG_SCHEMA, read_table

TOPICS = (telemetry.HOT_TOPIC, telemetry.COOL_TOPIC, windows.MAX_TOPIC, alerts.ALERT_TOPIC)


def current_topics(spark: SparkSession, root: str) -> DataFrame | None:
    """All records of the derived topics as last rebuilt under ``root``; None before the first time."""
    latest = CommitLog(spark, f"{root}/versions").latest()
    if latest is None:
        return None
    return spark.read.schema(BINARY_LOG_SCHEMA).parquet(*[f"{latest['folder']}/{topic}" for topic in TOPICS])


def rebuild_topics(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the hot, cool, maximum and alert topics anew and then make them current together.

    The log is decoded once for all four. Readers see the former topics until the last of the new ones is
    complete, so a run that breaks off changes nothing and another run adds nothing twice.
    """
    folder, work = f"{root}/topics-{uuid.uuid4().hex}", run_dir(spark, "rebuild_topics")
    decoded = telemetry.decoded_log(spark, data_dir, keep_raw=True, dedupe=True).filter(F.col("status") == F.lit(telemetry.READING))
    readings = stored(decoded.select("topic", *telemetry.FORWARD_COLUMNS, "raw_key", "raw_value",
                                                       "headers"), f"{work}/readings")
    telemetry.send_readings(telemetry.hot_of(readings), folder, telemetry.HOT_TOPIC)
    telemetry.send_readings(telemetry.cool_of(readings), folder, telemetry.COOL_TOPIC)
    states = stored(devices.states_of(devices.device_changes_parsed(spark, data_dir)), f"{work}/device_states")
    keyed = readings.filter(F.col("key").isNotNull())
    windows.send_maxima(stored(windows.window_max_of(keyed), f"{work}/maxima"), folder)
    raised = alerts.alerts_asof(alerts.with_device_state(keyed, states))
    schema = version_number(read_table(spark, data_dir, "schema_versions"), alerts.ALERT_SUBJECT, 1)
    alerts.send_alerts(stored(raised, f"{work}/alerts"), schema, folder)
    CommitLog(spark, f"{root}/versions").add(folder=folder)
    return current_topics(spark, root)


def rebuild_derived_topics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Topic, key and value of every record in the four topics rebuilt from the raw logs."""
    return rebuild_topics(spark, data_dir, root or run_dir(spark, "derived_topics")).select("topic", "key", "value")
