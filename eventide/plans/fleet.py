"""Reports over the whole fleet of devices: their state, and when they fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scans import with_next
from eventide.plans import alerts, devices, telemetry
from eventide.session import run_dir, stored

DAY_SECONDS = 86_400


def outages_of(readings: DataFrame, least_seconds: int = DAY_SECONDS) -> DataFrame:
    """Stretches of at least ``least_seconds`` without a reading of a key, from stored keyed readings.

    A key that stays silent up to the last reading of all has an outage that hasn't ended (``resumed_at`` null).
    """
    moments = readings.select("key", "timestamp").distinct()
    end = readings.agg(F.max("timestamp")).first()[0]
    silent = with_next(moments, ["key"], "timestamp", ["timestamp"], ["timestamp"], "next")
    until = F.coalesce(F.col("next.timestamp"), F.lit(end).cast("timestamp"))
    micros = F.unix_micros(until) - F.unix_micros("timestamp")
    return (silent.filter(micros >= F.lit(least_seconds * 1_000_000))
            .select("key", F.col("timestamp").alias("silent_from"), F.col("next.timestamp").alias("resumed_at"),
                    F.floor(micros / 1_000_000).alias("silent_seconds")))


def device_outages(spark: SparkSession, data_dir: str, least_seconds: int = DAY_SECONDS) -> DataFrame:
    """When devices sent no reading for a day or longer, so that their sensors can be checked."""
    return outages_of(telemetry.stored_keyed_readings(spark, data_dir, dedupe=False), least_seconds)


def status_of(readings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per key with a device or a reading, from readings with the ``state`` in force at their time.

    Devices and readings meet in one aggregate, so neither a missing side nor a hot key needs a join.
    """
    live = F.coalesce(~F.col("state.deleted"), F.lit(False))
    seen = readings.select(
        "key", F.struct("timestamp", "partition", "offset").alias("at"), "temperature",
        (live & (F.col("temperature") > F.col("state.temperature_threshold"))).alias("alert"), (~live).alias("unmatched"))
    known = snapshot.select("key", F.struct("model", "temperature_threshold").alias("device"))
    count = lambda column: F.count_if(F.coalesce(column, F.lit(False)))
    return (seen.unionByName(known, allowMissingColumns=True).groupBy("key")
            .agg(F.max("device").alias("device"), F.count("at").alias("readings"),
                 F.max(F.struct("at", "temperature")).alias("last"), count(F.col("alert")).alias("alerts"),
                 count(F.col("unmatched")).alias("unmatched"))
            .select("key", F.col("device").isNotNull().alias("registered"), "device.*", "readings",
                    F.col("last.at.timestamp").alias("last_reading_at"), F.col("last.temperature").alias("last_temperature"),
                    "alerts", "unmatched"))


def device_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device seen in either log: registration, latest reading, and numbers of readings and alerts."""
    parsed = stored(devices.device_changes_parsed(spark, data_dir), f"{run_dir(spark, 'device_fleet_status')}/devices")
    readings = alerts.readings_with_state(telemetry.stored_keyed_readings(spark, data_dir), parsed)
    return status_of(readings, devices.snapshot_of(parsed))
