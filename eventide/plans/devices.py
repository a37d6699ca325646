"""The device changelog: JSON device records keyed by device id.

Each device is registered, updated and possibly deleted (a null value) and
registered again. Corrupt text and records without a usable id or threshold
are neither updates nor deletions: the table view skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.operators.changelog import latest_by_key
from eventide.operators.scans import with_next
from eventide.session import run_dir, stored
from eventide.sources.tables import read_table

VALID = "valid"
INVALID = "invalid"
CORRUPT = "corrupt"
TOMBSTONE = "tombstone"

DEVICE_FIELDS = ["id", "serial", "firmware", "model", "temperature_threshold", "latitude", "longitude"]
PARSED_COLUMNS = ["key", "partition", "offset", "timestamp", "status", *DEVICE_FIELDS]
SNAPSHOT_COLUMNS = ["key", *DEVICE_FIELDS, "updated_at", "offset"]


def parse_devices(changes: DataFrame) -> DataFrame:
    """Classify each change and read the device fields with strict JSON types."""
    obj = J.parse_object(F.col("value"))
    valid_shape = J.is_integer(obj, "id") & J.is_integer(obj, "temperature_threshold")
    status = (F.when(F.col("value").isNull(), F.lit(TOMBSTONE))
              .when(obj.isNull(), F.lit(CORRUPT))
              .when(~valid_shape, F.lit(INVALID))
              .otherwise(F.lit(VALID)))
    parsed = changes.withColumns({"_obj": obj, "status": status})
    o = F.col("_obj")
    fields = {
        "id": J.int_field(o, "id"),
        "serial": J.string_field(o, "serial"),
        "firmware": J.string_field(o, "firmware"),
        "model": J.string_field(o, "model"),
        "temperature_threshold": J.int_field(o, "temperature_threshold"),
        "latitude": J.number_field(o, "latitude"),
        "longitude": J.number_field(o, "longitude"),
    }
    return parsed.withColumns(fields).drop("_obj")


def device_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed device fields per change, with tombstones, corrupt and invalid text told apart."""
    changes = read_table(spark, data_dir, "device_changes").dropDuplicates(["topic", "partition", "offset"])
    return parse_devices(changes).select(*PARSED_COLUMNS)


def applicable_changes(parsed: DataFrame) -> DataFrame:
    """Changes a table applies: keyed valid records and tombstones."""
    return parsed.filter(F.col("key").isNotNull() & F.col("status").isin(VALID, TOMBSTONE))


def snapshot_of(parsed: DataFrame) -> DataFrame:
    """Current device per key, latest by (timestamp, partition, offset); deleted keys removed."""
    latest = latest_by_key(applicable_changes(parsed), ["key"],
                           columns=["status", "timestamp", "partition", "offset", *DEVICE_FIELDS])
    return (latest.filter(F.col("status") == F.lit(VALID))
            .select("key", *DEVICE_FIELDS, F.col("timestamp").alias("updated_at"), "offset"))


def device_changes_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_devices(read_table(spark, data_dir, "device_changes"))


def device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every device; deleted devices absent."""
    return snapshot_of(device_changes_parsed(spark, data_dir))


def states_of(parsed: DataFrame) -> DataFrame:
    """Applicable changes as the state that each puts in force."""
    return applicable_changes(parsed).select(
        "key", "partition", "offset", "timestamp", (F.col("status") == F.lit(TOMBSTONE)).alias("deleted"),
        F.when(F.col("status") == F.lit(VALID), F.col("temperature_threshold")).alias("temperature_threshold"))


def versions_of(parsed: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of each applicable change, up to the key's next one."""
    states = states_of(parsed.dropDuplicates(["topic", "partition", "offset"]))
    rows = with_next(states, ["key"], "timestamp", ["timestamp", "partition", "offset"], ["timestamp"], "next")
    return rows.select("key", "partition", "offset", F.col("timestamp").alias("valid_from"),
                       F.col("next.timestamp").alias("valid_to"), "deleted", "temperature_threshold")


def device_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each device state, for as-of threshold lookups."""
    return versions_of(device_changes_parsed(spark, data_dir))


def compact_of(log: DataFrame, order: str = "offset") -> DataFrame:
    """Keep each (partition, key)'s highest-offset record, whatever its value."""
    keyed = log.filter(F.col("key").isNotNull())
    return latest_by_key(keyed, ["partition", "key"], order=[order]).select(*log.columns)


def compact_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device changelog as a compacted topic retains it, written as a new log."""
    return stored(compact_of(read_table(spark, data_dir, "device_changes")), f"{run_dir(spark, 'compact_devices')}/log")


# Reference SQL (DuckDB) of compact_devices, for tests.
COMPACT_DEVICES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM device_changes WHERE key IS NOT NULL) WHERE rn = 1
"""
