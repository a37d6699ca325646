"""Threshold alerts: readings joined to the device table of their key.

``excess = temperature - temperature_threshold``; no alert unless the excess
is positive, ``HIGH`` from an excess of 5, ``WARNING`` below. The alert time
is the reading's event time as UTC wall-clock time in milliseconds, standing
in for the processing clock so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.avro import encode_framed
from eventide.operators.joins import DEFAULT_BUCKET_SECONDS, asof_join, lookup_join
from eventide.plans import devices as D
from eventide.plans import telemetry as TT
from eventide.session import run_dir, stored
from eventide.sinks.log import publish
from eventide.sources.registry import RecordSchema, version_number
from eventide.sources.tables import read_table

ALERT_SUBJECT = "temperature-telemetry-critical-value"
ALERT_TOPIC = "temperature-telemetry-critical-temperature"
PIECE_OFFSETS = 1 << 20  # readings of one log partition further apart than this can be joined by different tasks
HIGH_EXCESS = 5

ALERT_COLUMNS = ["key", "partition", "offset", "id", "temperature", "temperature_threshold",
                 "excess", "alert_level", "alert_timestamp"]

NEVER_REGISTERED = "never_registered"
NOT_YET_REGISTERED = "not_yet_registered"
DELETED = "deleted"


def utc_wall_millis(ts: str = "timestamp") -> Column:
    """An instant as UTC wall-clock time, cut to milliseconds (TIMESTAMP_NTZ)."""
    return F.expr(f"timestampadd(MILLISECOND, unix_millis({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def alert_columns(threshold: Column) -> list[Column]:
    excess = F.col("temperature") - threshold
    return [
        threshold.alias("temperature_threshold"),
        excess.alias("excess"),
        F.when(excess >= F.lit(HIGH_EXCESS), F.lit("HIGH")).otherwise(F.lit("WARNING")).alias("alert_level"),
        utc_wall_millis().alias("alert_timestamp"),
    ]


def alerts_from_snapshot(keyed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Readings joined to the current device row; one alert per exceeding reading.

    The snapshot has one row per device, so it is small next to the readings;
    adaptive execution broadcasts it when its measured size allows.
    """
    devices = snapshot.select("key", F.col("temperature_threshold").alias("_threshold"))
    joined = lookup_join(keyed, devices, "key")
    alerts = (joined.select("topic", "key", "partition", "offset", "id", "temperature", "timestamp",
                            *alert_columns(F.col("_threshold")))
              .filter(F.col("excess") > 0))
    return alerts.dropDuplicates(["topic", "partition", "offset"]).select(*ALERT_COLUMNS)


def snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts by the current device table, which is stored first: Spark splits a hot key only next to a plain table."""
    devices = stored(D.device_snapshot(spark, data_dir), f"{run_dir(spark, 'device_snapshot')}/devices")
    return alerts_from_snapshot(TT.keyed_readings(spark, data_dir, dedupe=False), devices)


def publish_alerts(spark: SparkSession, data_dir: str, alerts: DataFrame, topics: str | None = None) -> DataFrame:
    """Append alerts to the alert topic under the reading's key, encoded with the registered schema; return them."""
    folder = run_dir(spark, ALERT_TOPIC)
    rows = stored(alerts, f"{folder}/rows")
    send_alerts(rows, version_number(read_table(spark, data_dir, "schema_versions"), ALERT_SUBJECT, 1), topics or folder)
    return rows


def send_alerts(rows: DataFrame, schema: RecordSchema, topics: str, batch_id: int | None = None) -> None:
    """Append stored alerts to the alert topic, encoded with ``schema``."""
    at = F.expr("timestamp_millis(timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', alert_timestamp))")
    publish(rows.withColumn("timestamp", at), topics, ALERT_TOPIC, key=F.col("key"), value=encode_framed(schema),
            batch_id=batch_id)


def threshold_alerts(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Alerts for readings above their device's threshold in the current device table, appended to the alert topic."""
    return publish_alerts(spark, data_dir, snapshot_alerts(spark, data_dir), topics)


def readings_with_state(keyed: DataFrame, parsed_changes: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """:func:`with_device_state` of the applicable changes in a parsed changelog."""
    return with_device_state(keyed, D.states_of(parsed_changes), bucket_seconds)


def with_device_state(keyed: DataFrame, states: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each keyed reading with the device state current at its event time.

    The state is the latest applicable change with a timestamp at or before
    the reading's (ties: higher partition and offset win; a change at the
    reading's own time applies first). ``state`` is null when none exists
    and has ``deleted`` set when it is a tombstone.
    """
    left = keyed.select("topic", "key", "partition", "offset", "timestamp", "id", "temperature")
    return asof_join(left, states, "key", ["deleted", "temperature_threshold"],
                     bucket_seconds=bucket_seconds,
                     piece=F.xxhash64("partition", F.floor(F.col("offset") / PIECE_OFFSETS)))


def alerts_asof(with_state: DataFrame) -> DataFrame:
    live = with_state.filter(F.col("state").isNotNull() & ~F.col("state.deleted"))
    alerts = (live.select("topic", "key", "partition", "offset", "id", "temperature", "timestamp",
                          *alert_columns(F.col("state.temperature_threshold")))
              .filter(F.col("excess") > 0))
    return alerts.dropDuplicates(["topic", "partition", "offset"]).select(*ALERT_COLUMNS)


def history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts by the device state current at each reading's own time."""
    keyed = TT.stored_keyed_readings(spark, data_dir, dedupe=False)
    return alerts_asof(readings_with_state(keyed, D.device_changes_parsed(spark, data_dir)))


def threshold_alerts_asof(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Alerts where each reading sees the device state current at its own time, appended to the alert topic."""
    return publish_alerts(spark, data_dir, history_alerts(spark, data_dir), topics)


def missing_of(with_state: DataFrame, parsed_changes: DataFrame) -> DataFrame:
    """Readings that find no live device state, with why."""
    missing = (with_state.filter(F.col("state").isNull() | F.col("state.deleted"))
               .dropDuplicates(["topic", "partition", "offset"]))
    registered = (parsed_changes.filter(F.col("key").isNotNull() & (F.col("status") == F.lit(D.VALID)))
                  .select("key").distinct().withColumn("_registered", F.lit(True)))
    # Stored, so that Spark can split a hot key of the readings.
    registered = stored(registered, f"{run_dir(parsed_changes.sparkSession, 'registered_devices')}/keys")
    reason = (F.when(F.col("state").isNotNull(), F.lit(DELETED))
              .when(F.col("_registered").isNull(), F.lit(NEVER_REGISTERED))
              .otherwise(F.lit(NOT_YET_REGISTERED)))
    return (missing.join(registered, "key", "left")
            .select("key", "partition", "offset", "timestamp", reason.alias("reason")))


def missing_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed readings the stream-table join loses: device never, not yet, or no longer registered."""
    keyed = TT.stored_keyed_readings(spark, data_dir, dedupe=False)
    parsed = D.device_changes_parsed(spark, data_dir)
    return missing_of(readings_with_state(keyed, parsed), parsed)


def alert_counts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and level: number of as-of alerts, worst excess, first and last alert."""
    return (history_alerts(spark, data_dir)
            .groupBy("key", "alert_level")
            .agg(F.count(F.lit(1)).alias("alerts"), F.max("excess").alias("max_excess"),
                 F.min("alert_timestamp").alias("first_alert"),
                 F.max("alert_timestamp").alias("last_alert")))


def rollup_of(alerts: DataFrame) -> DataFrame:
    """Alerts, warnings and highs per device and hour, with the worst excess."""
    level = lambda name: F.count_if(F.col("alert_level") == F.lit(name))
    hour = F.date_trunc("hour", F.col("alert_timestamp")).cast("timestamp_ntz")
    return (alerts.groupBy("key", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alerts"), level("WARNING").alias("warnings"), level("HIGH").alias("highs"),
                 F.max("excess").alias("max_excess")))


def alert_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of alerts per device and hour, to see when a device runs hot."""
    return rollup_of(history_alerts(spark, data_dir))


def documents_of(alerts: DataFrame) -> DataFrame:
    """One JSON document per alert, for a document store."""
    doc = F.struct("id", "temperature", "temperature_threshold", "excess", "alert_level",
                   F.date_format("alert_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("alert_timestamp"))
    return alerts.select("partition", "offset", F.to_json(doc).alias("document"))


def alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold alerts as JSON documents keyed by the reading's position, written as JSON lines too."""
    folder = run_dir(spark, "alert_documents")
    rows = stored(documents_of(snapshot_alerts(spark, data_dir)), f"{folder}/rows")
    rows.select("document").write.text(f"{folder}/documents")
    return rows


def encode_alerts(alerts: DataFrame, schema) -> DataFrame:
    """Alerts as records for the alert topic: UTF-8 key, schema-framed Avro value."""
    return alerts.select("partition", "offset", F.encode("key", "UTF-8").alias("key"),
                         encode_framed(schema).alias("value"))


def alert_records_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold alerts encoded with version 1 of the registered alert schema."""
    schema = version_number(read_table(spark, data_dir, "schema_versions"), ALERT_SUBJECT, 1)
    return encode_alerts(snapshot_alerts(spark, data_dir), schema)


# ----------------------------------------------------------- sensor bound rules

# (metric, comparison, bound, alert name): default bounds for farm sensors.
DEFAULT_SENSOR_RULES = (
    ("temperature", ">", 40, "temperature_high"),
    ("temperature", "<", 5, "temperature_low"),
    ("humidity", ">", 90, "humidity_high"),
    ("humidity", "<", 20, "humidity_low"),
)


def sensor_alerts_of(readings_df: DataFrame, rules: Sequence[tuple[str, str, float, str]]) -> DataFrame:
    """One alert per reading and crossed rule, with a JSON document for the sink.

    Rules become one conditional struct each and are exploded, so a reading
    is compared with every rule without any join.
    """
    ops = {">": lambda c, b: c > b, ">=": lambda c, b: c >= b,
           "<": lambda c, b: c < b, "<=": lambda c, b: c <= b}
    hits = [F.when(ops[op](F.col(metric), F.lit(bound)),
                   F.struct(F.lit(name).alias("rule"), F.lit(metric).alias("metric"),
                            F.col(metric).cast("double").alias("value"),
                            F.lit(float(bound)).alias("bound")))
            for metric, op, bound, name in rules]
    crossed = readings_df.select("key", "partition", "offset", "timestamp",
                                 F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("hit"))
    out = crossed.select("key", "partition", "offset", "timestamp", "hit.*")
    doc = F.struct("key", "rule", "metric", "value", "bound",
                   F.date_format(utc_wall_millis(), "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("timestamp"))
    return out.withColumn("document", F.to_json(doc))


def sensor_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Readings that cross the default sensor bounds, one document per crossing.

    The documents are written as JSON lines to ``documents`` in ``folder`` (by default a new one), as a
    document store loads them.
    """
    folder = folder or run_dir(spark, "sensor_alerts")
    rows = stored(sensor_alerts_of(TT.readings(spark, data_dir), DEFAULT_SENSOR_RULES), f"{folder}/rows")
    rows.select("document").write.text(f"{folder}/documents")
    return rows
