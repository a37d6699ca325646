"""Temperature telemetry: decoding the framed log and the topologies built on it.

The telemetry topic mixes writer versions of ``temperature-telemetry-value``.
Every job starts from :func:`decode_records`, a single projection that
classifies each landed record and decodes its body, and keeps only the
narrow typed columns it needs before any shuffle.

Functions named after a job take ``(spark, data_dir)`` and return the job's
result; the underscore-free helpers in between take and return DataFrames,
so streaming jobs reuse them unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.avro import encode_framed
from eventide.functions.headers import last_header_text
from eventide.operators.changelog import latest_by_key
from eventide.operators.contracts import READING, TOMBSTONE, conform, decode_framed
from eventide.plans.users import spec_from_schema
from eventide.session import run_dir, stored
from eventide.sinks.log import publish
from eventide.sinks.tables import ParquetTable
from eventide.sources.log import distinct_log, distinct_records, over_all_cores
from eventide.sources.registry import RecordSchema, subject_versions
from eventide.sources.tables import read_table

SUBJECT = "temperature-telemetry-value"
HOT_TOPIC = "temperature-telemetry-high-temperature"
COOL_TOPIC = "temperature-telemetry-low-temperature"
JSON_TOPIC = "temperature-telemetry-json"
TABLE = "temperature_telemetry"
HOT_THRESHOLD = 30  # readings at or above this are hot, below are cool

READING_COLUMNS = ["key", "partition", "offset", "timestamp", "schema_id", "version",
                   "id", "temperature", "humidity", "read_at", "client"]
FORWARD_COLUMNS = ["key", "partition", "offset", "timestamp", "schema_id", "id", "temperature"]
LATEST_COLUMNS = ["key", "partition", "offset", "timestamp", "schema_id", "id", "temperature",
                  "humidity", "read_at"]
SNAPSHOT_COLUMNS = ["key", "partition", "offset", "timestamp", "id", "temperature"]


def telemetry_versions(spark: SparkSession, data_dir: str) -> list[RecordSchema]:
    return subject_versions(read_table(spark, data_dir, "schema_versions"), SUBJECT)


def decode_records(log: DataFrame, versions: list[RecordSchema], keep_raw: bool = False) -> DataFrame:
    """Every landed record (copies included) with its status and decoded fields.

    The key becomes UTF-8 text and ``client`` is the last ``client`` header.
    With ``keep_raw`` the original key, value and headers are kept too.
    """
    decoded = decode_framed(log, versions)
    cols = [F.col("key").cast("string").alias("key"), "topic", "partition", "offset", "timestamp",
            "status", "schema_id", "version", "id", "temperature", "humidity", "read_at",
            last_header_text("client").alias("client")]
    if keep_raw:
        cols += [F.col("key").alias("raw_key"), F.col("value").alias("raw_value"), "headers",
                 "timestampType"]
    return decoded.select(*cols)


def readings_of(decoded: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded readings; with ``dedupe`` one row per record id."""
    readings = decoded.filter(F.col("status") == F.lit(READING))
    return distinct_records(readings) if dedupe else readings


def decoded_log(spark: SparkSession, data_dir: str, keep_raw: bool = False, dedupe: bool = False) -> DataFrame:
    """The telemetry log decoded; with ``dedupe`` one row per record, found before decoding."""
    log = read_table(spark, data_dir, "telemetry_records")
    log = distinct_log(log) if dedupe else over_all_cores(log)
    return decode_records(log, telemetry_versions(spark, data_dir), keep_raw=keep_raw)


def readings(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return readings_of(decoded_log(spark, data_dir, dedupe=dedupe), dedupe=False)


def keyed_readings(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return readings(spark, data_dir, dedupe).filter(F.col("key").isNotNull())


def stored_keyed_readings(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Keyed readings decoded once, for jobs that read them several times."""
    rows = keyed_readings(spark, data_dir, dedupe).select("topic", "key", "partition", "offset", "timestamp", "id",
                                                          "temperature")
    return stored(rows, f"{run_dir(spark, 'keyed_readings')}/rows")


# ------------------------------------------------------------------ decoding

def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every writer version, with envelope metadata and client.

    Records that can't be decoded go to the run's ``quarantine`` table with the reason.
    """
    folder = run_dir(spark, "telemetry_decode")
    decoded = decoded_log(spark, data_dir, dedupe=True)
    rows = stored(decoded.filter(F.col("status") != F.lit(TOMBSTONE)), f"{folder}/decoded")
    rejects_of(rows).write.parquet(f"{folder}/quarantine")
    return readings_of(rows, dedupe=False).select(*READING_COLUMNS)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Records whose value is present but is not a reading, with the reason."""
    rejected = decoded.filter(~F.col("status").isin(READING, TOMBSTONE))
    return (distinct_records(rejected)
            .select("partition", "offset", "key", "schema_id", F.col("status").alias("reason")))


def telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: undecodable telemetry records and why (bad_frame, unknown_schema, bad_body)."""
    return rejects_of(decoded_log(spark, data_dir))


def read_as(readings_df: DataFrame, reader: RecordSchema, writers: list[RecordSchema]) -> DataFrame:
    """Readings of any writer presented under ``reader`` (Avro schema resolution)."""
    return readings_df.select("partition", "offset", "key", *conform(readings_df, reader, writers))


def telemetry_read_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all writers through the oldest reader schema."""
    versions = telemetry_versions(spark, data_dir)
    return read_as(readings(spark, data_dir), versions[0], versions)


def telemetry_read_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all writers under the latest registered reader schema."""
    versions = telemetry_versions(spark, data_dir)
    return read_as(readings(spark, data_dir), versions[-1], versions)


# ---------------------------------------------------------- stream topologies

def hot_of(readings_df: DataFrame) -> DataFrame:
    return readings_df.filter(F.col("temperature") >= F.lit(HOT_THRESHOLD))


def cool_of(readings_df: DataFrame) -> DataFrame:
    """The filtered table's change stream: keyed readings below the threshold."""
    return readings_df.filter(F.col("key").isNotNull() & (F.col("temperature") < F.lit(HOT_THRESHOLD)))


def send_readings(rows: DataFrame, topics: str, topic: str) -> None:
    """Append the records of stored readings, unchanged, to a topic."""
    publish(rows, topics, topic, key=F.col("raw_key"), value=F.col("raw_value"), headers=F.col("headers"))


def forward(spark: SparkSession, data_dir: str, pick: Callable[[DataFrame], DataFrame], topic: str,
            topics: str | None = None) -> DataFrame:
    """Append the picked readings' records, unchanged, to ``topic``; return the readings.

    ``topics`` is the folder that holds the topics, by default a new one. The
    numbers of records read and of records forwarded are logged.
    """
    folder = run_dir(spark, topic)
    read, sent = Observation("read"), Observation("forwarded")
    log = distinct_log(read_table(spark, data_dir, "telemetry_records")).observe(read, F.count(F.lit(1)).alias("records"))
    picked = pick(readings_of(decode_records(log, telemetry_versions(spark, data_dir), keep_raw=True), dedupe=False))
    rows = stored(picked.select(*FORWARD_COLUMNS, "raw_key", "raw_value", "headers")
                  .observe(sent, F.count(F.lit(1)).alias("records")), f"{folder}/rows")
    send_readings(rows, topics or folder, topic)
    logging.getLogger(__name__).info("%s: %d records read, %d forwarded", topic, read.get["records"], sent.get["records"])
    return rows.select(*FORWARD_COLUMNS)


def hot_readings(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Every reading at or above 30 degrees, keyless ones included, forwarded to the hot topic."""
    return forward(spark, data_dir, hot_of, HOT_TOPIC, topics)


def cool_updates(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Every keyed reading below 30 degrees, forwarded to the cool-device topic."""
    return forward(spark, data_dir, cool_of, COOL_TOPIC, topics)


def table_records(decoded: DataFrame) -> DataFrame:
    """The log as a table's input: keyed readings and tombstones."""
    return decoded.filter(F.col("key").isNotNull() & F.col("status").isin(READING, TOMBSTONE))


def latest_of(decoded: DataFrame) -> DataFrame:
    """Latest reading per key, keys whose latest record is a tombstone removed.

    Copies landed twice tie on the ordering and carry equal values, so no
    deduplication shuffle is needed before the aggregate.
    """
    latest = latest_by_key(table_records(decoded), ["key"],
                           columns=["status", *LATEST_COLUMNS[1:]])
    return latest.filter(F.col("status") == F.lit(READING)).select(*LATEST_COLUMNS)


def telemetry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest telemetry value per device key; tombstones delete."""
    return latest_of(decoded_log(spark, data_dir))


def cool_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose current value, after deletions, is below 30 degrees."""
    latest = telemetry_latest(spark, data_dir)
    return latest.filter(F.col("temperature") < F.lit(HOT_THRESHOLD)).select(*SNAPSHOT_COLUMNS)


def last_cool_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the last reading below 30 degrees: the cool topic read back as a table."""
    cool = cool_of(readings(spark, data_dir, dedupe=False))
    return latest_by_key(cool, ["key"], columns=SNAPSHOT_COLUMNS[1:]).select(*SNAPSHOT_COLUMNS)


# ------------------------------------------------------------------ re-encoding

def telemetry_json_lines(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Readings as plain JSON text for schemaless consumers (null fields omitted), appended to a text topic."""
    r = readings(spark, data_dir)
    doc = F.struct(F.col("id"), F.col("temperature"), F.col("humidity"),
                   F.date_format(F.col("read_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("read_at"))
    folder = run_dir(spark, JSON_TOPIC)
    rows = stored(r.select("partition", "offset", "key", F.to_json(doc).alias("json"), "timestamp"), f"{folder}/rows")
    publish(rows, topics or folder, JSON_TOPIC, key=F.col("key"), value=F.col("json"))
    return rows.drop("timestamp")


def upgrade_of(decoded: DataFrame, writers: list[RecordSchema]) -> DataFrame:
    """Readings and tombstones as log records, each value framed under the newest version."""
    newest = writers[-1]
    kept = decoded.filter(F.col("status").isin(READING, TOMBSTONE))
    envelope = [F.col(c) for c in ("topic", "partition", "offset", "timestamp", "timestampType", "headers")]
    fields = kept.select("status", F.col("raw_key").alias("key"), *envelope, *conform(kept, newest, writers))
    value = F.when(F.col("status") == F.lit(READING), encode_framed(newest)).alias("value")
    return fields.select("key", value, *envelope)


def telemetry_log_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry log rewritten under the newest schema version, so that older ones can be retired.

    Records that can't be decoded stay out and go to the run's ``quarantine`` table with the reason.
    """
    folder = run_dir(spark, "telemetry_log_upgrade")
    decoded = stored(decoded_log(spark, data_dir, keep_raw=True, dedupe=True), f"{folder}/decoded")
    rejects_of(decoded).write.parquet(f"{folder}/quarantine")
    return stored(upgrade_of(decoded, telemetry_versions(spark, data_dir)), f"{folder}/log")


# ------------------------------------------------------------------ table load

def load_readings(spark: SparkSession, rows: DataFrame, versions: list[RecordSchema], location: str) -> DataFrame:
    """Append readings to the table at ``location``, version by version; return the table.

    The table is created from the first version. Each later one adds its new
    fields as nullable columns, and rows of older writers hold null there.
    """
    table = ParquetTable(spark, location)
    for version in versions:
        table.evolve(spec_from_schema(version, TABLE))
        table.append(rows.filter(F.col("version") == F.lit(version.version)).select(*version.field_names))
    return table.read()


def telemetry_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all writer versions in one table that grew with the schema."""
    folder = run_dir(spark, "telemetry_table_load")
    rows = stored(readings(spark, data_dir), f"{folder}/rows")
    return load_readings(spark, rows, telemetry_versions(spark, data_dir), f"{folder}/{TABLE}")


def client_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per producing client and writer schema, with first and last seen."""
    return (readings(spark, data_dir)
            .groupBy("client", "schema_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))

