"""Streaming versions of the telemetry, device, alert and load jobs.

Every job reads its log as a stream (a Kafka topic or a folder receiving
landed files), reuses the batch job's DataFrame functions on each
micro-batch, and keeps its progress in a checkpoint named for the job (or
for the reader's name), so a stopped query resumes where it stopped.

Exactly-once results over retried micro-batches come from the sinks: file
sinks commit per batch, and ``foreachBatch`` sinks write each batch to a
folder named for its batch id with overwrite, so a retried batch replaces
its own earlier attempt instead of adding to it. Records landed twice are
removed in the stream by their record id, for a while after the record landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.changelog import latest_by_key
from eventide.plans import alerts as A
from eventide.plans import devices as D
from eventide.plans import sales as S
from eventide.plans import telemetry as TT
from eventide.plans import users as U
from eventide.session import unless_missing
from eventide.sources.registry import subject_versions, version_number
from eventide.streaming.intervals import IntervalTable

# How long after a record landed its copies are recognised. State older than this is dropped.
DEDUPE_HORIZON = "2 days"
GRACE = "1439 minutes"


def _dedupe(stream: DataFrame, horizon: str = DEDUPE_HORIZON) -> DataFrame:
    """One row per record. Time is counted by arrival, so records with old timestamps are kept like any other."""
    return (stream.withColumn("_landed", F.current_timestamp()).withWatermark("_landed", horizon)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]).drop("_landed"))


def start_query(df: DataFrame, name: str, checkpoint: str, *, sink: Callable | None = None,
           path: str | None = None, mode: str = "append", available_now: bool = True,
           processing_time: str | None = None):
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_folder_sink(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` sink writing each batch to ``path/batch_id=N`` (overwrite: idempotent)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return sink


def read_emissions(spark: SparkSession, path: str) -> DataFrame:
    """Everything a batch-folder sink emitted, with its ``batch_id``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def final_state(emissions: DataFrame, keys: list[str], deleted: str | None = None) -> DataFrame:
    """Apply emissions in batch order: each key's last emission, deletions removed."""
    latest = latest_by_key(emissions, keys, order=["batch_id"])
    if deleted:
        latest = latest.filter(~F.col(deleted)).drop(deleted)
    return latest.drop("batch_id")


# ------------------------------------------------------------------ forwarding

def decoded_stream(stream: DataFrame, versions) -> DataFrame:
    return TT.decode_records(_dedupe(stream), versions)


def start_forward(spark: SparkSession, stream: DataFrame, versions, select: Callable[[DataFrame], DataFrame],
                  name: str, out_path: str, checkpoint: str, **trigger):
    """Forward the readings ``select`` keeps to a file sink, once each."""
    readings = TT.readings_of(decoded_stream(stream, versions), dedupe=False)
    return start_query(select(readings).select(*TT.FORWARD_COLUMNS), name, checkpoint, path=out_path, **trigger)


def hot_stream(spark, stream, versions, out_path, checkpoint, **trigger):
    return start_forward(spark, stream, versions, TT.hot_of, "stream_hot_readings", out_path, checkpoint, **trigger)


def cool_stream(spark, stream, versions, out_path, checkpoint, **trigger):
    return start_forward(spark, stream, versions, TT.cool_of, "stream_cool_updates", out_path, checkpoint, **trigger)


def decode_stream(spark: SparkSession, stream: DataFrame, versions, readings_path: str, rejects_path: str,
                  checkpoint: str, **trigger):
    """Decoded readings and quarantined rejects, written to separate sinks per batch."""
    decoded = decoded_stream(stream, versions)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (TT.readings_of(batch, dedupe=False).select(*TT.READING_COLUMNS)
             .write.mode("overwrite").parquet(f"{readings_path}/batch_id={batch_id}"))
            (batch.filter(~F.col("status").isin(TT.READING, TT.TOMBSTONE))
             .select("partition", "offset", "key", "schema_id", F.col("status").alias("reason"))
             .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return start_query(decoded, "stream_telemetry_decode", checkpoint, sink=sink, **trigger)


# ----------------------------------------------------------------- table views

def latest_stream(spark: SparkSession, stream: DataFrame, versions, out_path: str, checkpoint: str,
                  name: str = "stream_resume", **trigger):
    """Latest value per key in update mode: each batch emits its changed keys."""
    records = TT.table_records(TT.decode_records(stream, versions))
    cols = ["status", *TT.LATEST_COLUMNS[1:]]
    packed = F.struct(*[F.col(c) for c in cols])
    latest = (records.groupBy("key")
              .agg(F.max_by(packed, F.struct("timestamp", "partition", "offset")).alias("_l"))
              .select("key", *[F.col(f"_l.{c}").alias(c) for c in cols]))
    def prepare(b: DataFrame) -> DataFrame:
        return b.withColumn("deleted", F.col("status") == F.lit(TT.TOMBSTONE)).drop("status")
    return start_query(latest, name, checkpoint, sink=batch_folder_sink(out_path, prepare), mode="update", **trigger)


def device_snapshot_stream(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str, **trigger):
    """Changed device keys per batch: their latest valid state, or a deletion."""
    changes = D.applicable_changes(D.parse_devices(stream))
    cols = ["status", "timestamp", "partition", "offset", *D.DEVICE_FIELDS]
    latest = (changes.groupBy("key")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                            F.struct("timestamp", "partition", "offset")).alias("_l"))
              .select("key", *[F.col(f"_l.{c}").alias(c) for c in cols]))

    def prepare(b: DataFrame) -> DataFrame:
        return b.select("key", *D.DEVICE_FIELDS, F.col("timestamp").alias("updated_at"), "offset",
                        (F.col("status") == F.lit(D.TOMBSTONE)).alias("deleted"))
    return start_query(latest, "stream_device_snapshot", checkpoint, sink=batch_folder_sink(out_path, prepare),
                  mode="update", **trigger)


def window_max_stream(spark: SparkSession, stream: DataFrame, versions, out_path: str, checkpoint: str,
                      grace: str = GRACE, **trigger):
    """Zero-seeded max per key and minute, updated windows emitted every batch."""
    keyed = TT.readings_of(TT.decode_records(stream, versions), dedupe=False).filter(F.col("key").isNotNull())
    w = F.window("timestamp", "1 minute")
    agg = (keyed.withWatermark("timestamp", grace).groupBy("key", w.alias("w"))
           .agg(F.greatest(F.lit(0), F.max("temperature")).cast("int").alias("max_temperature"))
           .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "max_temperature"))
    return start_query(agg, "stream_window_max", checkpoint, sink=batch_folder_sink(out_path), mode="update", **trigger)


# ------------------------------------------------------------ live alerts

def device_versions_stream(spark: SparkSession, stream: DataFrame, table: IntervalTable, checkpoint: str, **trigger):
    """Keep the intervals of all device states in ``table`` while changes keep arriving."""
    states = D.states_of(D.parse_devices(stream))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.apply(batch, batch_id)
        finally:
            batch.unpersist()
    return start_query(states, "stream_device_versions", checkpoint, sink=sink, **trigger)


def alerts_stream(spark: SparkSession, telemetry: DataFrame, devices: DataFrame, registry: DataFrame, folder: str,
                  topics: str, checkpoint: str, **trigger):
    """Alerts while both logs stream: each reading sees its device's state at its own time, as known so far.

    Device changes go into an interval table below ``folder``, before the readings of the same batch look
    their state up in it. Alerts are written there and appended to the alert topic in ``topics``.
    """
    versions = subject_versions(registry, TT.SUBJECT)
    schema = version_number(registry, A.ALERT_SUBJECT, 1)
    history = IntervalTable(spark, f"{folder}/devices")
    envelope = ["key", "topic", "partition", "offset", "timestamp"]
    readings = TT.readings_of(decoded_stream(telemetry, versions), dedupe=False).filter(F.col("key").isNotNull())
    both = (readings.select(*envelope, "id", "temperature", F.lit(False).alias("device"))
            .unionByName(devices.select(*envelope, "value", F.lit(True).alias("device")), allowMissingColumns=True))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changes = D.states_of(D.parse_devices(batch.filter("device").drop("id", "temperature"))).persist()
        try:
            if batch_id and batch.isEmpty():  # Spark adds such batches to move its watermark on
                return
            history.apply(changes, batch_id)
            states = history.read().withColumnRenamed("valid_from", "timestamp")
            alerts = A.alerts_asof(A.with_device_state(batch.filter("NOT device"), states))
            out = f"{folder}/alerts/batch_id={batch_id}"
            alerts.write.mode("overwrite").parquet(out)
            A.send_alerts(spark.read.parquet(out), schema, topics, batch_id)
        finally:
            changes.unpersist()
            batch.unpersist()
    return start_query(both, "stream_threshold_alerts", checkpoint, sink=sink, **trigger)


# ------------------------------------------------------------------- loads

def sales_stream(spark: SparkSession, stream: DataFrame, table_path: str, quarantine_path: str,
                 checkpoint: str, **trigger):
    """Load each micro-batch under the sales rules; a retried batch replaces its own attempt."""
    records = _dedupe(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        loaded = unless_missing(lambda: spark.read.option("basePath", table_path).parquet(f"{table_path}/batch_id=*"))
        checked = S.checked_sales(batch)
        first, last = checked.agg(F.min("timestamp"), F.max("timestamp")).first()
        # A key holds its time, so only rows of the batch's times can have taken one.
        earlier = None if loaded is None else loaded.filter(
            (F.col("batch_id") < batch_id) & F.col("timestamp").between(F.lit(first), F.lit(last)))
        marked = S.resolve_keys(checked, earlier).persist()
        try:
            (marked.filter(F.col("reason").isNull()).select(*S.SALES_COLUMNS)
             .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
            (marked.filter(F.col("reason").isNotNull()).select("partition", "offset", "transaction_id", "reason")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            marked.unpersist()
    return start_query(records, "stream_sales_load", checkpoint, sink=sink, **trigger)


def users_stream(spark: SparkSession, stream: DataFrame, registry: DataFrame, table_path: str,
                 quarantine_path: str, checkpoint: str, **trigger):
    """Append each micro-batch of users to the table; a retried batch replaces its own attempt."""
    spec = U.spec_from_schema(version_number(registry, U.SUBJECT, 1), U.TOPIC)
    records = _dedupe(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = U.checked_users(batch, spec).persist()
        try:
            U.accepted_users(checked).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
            (checked.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            checked.unpersist()
    return start_query(records, "stream_users_load", checkpoint, sink=sink, **trigger)


def bounded_read(spark: SparkSession, stream: DataFrame, seconds: float, out_path: str, checkpoint: str):
    """Consume for ``seconds``, printing what each batch holds of every partition, then stop."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        written = spark.read.parquet(f"{out_path}/batch_id={batch_id}")
        print(f"batch {batch_id}: {written.count()} records")
        for r in (written.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"))
                  .orderBy("partition").toLocalIterator()):
            print(f"  partition {r['partition']}: {r['n']} records, offsets {r['first']} to {r['last']}")
    q = start_query(stream, "bounded_read", checkpoint, sink=sink, available_now=False, processing_time="1 second")
    q.awaitTermination(seconds)
    q.stop()
    return q
