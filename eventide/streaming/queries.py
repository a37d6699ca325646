"""Streaming jobs run over the landed tables until everything available is processed.

Each function starts its job with ``availableNow`` in ``folder``, which holds its
checkpoint and sinks together, and goes on from there when called again with the
same folder. By default the folder is a fresh one. It returns the
job's final result read back from its sinks: the rows emitted, or the table
left after applying every emitted update and deletion in batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import alerts as A
from eventide.plans import devices as D
from eventide.plans import generate as G
from eventide.plans import sales as S
from eventide.plans import telemetry as TT
from eventide.plans import users as U
from eventide.session import run_dir, unless_missing
from eventide.sources.registry import version_number
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming import jobs as J
from eventide.streaming.intervals import IntervalTable


def _telemetry(spark, data_dir, max_files=None):
    return read_table_stream(spark, data_dir, "telemetry_records", max_files)


def stream_hot_readings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hot readings forwarded by the streaming job, read back from its output topic folder."""
    base = folder or run_dir(spark, "stream_hot_readings")
    J.hot_stream(spark, _telemetry(spark, data_dir), TT.telemetry_versions(spark, data_dir),
                 f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_cool_updates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Cool updates emitted by the streaming job."""
    base = folder or run_dir(spark, "stream_cool_updates")
    J.cool_stream(spark, _telemetry(spark, data_dir), TT.telemetry_versions(spark, data_dir),
                  f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_telemetry_decode(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Readings decoded by the streaming job (its quarantine is written beside them)."""
    base = folder or run_dir(spark, "stream_telemetry_decode")
    J.decode_stream(spark, _telemetry(spark, data_dir), TT.telemetry_versions(spark, data_dir),
                    f"{base}/readings", f"{base}/rejects", f"{base}/checkpoint").awaitTermination()
    return J.read_emissions(spark, f"{base}/readings").drop("batch_id")


def stream_resume(spark: SparkSession, data_dir: str, reader: str = "telemetry-latest",
                  folder: str | None = None) -> DataFrame:
    """Latest value per key from a named streaming reader, after applying its updates and deletions."""
    base = folder or run_dir(spark, "stream_resume")
    J.latest_stream(spark, _telemetry(spark, data_dir), TT.telemetry_versions(spark, data_dir),
                    f"{base}/{reader}/out", f"{base}/{reader}/checkpoint").awaitTermination()
    state = J.final_state(J.read_emissions(spark, f"{base}/{reader}/out"), ["key"], deleted="deleted")
    return state.select(*TT.LATEST_COLUMNS)


def stream_device_snapshot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The device table maintained from the changelog stream."""
    base = folder or run_dir(spark, "stream_device_snapshot")
    J.device_snapshot_stream(spark, read_table_stream(spark, data_dir, "device_changes"),
                             f"{base}/out", f"{base}/checkpoint").awaitTermination()
    state = J.final_state(J.read_emissions(spark, f"{base}/out"), ["key"], deleted="deleted")
    return state.select(*D.SNAPSHOT_COLUMNS)


def stream_window_max(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Final value per key and window of the streaming windowed maximum."""
    base = folder or run_dir(spark, "stream_window_max")
    J.window_max_stream(spark, _telemetry(spark, data_dir), TT.telemetry_versions(spark, data_dir),
                        f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return J.final_state(J.read_emissions(spark, f"{base}/out"), ["key", "window_start"])


def stream_device_versions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validity intervals of the device states, kept up to date by the changelog stream."""
    base = folder or run_dir(spark, "stream_device_versions")
    table = IntervalTable(spark, f"{base}/table")
    J.device_versions_stream(spark, read_table_stream(spark, data_dir, "device_changes"), table,
                             f"{base}/checkpoint").awaitTermination()
    return table.read()


def stream_threshold_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts raised while telemetry and device changes both stream, also appended to the alert topic."""
    base = folder or run_dir(spark, "stream_threshold_alerts")
    J.alerts_stream(spark, _telemetry(spark, data_dir), read_table_stream(spark, data_dir, "device_changes"),
                    read_table(spark, data_dir, "schema_versions"), base, f"{base}/topics",
                    f"{base}/checkpoint").awaitTermination()
    return J.read_emissions(spark, f"{base}/alerts").select(*A.ALERT_COLUMNS)


def stream_sales_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The sales table after the streaming load."""
    base = folder or run_dir(spark, "stream_sales_load")
    J.sales_stream(spark, read_table_stream(spark, data_dir, "transaction_records"), f"{base}/table",
                   f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    return J.read_emissions(spark, f"{base}/table").select(*S.SALES_COLUMNS)


def stream_users_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The users table after the streaming load."""
    base = folder or run_dir(spark, "stream_users_load")
    J.users_stream(spark, read_table_stream(spark, data_dir, "user_records"),
                   read_table(spark, data_dir, "schema_versions"), f"{base}/table", f"{base}/quarantine",
                   f"{base}/checkpoint").awaitTermination()
    return J.read_emissions(spark, f"{base}/table").select(*U.USER_FIELDS)


def bounded_read(spark: SparkSession, data_dir: str, seconds: float = 20.0) -> DataFrame:
    """What a consumer printed while reading the telemetry log for ``seconds``."""
    base = run_dir(spark, "bounded_read")
    J.bounded_read(spark, _telemetry(spark, data_dir), seconds, f"{base}/out", f"{base}/checkpoint")
    read = unless_missing(lambda: J.read_emissions(spark, f"{base}/out").drop("batch_id"))
    return spark.createDataFrame([], read_table(spark, data_dir, "telemetry_records").schema) if read is None else read


def telemetry_stream(spark: SparkSession, data_dir: str, rows_per_batch: int, seed: int = 42,
                     start: str = G.START) -> DataFrame:
    """Synthetic telemetry as an unbounded stream numbering rows from 0."""
    schema = version_number(read_table(spark, data_dir, "schema_versions"), "temperature-telemetry-value", 1)
    rate = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
            .option("startTimestamp", "0").load())
    return G.telemetry_rows(rate.select(F.col("value").alias("row_id")), schema, seed, start)


def start_generator(spark: SparkSession, data_dir: str, folder: str, n: int, rows_per_second: int):
    """Start a stream that appends telemetry rows 0 to n-1 to the log in ``folder`` at the given rate.

    Started again there, it goes on with the next number.
    """
    schema = version_number(read_table(spark, data_dir, "schema_versions"), TT.SUBJECT, 1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("row_id") < n)
        rows.write.mode("overwrite").parquet(f"{folder}/rows/batch_id={batch_id}")
        records = G.telemetry_records(rows, schema).withColumns(
            {"topic": F.lit(G.TELEMETRY_TOPIC), "partition": F.lit(0), "offset": F.col("row_id")})
        records.drop("row_id").write.mode("overwrite").parquet(f"{folder}/log/batch_id={batch_id}")
    return J.start_query(telemetry_stream(spark, data_dir, rows_per_second), "generate_telemetry_stream",
                         f"{folder}/checkpoint", sink=sink, available_now=False, processing_time="1 second")


def generate_telemetry_stream(spark: SparkSession, data_dir: str, n: int = 1_000_000, rows_per_second: int = 250_000,
                              folder: str | None = None) -> DataFrame:
    """The first ``n`` rows of the telemetry stream, each appended to a log once, whatever stops in between."""
    base = folder or run_dir(spark, "generate_telemetry_stream")
    query = start_generator(spark, data_dir, base, n, rows_per_second)
    try:
        # batches are numbered from 0 and all of one size
        while query.isActive and (query.lastProgress is None or (query.lastProgress["batchId"] + 1) * rows_per_second < n):
            query.awaitTermination(0.5)
        failed = query.exception()
    finally:
        query.stop()
    if failed is not None:
        raise failed
    return J.read_emissions(spark, f"{base}/rows").drop("batch_id")
