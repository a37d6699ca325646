"""Streaming jobs fed several files, stopped and restarted, against the batch jobs."""

from __future__ import annotations

import tempfile

from eventide.plans import telemetry
from eventide.sources.log import read_log_stream
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs


def test_hot_stream_restart_equals_batch(spark, small):
    work = tempfile.mkdtemp(prefix="eventide-stream-")
    log = read_table(spark, small, "telemetry_records")
    # Land the log as four files; a record landed twice sits in two of them.
    log.repartition(4).write.parquet(f"{work}/log")
    versions = telemetry.telemetry_versions(spark, small)
    for _ in range(2):
        stream = read_log_stream(spark, f"{work}/log", SCHEMAS["telemetry_records"], max_files_per_trigger=1)
        jobs.hot_stream(spark, stream, versions, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    got = sorted((tuple(r) for r in spark.read.parquet(f"{work}/out").collect()), key=repr)
    want = sorted((tuple(r) for r in telemetry.hot_readings(spark, small).collect()), key=repr)
    assert got == want


def test_resume_by_reader_name(spark, small):
    work = tempfile.mkdtemp(prefix="eventide-resume-")
    read_table(spark, small, "telemetry_records").repartition(3).write.parquet(f"{work}/log")
    versions = telemetry.telemetry_versions(spark, small)
    for reader in ("a", "a", "b"):
        stream = read_log_stream(spark, f"{work}/log", SCHEMAS["telemetry_records"], max_files_per_trigger=1)
        jobs.latest_stream(spark, stream, versions, f"{work}/{reader}/out", f"{work}/{reader}/cp").awaitTermination()
    want = sorted((tuple(r) for r in telemetry.telemetry_latest(spark, small).collect()), key=repr)
    for reader in ("a", "b"):
        state = jobs.final_state(jobs.read_emissions(spark, f"{work}/{reader}/out"), ["key"], deleted="deleted")
        got = sorted((tuple(r) for r in state.select(*telemetry.LATEST_COLUMNS).collect()), key=repr)
        assert got == want
