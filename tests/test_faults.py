"""Readers, loaders and parsers where input is odd, repeated, or can't be read."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.plans import generate, log, sales, telemetry
from eventide.session import unless_missing
from eventide.sources.offsets import NamedReader
from eventide.sources.tables import SCHEMAS


def test_only_one_object_is_an_object(spark):
    good = ['{"id": 7}', ' {"id": 7, "a": [1, {"b": 0}]}\n', "{}"]
    # deliberately corrupted for the test
    bad = ['{"id": 7} junk}', '{"id": 7}{"id": 8}', '{"id": 7},{"id": 8}', '{"id": 7},0,{"id": 8}', '{"id": 7},0]}', "[1]", "7", "", '{"id": 7']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", J.parse_object(F.col("t")).isNotNull().alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == set(good)


def test_generated_telemetry_begins_at_the_start_time(spark, small):
    first = generate.generate_telemetry(spark, small, n=3).orderBy("row_id").first()
    assert first.timestamp == dt.datetime(2026, 3, 1)


def test_unlisted_partitions_replay_from_their_beginning(spark, small):
    every = {r.partition: r.first for r in log.telemetry_log(spark, small).groupBy("partition").agg(F.min("offset").alias("first")).collect()}
    start = every[0] + 50
    got = {r.partition: r.first for r in log.log_replay(spark, small, {0: start}).groupBy("partition").agg(F.min("offset").alias("first")).collect()}
    assert got == every | {0: start}


def test_fields_that_the_writer_lacked_take_the_default(spark, small):
    versions = telemetry.telemetry_versions(spark, small)
    reader = replace(versions[1], fields=tuple(
        replace(f, has_default=True, default=50) if f.name == "humidity" else f for f in versions[1].fields))
    rows = telemetry.readings(spark, small)
    read = telemetry.read_as(rows, reader, versions).join(rows.select("partition", "offset", "version", F.col("humidity").alias("written")), ["partition", "offset"])
    assert read.where("version = 1").count() > 0
    assert read.where("not (humidity <=> if(version = 1, 50, written))").count() == 0


def test_sales_load_in_halves_and_again(spark, medium, tmp_path):
    records = sales.sales_records(spark, medium)
    half = records.approxQuantile("offset", [0.5], 0.0)[0]
    place = f"{tmp_path}/table", f"{tmp_path}/rejects"
    for part in (records.where(F.col("offset") <= half), records.where(F.col("offset") > half), records):
        sales.load_sales(spark, part, *place, load_time=F.date_trunc("second", F.col("timestamp")))
    columns = ["partition", "offset", "transaction_id", "reason"]
    whole, rejects = sales.sales_load_rejects(spark, medium), spark.read.parquet(place[1])
    assert rejects.count() == whole.count() == rejects.select("topic", "partition", "offset").distinct().count()
    assert rejects.where("reason != 'duplicate_key'").select(columns).exceptAll(whole.where("reason != 'duplicate_key'")).count() == 0
    assert sales.ParquetTable(spark, place[0]).read().count() == sales.sales_load(spark, medium).count()


def test_a_damaged_position_is_an_error_and_a_missing_one_the_beginning(spark, tmp_path):
    reader = NamedReader(spark, str(tmp_path), "reader")
    assert reader.position() is None and unless_missing(lambda: spark.read.parquet(f"{tmp_path}/none")) is None
    records = lambda *rows: spark.createDataFrame(rows, SCHEMAS["telemetry_records"])
    row = lambda partition, offset: (None, None, "t", partition, offset, dt.datetime(2026, 3, 1), 0, None)
    log.replay_next(records(row(0, 5), row(1, 9)), reader)
    log.replay_next(records(row(0, 5), row(1, 9), row(0, 7)), reader)
    assert reader.position() == {"0": 8, "1": 10}
    Path(tmp_path, "damaged", "positions").mkdir(parents=True)
    Path(tmp_path, "damaged", "positions", "part-0.txt").write_text("not an entry")
    with pytest.raises(Exception):
        NamedReader(spark, str(tmp_path), "damaged").position()


def test_a_sales_load_that_broke_off_goes_on(spark, small, tmp_path):
    records = sales.sales_records(spark, small)
    load = lambda quarantine: sales.load_sales(spark, records, f"{tmp_path}/table", str(quarantine),
                                               load_time=F.date_trunc("second", F.col("timestamp")))
    Path(tmp_path, "file").write_text("stands where a folder should be")
    with pytest.raises(Exception):  # the table is written by then, the quarantine isn't
        load(tmp_path / "file" / "rejects")
    for _ in range(2):
        load(tmp_path / "rejects")
    columns = ["partition", "offset", "transaction_id", "reason"]
    rows = lambda df: sorted(map(tuple, df.select(*columns).collect()), key=repr)
    assert rows(spark.read.parquet(f"{tmp_path}/rejects")) == rows(sales.sales_load_rejects(spark, small))
    assert sales.ParquetTable(spark, f"{tmp_path}/table").read().count() == sales.sales_load(spark, small).count() > 0
