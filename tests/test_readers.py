"""Named readers over a log and a table that grow between runs, with a run that breaks off."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans import log, sales
from eventide.sources.log import start_offset_filter
from eventide.sources.offsets import NamedReader
from eventide.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def records(spark, positions):
    rows = [(b"k", str(o).encode(), "t", p, o, T0, 0, None) for p, o in positions]
    return spark.createDataFrame(rows, SCHEMAS["telemetry_records"])


def delivered(df) -> list[tuple]:
    return sorted((r.partition, r.offset) for r in df.collect())


def test_each_record_is_delivered_once_whatever_breaks(spark, tmp_path):
    reader = NamedReader(spark, str(tmp_path), "a")
    first, later = [(0, 3), (0, 4), (0, 4), (1, 0)], [(0, 5), (2, 0), (1, 0)]
    assert delivered(log.replay_next(records(spark, first), reader, {0: 4})) == [(0, 4), (1, 0)]

    class Stop(Exception):
        pass

    def stop(position, rows):
        raise Stop

    with pytest.raises(Stop):  # output written, position not committed
        reader.run(lambda position: records(spark, later), stop)
    assert delivered(log.replay_next(records(spark, first + later), reader)) == [(0, 5), (2, 0)]
    assert delivered(log.replay_next(records(spark, first + later), reader)) == []
    assert delivered(reader.deliveries()) == [(0, 4), (0, 5), (1, 0), (2, 0)]
    other = NamedReader(spark, str(tmp_path), "b")
    assert delivered(log.replay_next(records(spark, first + later), other)) == [(0, 3), (0, 4), (0, 5), (1, 0), (2, 0)]


def test_start_offsets_reach_the_scan(spark, tmp_path):
    records(spark, [(0, 1), (1, 1)]).write.parquet(f"{tmp_path}/log")
    plan = spark.read.parquet(f"{tmp_path}/log").filter(start_offset_filter({0: 5}))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(offset,5)" in plan.split("PushedFilters:")[1]


def test_ranges_of_sales_meet_without_gap_or_overlap(spark, tmp_path):
    rows = [(f"tx{s}", "p", "seeds", 1, None, T0 + dt.timedelta(seconds=s)) for s in range(10)]
    table = spark.createDataFrame(rows, "transaction_id string, product_id string, category string, quantity int, "
                                        "price decimal(10,2), timestamp timestamp")
    reader = NamedReader(spark, str(tmp_path), "sales")
    times = lambda df: sorted(r.timestamp.second for r in df.collect())
    assert times(sales.read_new_sales(table, reader, "2026-03-01 00:00:04", "2026-03-01 00:00:01")) == [2, 3, 4]
    assert times(sales.read_new_sales(table, reader, "2026-03-01 00:00:04")) == []
    assert times(sales.read_new_sales(table, reader, "2026-03-01 00:00:07")) == [5, 6, 7]
    assert {r.key for r in reader.deliveries().collect()} == {f"tx{s}" for s in range(2, 8)}
