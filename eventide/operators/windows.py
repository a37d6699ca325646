"""Event-time windows with a grace period, as a stream processor applies them.

A record is late when its window closed more than ``grace`` before the
partition's stream time, the greatest timestamp seen so far in that log
partition. In batch this is replayed exactly: stream time is a running
maximum along the offsets of each partition (computed block-wise, see
:mod:`eventide.operators.scans`), so lateness does not depend on how the
log happens to be split into files or tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scans import DEFAULT_BLOCK, running_max

ONE_MINUTE = "1 minute"
# Default grace of the windowed aggregate: one day less the window size.
DEFAULT_GRACE_MINUTES = 1439


def with_window(df: DataFrame, time: str, size: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window."""
    w = F.window(F.col(time), size)
    return df.withColumns({"window_start": w["start"], "window_end": w["end"]})


def with_stream_time(df: DataFrame, partition: str = "partition", position: str = "offset",
                     time: str = "timestamp", out: str = "stream_time",
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add each record's stream time: max ``time`` over its partition up to its position."""
    return running_max(df.withColumn("_us", F.unix_micros(F.col(time))), [partition], position, "_us",
                       "_stream_us", block_size).withColumn(out, F.timestamp_micros("_stream_us")) \
        .drop("_us", "_stream_us")


def is_late(grace_minutes: int = DEFAULT_GRACE_MINUTES, window_end: str = "window_end",
            stream_time: str = "stream_time") -> Column:
    return (F.col(window_end) + F.expr(f"INTERVAL {int(grace_minutes)} MINUTES")) <= F.col(stream_time)


def seeded_max(value: str, seed: int | None = 0) -> Column:
    """Maximum folded from ``seed``: an all-below-seed window yields the seed."""
    m = F.max(F.col(value))
    return m if seed is None else F.greatest(F.lit(seed), m)


def tumbling_max(df: DataFrame, keys: Sequence[str], value: str, seed: int | None = 0,
                 out: str = "max_value") -> DataFrame:
    """Seeded maximum per key and window (``window_start``/``window_end`` present)."""
    return (df.groupBy(*keys, "window_start", "window_end")
            .agg(seeded_max(value, seed).cast(df.schema[value].dataType).alias(out)))


def running_window_max(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                       seed: int | None = 0, out: str = "running_max") -> DataFrame:
    """The aggregate's value after each record, in ``order`` within its key and window."""
    w = (Window.partitionBy(*keys, "window_start").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    m = F.max(F.col(value)).over(w)
    return df.withColumn(out, (m if seed is None else F.greatest(F.lit(seed), m))
                         .cast(df.schema[value].dataType))
