"""Maximum temperature per device per minute, with late records dropped.

Windows are tumbling, one minute, epoch-aligned, over the record timestamp.
The maximum is folded from 0, so a window of only negative readings reports
0. A record whose window ended more than a day (less the window) before its
partition's stream time arrives too late and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import (DEFAULT_GRACE_MINUTES, ONE_MINUTE, is_late, running_window_max,
                                        tumbling_max, with_stream_time, with_window)
from eventide.plans import telemetry as TT
from eventide.session import run_dir, stored
from eventide.sinks.log import publish

MAX_TOPIC = "temperature-telemetry-max"


def windowed_readings(keyed: DataFrame, size: str = ONE_MINUTE,
                      grace_minutes: int = DEFAULT_GRACE_MINUTES) -> DataFrame:
    """Keyed readings with window bounds, stream time and the late flag."""
    timed = with_stream_time(with_window(keyed, "timestamp", size))
    return timed.withColumn("late", is_late(grace_minutes))


def window_max_of(keyed: DataFrame, size: str = ONE_MINUTE,
                  grace_minutes: int = DEFAULT_GRACE_MINUTES) -> DataFrame:
    kept = windowed_readings(keyed, size, grace_minutes).filter(~F.col("late"))
    return tumbling_max(kept, ["key"], "temperature", seed=0, out="max_temperature")


def send_maxima(rows: DataFrame, topics: str) -> None:
    """Append stored maxima to their topic as decimal text under their key, in the order of windows."""
    placed = rows.withColumns({"timestamp": F.col("window_start"), "partition": F.hash("key"),
                               "offset": F.unix_millis("window_start")})
    publish(placed, topics, MAX_TOPIC, key=F.col("key"), value=F.col("max_temperature").cast("string"))


def window_max(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Zero-seeded max temperature per key and minute; late records dropped.

    Copies landed twice change neither a maximum nor a stream time, so the
    readings are not deduplicated first. Each maximum is appended to the
    topic of maxima as decimal text under its key, in the order of windows.
    """
    folder = run_dir(spark, MAX_TOPIC)
    rows = stored(window_max_of(TT.stored_keyed_readings(spark, data_dir, dedupe=False)), f"{folder}/rows")
    send_maxima(rows, topics or folder)
    return rows


def window_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running maximum after each kept reading, before any merging of updates."""
    kept = windowed_readings(TT.stored_keyed_readings(spark, data_dir)).filter(~F.col("late"))
    out = running_window_max(kept, ["key"], "temperature", ["timestamp", "partition", "offset"])
    return out.select("key", "window_start", "partition", "offset", "running_max")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed readings the windowed aggregate drops for arriving after the grace period."""
    timed = windowed_readings(TT.stored_keyed_readings(spark, data_dir))
    return (timed.filter(F.col("late"))
            .select("key", "partition", "offset", "timestamp", "window_start", "stream_time"))
