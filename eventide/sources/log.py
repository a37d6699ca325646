"""Reading message logs: Kafka topics or Parquet folders of landed records.

A log is identified record by record by ``(topic, partition, offset)``.
Landing is at least once, so a record can be stored twice; those copies are
whole-row equal and collapse to one with :func:`distinct_records`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir, stored
from eventide.sources.tables import BINARY_LOG_SCHEMA

RECORD_ID = ("topic", "partition", "offset")


def read_log(spark: SparkSession, path: str, schema=BINARY_LOG_SCHEMA) -> DataFrame:
    """Read a landed log folder (or file) with its fixed envelope schema."""
    return spark.read.schema(schema).parquet(path)


def read_log_stream(spark: SparkSession, path: str, schema=BINARY_LOG_SCHEMA,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log folder as a stream; each new file is new records."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, *,
               starting_offsets: str | Mapping[int, int] = "earliest",
               stream: bool = False, extra_options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic with Spark's Kafka source (needs the Kafka connector).

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a mapping from
    partition to the first offset to deliver. The result has the same
    envelope columns as :data:`BINARY_LOG_SCHEMA`.
    """
    if isinstance(starting_offsets, Mapping):
        starting = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        starting = starting_offsets
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies landed twice collapse.

    Copies are whole-row equal, so whichever survives is the record. The
    shuffle is on the record id, which no hot key can skew.
    """
    return df.dropDuplicates(list(RECORD_ID))


def over_all_cores(scan: DataFrame) -> DataFrame:
    """A scanned table that comes in fewer parts than there are cores, dealt over all of them.

    For work that costs much more than reading. Large tables have more parts and stay as they are.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def distinct_log(log: DataFrame) -> DataFrame:
    """:func:`distinct_records` for a stored log: only records that landed twice are shuffled with their values.

    Their ids are found first and stored. They are few, so Spark sees from the size of that table that it can
    broadcast it, and falls back to a shuffled join if they are many.
    """
    ids = list(RECORD_ID)
    twice = stored(log.groupBy(*ids).count().filter("count > 1").select(*ids),
                   f"{run_dir(log.sparkSession, 'repeated_records')}/ids")
    once = over_all_cores(log).join(twice, ids, "left_anti").select(*log.columns)
    return once.unionByName(log.join(twice, ids, "left_semi").dropDuplicates(ids).select(*log.columns))


def start_offset_filter(starts: Mapping[int, int] | None) -> Column:
    """Predicate ``offset >= start`` of the record's partition.

    Partitions missing from ``starts`` begin at their earliest offset, so
    ``None`` keeps the whole log. Plain comparisons joined by OR, which the
    Parquet scan takes as a pushed filter.
    """
    if not starts:
        return F.lit(True)
    kept = ~F.col("partition").isin([int(p) for p in starts])
    for partition, offset in sorted(starts.items()):
        kept |= (F.col("partition") == F.lit(int(partition))) & (F.col("offset") >= F.lit(int(offset)))
    return kept


def utf8_key(col: str | Column = "key") -> Column:
    """Record key bytes as UTF-8 text; null when the record has no key."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
