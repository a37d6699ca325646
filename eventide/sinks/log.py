"""Writing log folders: the Parquet equivalent of producing to a topic.

Each new record goes to the partition a keyed producer would choose (or a
given one), and offsets continue from the folder's end offsets, numbered in
the order of the records' source positions. Numbering uses the block-wise
running count, so no partition is ever processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keyhash import key_partition, murmur2
from eventide.operators.scans import running_count
from eventide.session import unless_missing
from eventide.sources.tables import BINARY_LOG_SCHEMA, HEADERS_TYPE

ENVELOPE = [f.name for f in BINARY_LOG_SCHEMA.fields]


def end_offsets(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Next offset per partition of a log folder (empty if it does not exist yet), or before a micro-batch."""
    existing = unless_missing(lambda: spark.read.schema(BINARY_LOG_SCHEMA).parquet(path))
    if existing is None:
        return spark.range(0).select(F.col("id").cast("int").alias("partition"), F.col("id").alias("next_offset"))
    if before is not None:
        existing = existing.filter(F.col("batch_id") < before)
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def append_to_topic(spark: SparkSession, records: DataFrame, path: str, topic: str, *,
                    partitions: int = 3, keep_partition: bool = False, batch_id: int | None = None) -> None:
    """Append ``records`` (key, value, timestamp, headers, source_partition, source_offset) to a topic folder.

    Binary keys are placed by MurmurHash2 like a default producer (keyless
    records spread by source offset) unless ``keep_partition`` keeps
    ``source_partition``. Within a target partition, new offsets follow the
    source positions ``(source_offset, source_partition)``. Records of a
    micro-batch lie in a folder of their own: trying the batch again replaces
    them and gives them the same offsets.
    """
    if keep_partition:
        placed = records.withColumn("partition", F.col("source_partition").cast("int"))
    else:
        by_key = key_partition(murmur2("key"), partitions)
        spread = F.pmod(F.col("source_offset"), F.lit(partitions)).cast("int")
        placed = records.withColumn("partition", F.coalesce(by_key, spread))
    numbered = running_count(placed, ["partition"], "source_offset", "_seq",
                             tiebreak=["source_partition"])
    ends = end_offsets(spark, path, batch_id)
    out = (numbered.join(F.broadcast(ends), "partition", "left")
           .withColumn("offset", F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("_seq"))
           .select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp",
                   F.lit(0).alias("timestampType"), "headers"))
    if batch_id is None:
        out.write.mode("append").parquet(path)
    else:
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def publish(rows: DataFrame, topics: str, topic: str, *, key: Column, value: Column,
            headers: Column | None = None, batch_id: int | None = None) -> None:
    """Append one record per row to ``topic``, a folder under ``topics``.

    ``rows`` have the ``timestamp``, ``partition`` and ``offset`` of the record
    they come from; new offsets follow those positions. They are read more than
    once, so they should be stored.
    """
    headers = F.lit(None) if headers is None else headers
    records = rows.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"), "timestamp",
                          headers.cast(HEADERS_TYPE).alias("headers"), F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset"))
    append_to_topic(rows.sparkSession, records, f"{topics}/{topic}", topic, batch_id=batch_id)
