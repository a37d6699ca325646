"""Log maintenance jobs: positions, replay, placement, de-duplication, compaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.headers import append_header
from eventide.functions.keyhash import key_partition, murmur2
from eventide.operators.changelog import latest_by_key
from eventide.operators.numbering import numbered
from eventide.operators.scans import running_count
from eventide.session import run_dir, stored
from eventide.sources.log import distinct_log, distinct_records, start_offset_filter
from eventide.sources.offsets import NamedReader
from eventide.sources.tables import BINARY_LOG_SCHEMA, read_table

ENVELOPE = [f.name for f in BINARY_LOG_SCHEMA.fields]
REPLAY_COLUMNS = ["partition", "offset", "key", "value", "timestamp", "headers"]


def telemetry_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_records")


def offsets_of(log: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, gaps, next offset and time range."""
    records = distinct_records(log.select("topic", "partition", "offset", "timestamp"))
    stats = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), F.max("offset").alias("latest_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    return stats.select(
        "topic", "partition", "earliest_offset", "latest_offset", "records",
        (F.col("latest_offset") - F.col("earliest_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("latest_offset") + 1).alias("next_offset"), "first_timestamp", "last_timestamp")


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges and gaps of each telemetry partition."""
    return offsets_of(telemetry_log(spark, data_dir))


def replay_of(log: DataFrame, starts: Mapping[int, int] | None = None,
              default_start: int | None = None) -> DataFrame:
    """Records from each partition's start offset, each delivered once.

    ``starts`` maps partitions to their first offset; others begin at
    ``default_start`` or, if that is None, at their earliest offset.
    """
    cond = start_offset_filter(starts)
    if default_start is not None:
        listed = F.col("partition").isin(list(starts or {}))
        cond = F.when(listed, cond).otherwise(F.col("offset") >= F.lit(int(default_start)))
    return distinct_log(log.filter(cond)).select(*REPLAY_COLUMNS)


def replay_next(log: DataFrame, reader: NamedReader, starts: Mapping[int, int] | None = None,
                default_start: int | None = None) -> DataFrame:
    """Deliver what ``reader`` has not seen yet and commit its next offsets with it.

    On its first run it begins at ``starts`` and ``default_start``, as :func:`replay_of` does.
    """
    def unseen(position: dict | None) -> DataFrame:
        if position is None:
            return replay_of(log, starts, default_start)
        return replay_of(log, {int(p): o for p, o in position.items()})

    def next_offsets(position: dict | None, delivered: DataFrame) -> dict:
        ends = delivered.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()
        first = {str(p): int(o) for p, o in (starts or {}).items()}
        return {**(position or first), **{str(r["partition"]): r["next"] for r in ends}}

    return reader.run(unseen, next_offsets)


def log_replay(spark: SparkSession, data_dir: str, starts: Mapping[int, int] | None = None,
               default_start: int | None = 1000, reader: str = "replay", readers: str | None = None) -> DataFrame:
    """The telemetry log replayed from ``starts``, or from ``default_start`` of every partition without them.

    The named reader's position is kept in the folder ``readers``; running it again there delivers only
    what is new. By default the folder is a new one.
    """
    named = NamedReader(spark, readers or run_dir(spark, "log_replay"), reader)
    return replay_next(telemetry_log(spark, data_dir), named, starts, default_start if starts is None else None)


def key_partitions_of(log: DataFrame, partitions: int = 3) -> DataFrame:
    """Each distinct key's MurmurHash2, producer partition and record count."""
    keyed = distinct_records(log.filter(F.col("key").isNotNull()).select("key", "topic", "partition", "offset"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    hashed = counts.withColumn("hash", murmur2("key"))
    return hashed.select("key", "hash", key_partition(F.col("hash"), partitions).alias("partition"), "records")


def key_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer partition of every telemetry key over three partitions."""
    return key_partitions_of(telemetry_log(spark, data_dir))


def round_robin_of(log: DataFrame, partitions: int = 3) -> DataFrame:
    """Records dealt over ``partitions`` in turn, in log order, ignoring keys.

    Log order is ``(partition, offset)``; ``seq`` numbers the records from 0
    and the placement is ``seq mod partitions``. The numbering is block-wise
    (a count per partition, then per offset block), never a global sort.
    """
    records = distinct_records(log.select("key", "topic", "partition", "offset"))
    ranked = running_count(records, ["partition"], "offset", "_rank")
    sizes = records.groupBy("partition").agg(F.count(F.lit(1)).alias("_n"))
    # One row per log partition: a window without partitioning is fine here.
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("partition", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    seq = ranked.join(F.broadcast(before), "partition").withColumn("seq", F.col("_before") + F.col("_rank"))
    return seq.select("partition", "offset", "key", "seq",
                      F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("placed_partition"))


def round_robin_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-robin placement of the telemetry records over three partitions."""
    return round_robin_of(telemetry_log(spark, data_dir))


def repartition_of(log: DataFrame, partitions: int, folder: str) -> DataFrame:
    """All records with ``new_partition`` and ``new_offset`` in a log of ``partitions`` partitions.

    A key's records share the partition that a default producer would choose; keyless ones go by their old
    partition. New offsets follow the records' time.
    """
    by_key = key_partition(murmur2("key"), partitions)
    records = distinct_log(log).withColumn(
        "new_partition", F.coalesce(by_key, F.pmod(F.col("partition"), F.lit(partitions))).cast("int"))
    return numbered(records, ["new_partition"], ["timestamp", "partition", "offset"], folder, "new_offset")


def telemetry_repartition(spark: SparkSession, data_dir: str, partitions: int = 6) -> DataFrame:
    """Old and new position of every telemetry record, written as a new log with more partitions."""
    folder = run_dir(spark, "telemetry_repartition")
    moved = repartition_of(telemetry_log(spark, data_dir), partitions, f"{folder}/positions")
    moved.select("key", "value", "topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"),
                 "timestamp", "timestampType", "headers").write.parquet(f"{folder}/log")
    return moved.select("partition", "offset", "key", "new_partition", "new_offset")


def deliveries_of(log: DataFrame) -> DataFrame:
    """One row per delivery: records equal in key, value and timestamp are one.

    The first copy by (partition, offset) is kept and ``copies`` counts the
    distinct records merged. Grouping treats null as equal to null.
    """
    records = distinct_records(log.select("key", "value", "timestamp", "topic", "partition", "offset"))
    grouped = records.groupBy("key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                          "key", "timestamp", "copies")


def deduplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry log without landed copies and producer retries."""
    return deliveries_of(telemetry_log(spark, data_dir))


def tag_client_header(spark: SparkSession, data_dir: str, client: str = "spark") -> DataFrame:
    """Each record's headers with ``client`` appended, existing headers kept in order."""
    records = distinct_records(telemetry_log(spark, data_dir).select("topic", "partition", "offset", "headers"))
    return records.select("partition", "offset", append_header("client", client).alias("headers"))


def compact_log_of(log: DataFrame) -> DataFrame:
    """Each (partition, key)'s last record by offset, all envelope columns unchanged.

    Copies landed twice are identical, so whichever survives the aggregate
    is the record; no separate de-duplication is needed.
    """
    keyed = log.filter(F.col("key").isNotNull())
    return latest_by_key(keyed, ["partition", "key"], order=["offset"]).select(*ENVELOPE)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry log as a compacted topic retains it, written as a new log."""
    return stored(compact_log_of(telemetry_log(spark, data_dir)), f"{run_dir(spark, 'compact_log')}/log")


# Reference SQL (DuckDB) of partition_offsets, for tests.
PARTITION_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM telemetry_records)
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") AS latest_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing,
       max("offset") + 1 AS next_offset, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM r GROUP BY topic, "partition"
"""

# Reference SQL (DuckDB) of tag_client_header, for tests.
TAG_CLIENT_HEADER_SQL = """
SELECT "partition", "offset",
       list_append(coalesce(headers, []), {'key': 'client', 'value': 'spark'::BLOB}) AS headers
FROM (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", headers FROM telemetry_records)
"""
