"""Synthetic tables and streams from annotated schemas.

Each field has a generation rule: a sequence, a uniform range (upper bound
exclusive), a pick from a list of options, or a pattern of literals and
character classes. Every value is a column expression over a 64-bit hash of
``(seed, field, row_id)``, so a row depends only on the seed and its row id:
the same parameters give the same rows however the range is partitioned,
and a stream numbering rows from 0 gives exactly the batch rows.

Field types follow the subject's registered schema; the rules below are the
generator annotations of each data set.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.avro import encode_framed
from eventide.operators.changelog import latest_by_key
from eventide.session import run_dir
from eventide.sinks.log import end_offsets
from eventide.sources.registry import RecordSchema, latest_version, version_number
from eventide.sources.tables import HEADERS_TYPE, read_table

TELEMETRY_TOPIC = "temperature-telemetry"

# Generator annotations of the device data set.
DEVICE_RULES = {
    "id": ("sequence", 1, 1, 100),
    "serial": ("pattern", "SN[A-Z0-9]{8}"),
    "firmware": ("options", ["v1.2.3", "v1.3.1", "v2.0.0-beta", "v2.1.4", "v3.0.0"]),
    "model": ("options", ["TEMP-SENSOR-PRO", "ENV-MONITOR-3000", "CLIMATE-GUARD-X1",
                          "SMART-THERMO-V2", "IoT-CLIMA-LITE"]),
    "temperature_threshold": ("range", 35, 40),
    "latitude": ("options", [52.52, 48.86, 51.51, 41.39, 48.21, 59.44, 52.23, 50.85, 55.76,
                             38.72, 44.84, 37.98, 42.70, 50.08, 53.35]),
    "longitude": ("options", [13.41, 2.35, -0.13, -2.17, 16.37, 24.75, 21.01, 4.35, 37.62,
                              -9.14, 20.47, 23.72, 23.32, 4.35, -6.26]),
}

# Generator annotations of the telemetry data set.
TELEMETRY_RULES = {
    "id": ("sequence", 1, 1, 100),
    "temperature": ("range", 10, 45),
}

# Generator annotations of the sales data set.
SALES_RULES = {
    "transaction_id": ("pattern", "tx[1-9]{5}"),
    "product_id": ("pattern", "prod_[1-9]{3}"),
    "category": ("options", ["fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil"]),
    "quantity": ("range", 1, 10),
    "price": ("range", 10.0, 200.0),
}

# The preset users data set.
USERS_RULES = {
    "registertime": ("range", 1487715775521, 1519273364600),
    "userid": ("pattern", "User_[1-9]"),
    "regionid": ("pattern", "Region_[1-9]"),
    "gender": ("options", ["MALE", "FEMALE", "OTHER"]),
}

_CLASS = re.compile(r"\[([^\]]+)\](?:\{(\d+)\})?")


def _hash(seed: int, field: str, row_id: Column, part: int = 0) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(field), F.lit(part), row_id)


def _alphabet(cls: str) -> str:
    chars, i = [], 0
    while i < len(cls):
        if i + 2 < len(cls) and cls[i + 1] == "-":
            chars.extend(chr(c) for c in range(ord(cls[i]), ord(cls[i + 2]) + 1))
            i += 3
        else:
            chars.append(cls[i])
            i += 1
    return "".join(chars)


def pattern_column(pattern: str, seed: int, field: str, row_id: Column) -> Column:
    """A string matching ``pattern``: literals and ``[class]{n}`` runs."""
    parts, pos, k = [], 0, 0
    for m in _CLASS.finditer(pattern):
        if m.start() > pos:
            parts.append(F.lit(pattern[pos:m.start()]))
        alphabet = F.array(*[F.lit(c) for c in _alphabet(m.group(1))])
        size = len(_alphabet(m.group(1)))
        for _ in range(int(m.group(2) or 1)):
            h = _hash(seed, field, row_id, k + 1)
            parts.append(F.element_at(alphabet, (F.pmod(h, F.lit(size)) + 1).cast("int")))
            k += 1
        pos = m.end()
    if pos < len(pattern):
        parts.append(F.lit(pattern[pos:]))
    return F.concat(*parts)


def rule_column(rule: tuple, seed: int, field: str, row_id: Column, spark_type: str) -> Column:
    kind = rule[0]
    h = _hash(seed, field, row_id)
    if kind == "sequence":
        start, step, top = rule[1], rule[2], rule[3]
        period = (top - start) // step + 1
        value = F.lit(start) + F.lit(step) * F.pmod(row_id, F.lit(period))
    elif kind == "range":
        lo, hi = rule[1], rule[2]
        if isinstance(lo, float) or isinstance(hi, float):
            # Whole cents in [lo, hi): always a float strictly below hi.
            cents = int(round((hi - lo) * 100))
            value = (F.lit(int(round(lo * 100))) + F.pmod(h, F.lit(cents))) / F.lit(100)
        else:
            value = F.lit(lo) + F.pmod(h, F.lit(hi - lo))
    elif kind == "options":
        opts = rule[1]
        value = F.element_at(F.array(*[F.lit(o) for o in opts]),
                             (F.pmod(h, F.lit(len(opts))) + 1).cast("int"))
    elif kind == "pattern":
        value = pattern_column(rule[1], seed, field, row_id)
    else:
        raise ValueError(f"unknown rule {kind!r}")
    return value.cast(spark_type)


def generate(spark: SparkSession, schema: RecordSchema, rules: dict, n: int, seed: int,
             row_id: Column | None = None, base: DataFrame | None = None) -> DataFrame:
    """Rows ``row_id`` 0..n-1 with one column per schema field, by its rule."""
    from eventide.functions.avro import spark_type
    df = base if base is not None else spark.range(0, int(n)).withColumnRenamed("id", "row_id")
    rid = row_id if row_id is not None else F.col("row_id")
    cols = [rule_column(rules[f.name], seed, f.name, rid, spark_type(f)).alias(f.name)
            for f in schema.fields if f.name in rules]
    return df.select(F.col("row_id").cast("bigint").alias("row_id"), *cols)


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "schema_versions")


def append_records(records: DataFrame, path: str, topic: str) -> None:
    """Append generated records to partition 0 of the log at ``path``, in the order of their row ids.

    Offsets go on after those that the log holds. A record without a timestamp gets one for its place.
    """
    first = end_offsets(records.sparkSession, path).filter("partition = 0").first()
    if "timestamp" not in records.columns:
        records = records.withColumn("timestamp", moment(F.col("row_id") * GAP_MILLIS, START))
    (records.withColumns({"topic": F.lit(topic), "partition": F.lit(0),
                          "offset": F.col("row_id") + (first["next_offset"] if first else 0)})
     .drop("row_id").write.mode("append").parquet(path))


def generate_devices(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42,
                     logs: str | None = None) -> DataFrame:
    """Synthetic device table from the annotated device schema.

    Each id's last row is also appended to the ``devices`` log in the folder ``logs`` (by default a new
    one) as JSON text under the id, as a compacted topic keeps it.
    """
    schema = latest_version(_registry(spark, data_dir), "devices-value")
    rows = generate(spark, schema, DEVICE_RULES, n, seed)
    changes = rows.select("row_id", F.col("id").cast("string").alias("key"), F.to_json(F.struct(*rows.columns[1:])).alias("value"))
    append_records(latest_by_key(changes, ["key"], order=["row_id"]), f"{logs or run_dir(spark, 'generate_devices')}/devices",
                   "devices")
    return rows


def generate_sales(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 42,
                   logs: str | None = None) -> DataFrame:
    """Synthetic sales transactions keyed by transaction id, also appended to the sales log in ``logs``."""
    schema = latest_version(_registry(spark, data_dir), "_transactions-value")
    rows = generate(spark, schema, SALES_RULES, n, seed)
    sales = rows.select("row_id", F.col("transaction_id").alias("key"), *[f.name for f in schema.fields])
    append_records(sales, f"{logs or run_dir(spark, 'generate_sales')}/_transactions", "_transactions")
    return sales


def generate_users(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 42,
                   logs: str | None = None) -> DataFrame:
    """The preset users data set with the fields of the first users schema, also appended to the users log in ``logs``."""
    schema = version_number(_registry(spark, data_dir), "users-value", 1)
    rows = generate(spark, schema, USERS_RULES, n, seed)
    users = rows.select("row_id", F.col("userid").alias("key"), *[f.name for f in schema.fields])
    append_records(users.withColumn("schema_id", F.lit(schema.schema_id).cast("long")),
                   f"{logs or run_dir(spark, 'generate_users')}/users", "users")
    return users


START = "2026-03-01 00:00:00"
GAP_MILLIS = 100  # consecutive rows are at most this far apart


def moment(millis: Column, start: str) -> Column:
    return F.timestamp_millis(F.unix_millis(F.to_timestamp(F.lit(start))) + millis)


def telemetry_rows(rows: DataFrame, schema: RecordSchema, seed: int, start: str) -> DataFrame:
    """Telemetry columns for a frame with ``row_id``: key, id, temperature, timestamp.

    Row 0 is stamped ``start``, row i ``start + i * GAP/2 + jitter`` with jitter in
    [0, GAP/2), so timestamps never decrease and neighbours are under GAP apart.
    """
    half = GAP_MILLIS // 2
    jitter = F.when(F.col("row_id") == 0, 0).otherwise(F.pmod(_hash(seed, "timestamp", F.col("row_id")), F.lit(half)))
    millis = F.col("row_id") * F.lit(half) + jitter
    body = generate(None, schema, TELEMETRY_RULES, 0, seed, base=rows)
    return body.select("row_id", F.col("id").cast("string").alias("key"), "id", "temperature",
                       moment(millis, start).alias("timestamp"))


def generate_telemetry(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 42,
                       start: str = START, logs: str | None = None) -> DataFrame:
    """Synthetic telemetry readings, also appended to the telemetry log in ``logs`` as framed records."""
    schema = version_number(_registry(spark, data_dir), "temperature-telemetry-value", 1)
    rows = spark.range(0, int(n)).withColumnRenamed("id", "row_id")
    generated = telemetry_rows(rows, schema, seed, start)
    append_records(telemetry_records(generated, schema), f"{logs or run_dir(spark, 'generate_telemetry')}/{TELEMETRY_TOPIC}",
                   TELEMETRY_TOPIC)
    return generated


def telemetry_records(generated: DataFrame, schema: RecordSchema) -> DataFrame:
    """Generated readings as log records: key bytes and a value framed under ``schema``."""
    return generated.select(
        "row_id", F.encode("key", "UTF-8").alias("key"), encode_framed(schema).alias("value"), "timestamp",
        F.lit(0).alias("timestampType"), F.lit(None).cast(HEADERS_TYPE).alias("headers"))
