"""Fixed schemas of the landed logs and the schema registry, and readers for them.

Every log table carries the record envelope of Spark's Kafka source, so a
Parquet folder of landed records and a live topic are interchangeable.
Reading with a fixed schema (never inferring) keeps scans cheap and lets
Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

# Envelope of a log whose key and value are raw bytes (Kafka source schema).
BINARY_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADERS_TYPE),
])

# Envelope of a log whose key and value were landed as text (JSON values).
TEXT_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

USER_RECORDS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("schema_id", T.LongType()),
    T.StructField("registertime", T.LongType()),
    T.StructField("userid", T.StringType()),
    T.StructField("regionid", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

TRANSACTION_RECORDS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.FloatType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

CONSOLE_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMA_VERSIONS_SCHEMA = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("compatibility", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

# Landed tables of the farm-sensor platform and their fixed schemas.
SCHEMAS = {
    "telemetry_records": BINARY_LOG_SCHEMA,
    "device_changes": TEXT_LOG_SCHEMA,
    "user_records": USER_RECORDS_SCHEMA,
    "transaction_records": TRANSACTION_RECORDS_SCHEMA,
    "console_lines": CONSOLE_LINES_SCHEMA,
    "schema_versions": SCHEMA_VERSIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of newly arriving files.

    File streams watch a folder; a glob on the table's name lets the table
    be a single file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name) + "*")
