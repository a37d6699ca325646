"""User profiles from the ``users`` topic: table loads, latest profile, newest users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.changelog import latest_by_key
from eventide.session import run_dir
from eventide.sinks.tables import Column, ParquetTable, TableSpec, constraint_reason, table_name
from eventide.sources.log import distinct_records
from eventide.sources.registry import latest_version, version_number
from eventide.sources.tables import read_table

SUBJECT = "users-value"
TOPIC = "users"
V2_TEMPLATE = "${topic}_v2"
USER_FIELDS = ["registertime", "userid", "regionid", "gender"]
NULL_FIELD = "null_field"


def user_table_spec(name: str, registertime_type: str = "BIGINT") -> TableSpec:
    """The users sink table: every field NOT NULL, as created from the schema."""
    return TableSpec(name, (Column("registertime", registertime_type, False),
                            Column("userid", "STRING", False), Column("regionid", "STRING", False),
                            Column("gender", "STRING", False)))


def spec_from_schema(schema, name: str) -> TableSpec:
    """A sink table created from a registered record schema: required fields NOT NULL."""
    from eventide.functions.avro import spark_type
    return TableSpec(name, tuple(Column(f.name, spark_type(f), f.nullable) for f in schema.fields))


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, data_dir, "user_records"))


def checked_users(records: DataFrame, spec: TableSpec, registertime=None) -> DataFrame:
    """Records with their load values and the first failing constraint (``reason``)."""
    rt = registertime if registertime is not None else F.col("registertime")
    rows = records.select("topic", "partition", "offset", rt.alias("registertime"), "userid", "regionid", "gender")
    return rows.withColumn("reason", constraint_reason(spec))


def accepted_users(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(*USER_FIELDS)


def load_users(spark: SparkSession, records: DataFrame, location: str, quarantine: str,
               spec: TableSpec, registertime=None) -> DataFrame:
    """Create the table if missing, append accepted rows, quarantine the rest; return the table."""
    table = ParquetTable(spark, location)
    table.create_if_missing(spec)
    checked = checked_users(records, spec, registertime)
    table.append(accepted_users(checked))
    (checked.filter(F.col("reason").isNotNull())
     .select("topic", "partition", "offset", "reason").write.mode("append").parquet(quarantine))
    return table.read()


def users_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load of the users topic appends (plain insert: one row per record)."""
    spec_schema = version_number(read_table(spark, data_dir, "schema_versions"), SUBJECT, 1)
    spec = spec_from_schema(spec_schema, TOPIC)
    return accepted_users(checked_users(user_records(spark, data_dir), spec))


def users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users topic loaded into a users table created from the schema, one row per record; rejects go to quarantine."""
    folder = run_dir(spark, "users_load")
    schema = version_number(read_table(spark, data_dir, "schema_versions"), SUBJECT, 1)
    return load_users(spark, user_records(spark, data_dir), f"{folder}/{TOPIC}", f"{folder}/quarantine",
                      spec_from_schema(schema, TOPIC))


def users_v2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users topic at its latest schema version (registration time as a timestamp), loaded into ``users_v2``."""
    folder = run_dir(spark, "users_v2_load")
    schema = latest_version(read_table(spark, data_dir, "schema_versions"), SUBJECT)
    spec = spec_from_schema(schema, table_name(V2_TEMPLATE, TOPIC))
    rt_field = schema.field("registertime")
    rt = (F.timestamp_millis(F.col("registertime")) if rt_field.logical == "timestamp-millis"
          else F.col("registertime"))
    return load_users(spark, user_records(spark, data_dir), f"{folder}/{spec.name}", f"{folder}/quarantine", spec, rt)


def newest_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest registrations; ties broken by userid, regionid, gender."""
    order = [F.col("registertime").desc(), F.col("userid"), F.col("regionid"), F.col("gender")]
    top = rows.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so a window without partitioning is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    at = F.timestamp_millis(F.col("registertime"))
    wall = F.expr("timestampadd(MILLISECOND, registertime, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return ranked.select("rank", "registertime", at.alias("registered_at"),
                         F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSS").alias("registered_text"),
                         "userid", "regionid", "gender")


def newest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent registrations in the loaded users table."""
    return newest_of(users_load_rows(spark, data_dir))


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per userid: the users topic read as a table."""
    records = read_table(spark, data_dir, "user_records").filter(F.col("userid").isNotNull())
    latest = latest_by_key(records, ["userid"],
                           columns=["timestamp", "partition", "offset", "schema_id", "registertime",
                                    "regionid", "gender"])
    return latest.select("userid", "schema_id", "registertime", "regionid", "gender",
                         F.col("timestamp").alias("updated_at"))


# ----------------------------------------------------------------- routing

ROUTES = (("user_records", "${topic}"), ("user_records", "${topic}_v2"),
          ("transaction_records", "sales_transactions"))


def routing_of(tables: dict[str, DataFrame], routes=ROUTES) -> DataFrame:
    """Per route and topic: the target table the template names and the records routed."""
    parts = []
    for source, template in routes:
        counts = (distinct_records(tables[source].select("topic", "partition", "offset"))
                  .groupBy("topic").agg(F.count(F.lit(1)).alias("records")))
        target = F.replace(F.lit(template), F.lit("${topic}"), F.col("topic"))
        parts.append(counts.select(F.lit(template).alias("template"), "topic",
                                   target.alias("target_table"), "records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target tables of the users and sales sinks and the records routed to each."""
    tables = {name: read_table(spark, data_dir, name) for name in {s for s, _ in ROUTES}}
    return routing_of(tables)


# Reference SQL (DuckDB) of users_load, for tests.
USERS_LOAD_SQL = """
SELECT registertime, userid, regionid, gender
FROM (SELECT DISTINCT topic, "partition", "offset", registertime, userid, regionid, gender FROM user_records)
WHERE registertime IS NOT NULL AND userid IS NOT NULL AND regionid IS NOT NULL AND gender IS NOT NULL
"""

# Reference SQL (DuckDB) of users_latest, for tests.
USERS_LATEST_SQL = """
SELECT userid, schema_id, registertime, regionid, gender, "timestamp" AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM user_records WHERE userid IS NOT NULL) WHERE rn = 1
"""

# Reference SQL (DuckDB) of topic_routing, for tests.
TOPIC_ROUTING_SQL = """
WITH u AS (SELECT topic, count(DISTINCT ("partition", "offset")) AS records FROM user_records GROUP BY topic),
     t AS (SELECT topic, count(DISTINCT ("partition", "offset")) AS records FROM transaction_records GROUP BY topic)
SELECT '${topic}' AS template, topic, topic AS target_table, records FROM u
UNION ALL SELECT '${topic}_v2', topic, topic || '_v2', records FROM u
UNION ALL SELECT 'sales_transactions', topic, 'sales_transactions', records FROM t
"""

# Reference SQL (DuckDB) of newest_users, for tests.
NEWEST_USERS_SQL = """
WITH l AS (""" + USERS_LOAD_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY registertime DESC, userid, regionid, gender) AS INTEGER) AS rank,
       registertime, epoch_ms(registertime) AS registered_at,
       strftime(epoch_ms(registertime), '%Y-%m-%d %H:%M:%S.%g') AS registered_text, userid, regionid, gender
FROM l ORDER BY rank LIMIT 10
"""
