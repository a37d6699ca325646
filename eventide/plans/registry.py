"""Jobs over the schema registry: sink-table columns and compatibility audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.changelog import latest_by_key
from eventide.plans import telemetry as TT
from eventide.sources.registry import AvroField, RecordSchema, parse_record, subject_versions
from eventide.sources.tables import read_table

# Avro primitive to SQL column type, for auto-created sink tables.
SQL_TYPES = {"int": "INT", "long": "BIGINT", "float": "FLOAT", "double": "DOUBLE",
             "string": "STRING", "boolean": "BOOLEAN", "bytes": "BINARY"}
LOGICAL_SQL_TYPES = {"timestamp-millis": "TIMESTAMP", "local-timestamp-millis": "TIMESTAMP_NTZ"}


def _sql_type(branch_type, branch_logical):
    logical = F.element_at(F.create_map(*[x for k, v in LOGICAL_SQL_TYPES.items() for x in (F.lit(k), F.lit(v))]),
                           branch_logical)
    plain = F.element_at(F.create_map(*[x for k, v in SQL_TYPES.items() for x in (F.lit(k), F.lit(v))]),
                         branch_type)
    return F.when(branch_logical.isNotNull() & logical.isNotNull(), logical).otherwise(plain)


def ddl_of(registry: DataFrame) -> DataFrame:
    """One row per top-level field of each subject's latest version, with its SQL type.

    Runs entirely on Spark: field types are read from the schema text with
    ``from_json`` (a non-string type comes back as its JSON text) and unions
    of null and one type become nullable columns of that type.
    """
    latest = latest_by_key(registry, ["subject"], order=["version"], columns=["schema_json"])
    fields = latest.select("subject", F.posexplode(F.from_json(
        "schema_json", "STRUCT<fields: ARRAY<STRUCT<name: STRING, type: STRING>>>")["fields"]).alias("pos", "f"))
    t = F.col("f.type")
    is_union = F.startswith(t, F.lit("["))
    branches = F.from_json(t, "ARRAY<STRING>")
    non_null = F.filter(branches, lambda b: b != F.lit("null"))
    branch = F.when(is_union, F.element_at(non_null, 1)).otherwise(t)
    is_object = F.startswith(branch, F.lit("{"))
    b_type = F.when(is_object, F.get_json_object(branch, "$.type")).otherwise(branch)
    b_logical = F.when(is_object, F.get_json_object(branch, "$.logicalType"))
    nullable = F.when(is_union, F.exists(branches, lambda b: b == F.lit("null"))).otherwise(F.lit(False))
    return fields.select("subject", (F.col("pos") + 1).cast("int").alias("position"),
                         F.col("f.name").alias("field"), _sql_type(b_type, b_logical).alias("sql_type"),
                         nullable.alias("nullable"))


def schema_to_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the sink table each subject's latest schema creates."""
    return ddl_of(read_table(spark, data_dir, "schema_versions"))


# ------------------------------------------------------------ compatibility

# Writer to reader primitive promotions allowed by Avro schema resolution.
PROMOTIONS = {("int", "long"), ("int", "float"), ("int", "double"), ("long", "float"),
              ("long", "double"), ("float", "double"), ("string", "bytes"), ("bytes", "string")}

READER_FIELD_MISSING_DEFAULT_VALUE = "READER_FIELD_MISSING_DEFAULT_VALUE"
TYPE_MISMATCH = "TYPE_MISMATCH"


def _primitive_readable(writer: str, reader: str) -> bool:
    return writer == reader or (writer, reader) in PROMOTIONS


def _field_readable(w: AvroField, r: AvroField) -> bool:
    writer_branches = [w.type] + (["null"] if w.nullable else [])
    reader_branches = [r.type] + (["null"] if r.nullable else [])
    # Every writer branch must resolve to some reader branch.
    return all(any(_primitive_readable(wb, rb) for rb in reader_branches) for wb in writer_branches)


def read_verdict(writer: RecordSchema, reader_fields: tuple[AvroField, ...]) -> tuple[bool, str | None]:
    """Whether data written with ``writer`` can be read with the reader fields, and why not."""
    for r in reader_fields:
        w = writer.field(r.name)
        if w is None:
            if not r.has_default:
                return False, READER_FIELD_MISSING_DEFAULT_VALUE
        elif not _field_readable(w, r):
            return False, TYPE_MISMATCH
    return True, None


# Candidate reader: humidity becomes required, with no default.
CANDIDATE_SCHEMA = ('{"type": "record", "name": "TemperatureTelemetry", "fields": ['
                    '{"name": "id", "type": "int"}, {"name": "temperature", "type": "int"}, '
                    '{"name": "humidity", "type": "int"}]}')


def audit(spark: SparkSession, versions: list[RecordSchema], readings_df: DataFrame,
          candidate_json: str) -> DataFrame:
    """Per writer version: stored readings and whether the candidate reader could read them.

    The verdict is decided per schema (a few registry rows); the counts are
    a grouped aggregate over the readings, joined to the verdicts.
    """
    _, reader_fields = parse_record(candidate_json)
    verdicts = spark.createDataFrame(
        [(v.schema_id, v.version, *read_verdict(v, reader_fields)) for v in versions],
        "schema_id BIGINT, version INT, readable BOOLEAN, reason STRING")
    counts = readings_df.groupBy("schema_id").agg(F.count(F.lit(1)).alias("records"))
    return (verdicts.join(counts, "schema_id", "left")
            .select("schema_id", "version", F.coalesce("records", F.lit(0)).alias("records"),
                    "readable", "reason"))


def compat_audit(spark: SparkSession, data_dir: str, candidate_json: str = CANDIDATE_SCHEMA) -> DataFrame:
    """Which stored telemetry versions a candidate reader schema could read, and how many records."""
    versions = subject_versions(read_table(spark, data_dir, "schema_versions"), TT.SUBJECT)
    return audit(spark, versions, TT.telemetry_decode(spark, data_dir), candidate_json)
